"""Reviews of the allocation's inputs and choices: area footprints, depth bands, access and data releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.functions.columns import list_holds_group, safe_ratio
from catchgrid.operators.cells import coastal_cells, mark_open
from catchgrid.operators.reports import FLEET, SIMPLE

AREA = "generic_allocation_area_id"
# Columns of the main catch feed that every release archives.
ARCHIVED = ("raw_catch_id", "fishing_entity_id", "ccamlr_area", "layer", "year", "amount", "gear_type_id",
            "input_type_id", "catch_type_id", "reporting_status_id", "eez_id", "fao_area_id", "ices_area_id",
            "nafo_division_id", "sector_type_id", "taxon_key")
SAME_CATCH = 1e-9  # of the larger catch; smaller changes come from the order of additions


def hybrid_area_footprint(hybrid: DataFrame, members: DataFrame, area_cells: DataFrame, simple: DataFrame,
                          code_list: DataFrame, resolved: DataFrame) -> DataFrame:
    """Cells, water area, records and catch behind each hybrid area and data layer.

    Many hybrid areas have the same members: cells are listed once for each different set of members.
    """
    area = "allocation_hybrid_area_id"
    sets = members.groupBy(F.col("hybrid_area_id").alias(area)).agg(
        F.sort_array(F.collect_set("contains_simple_area_id")).alias("_members"))
    # The smallest area with a set stands for it, as lists of members are too long to go with every cell.
    different = sets.groupBy("_members").agg(F.min(area).alias("_set"))
    cells = different.select("_set", F.explode("_members").alias(SIMPLE)).join(area_cells, SIMPLE)
    sizes = mark_open(cells, simple, *coastal_cells(code_list)).groupBy("_set", "cell_id").agg(
        F.max("water_area").alias("_water"), F.max("_open").alias("_open"),
        F.max(F.when(F.col("_open"), F.col("water_area"))).alias("_open_water")).groupBy("_set").agg(
        F.count(F.lit(1)).alias("_cells"), F.sum("_water").alias("_water"),
        F.count_if("_open").alias("_open_cells"), F.sum("_open_water").alias("_open_water"))
    sized = sets.join(different.join(sizes, "_set"), "_members").drop("_members", "_set")
    catch = resolved.filter(F.col("allocation_area_type_id") == rules.AREA_HYBRID_TYPE).groupBy(
        F.col(AREA).alias("allocation_hybrid_area_id"), "data_layer_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("catch_amount").alias("catch_amount"))
    restricted = F.col("data_layer_id") == rules.COASTAL_RESTRICTED_LAYER
    rows = hybrid.select(area).join(sized, area, "left").withColumn(
        "data_layer_id", F.explode(F.array(*map(F.lit, rules.DATA_LAYERS)))).withColumns({
            "n_cells": F.when(restricted, F.col("_open_cells")).otherwise(F.col("_cells")),
            "water_area": F.when(restricted, F.col("_open_water")).otherwise(F.col("_water"))}).join(
        catch, [area, "data_layer_id"], "left")
    return rows.select(
        F.col("allocation_hybrid_area_id").cast("int"), F.col("data_layer_id").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in (
            ("n_cells", "long"), ("water_area", "double"), ("n_records", "long"), ("catch_amount", "double"))])


def depth_band_choice_by_taxon(adjusted: DataFrame, areas: DataFrame) -> DataFrame:
    """How often each depth band was chosen per taxon and year, and the habitat coverage it reached."""
    bands = areas.select(F.col("depth_adjustment_function_area_id").alias(AREA), "local_depth_adjustment_row_id",
                         "coverage_ratio")
    key = ("taxon_key", "year", "local_depth_adjustment_row_id")
    chosen = adjusted.filter("internal_audit_depth_function_override").select(AREA, "taxon_key", "year", "catch_amount").join(
        bands, AREA).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_records"), F.coalesce(F.sum("catch_amount"), F.lit(0.0)).alias("catch_amount"),
        F.min("coverage_ratio").alias("min_coverage"), F.avg("coverage_ratio").alias("mean_coverage"),
        F.max("coverage_ratio").alias("max_coverage"))
    share = F.col("n_records") / F.sum("n_records").over(Window.partitionBy("taxon_key", "year"))
    return chosen.select(*[F.col(k).cast("int") for k in key], "n_records", share.alias("record_share"), "catch_amount",
                         "min_coverage", "mean_coverage", "max_coverage")


def catch_without_access(records: DataFrame, taxon: DataFrame, eez_zone: DataFrame, agreements: DataFrame) -> DataFrame:
    """Catch in foreign zones that no access agreement of the fleet covers, per fleet, zone and year.

    Records are added up by functional group before they meet the agreements.
    """
    key = ["fishing_entity_id", "eez_id", "year"]
    closed = eez_zone.select("eez_id", F.col("is_home_eez_of_fishing_entity_id").alias("_home"), "declaration_year")
    groups = records.join(taxon.select("taxon_key", "functional_group_id"), "taxon_key", "left").groupBy(
        *key, "functional_group_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_amount"))
    groups = groups.filter(~F.col("eez_id").isin(rules.HIGH_SEAS_EEZ, rules.UNKNOWN_EEZ)).join(closed, "eez_id").filter(
        (F.col("_home").isNull() | (F.col("_home") != F.col("fishing_entity_id")))
        & (F.col("declaration_year").isNull() | (F.col("declaration_year") <= F.col("year"))))
    access = agreements.select(F.col("fishing_entity_id").alias("_fleet"), F.col("eez_id").alias("_zone"), "start_year",
                               "end_year", F.col("functional_group_id").alias("_groups"))
    met = groups.join(access, (F.col("fishing_entity_id") == F.col("_fleet")) & (F.col("eez_id") == F.col("_zone"))
                      & F.col("year").between(F.col("start_year"), F.col("end_year")), "left")
    found = F.col("_fleet").isNotNull()
    judged = met.groupBy(*key, "functional_group_id", "_n", "_amount").agg(
        F.max(found & list_holds_group(F.col("_groups"), F.col("functional_group_id"))).alias("_covered"),
        F.max(found).alias("_other"))
    return judged.filter(~F.col("_covered")).groupBy(*key).agg(
        F.sum("_n").alias("n_records"), F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("catch_amount"),
        F.max("_other").alias("has_other_agreement"))


def catch_release_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Records that were added, withdrawn or revised between two releases of the main catch feed.

    Rows with the same id are copies and count once. Nulls equal each other.
    """
    record, nothing = F.struct(*ARCHIVED), F.lit(None)
    kind = current.select(record.alias("x")).schema["x"].dataType
    both = previous.select("id", record.alias("_old"), nothing.cast(kind).alias("_new")).union(
        current.select("id", nothing.cast(kind).alias("_old"), record.alias("_new")))
    pairs = both.groupBy("id").agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    old, new = F.col("_old"), F.col("_new")
    change = F.when(old.isNull(), "added").when(new.isNull(), "withdrawn").when(~old.eqNullSafe(new), "revised")
    differing = F.array_compact(F.array(*[F.when(~old[c].eqNullSafe(new[c]), F.lit(c)) for c in sorted(ARCHIVED)]))
    return pairs.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "id", "change", F.when(F.col("change") == "revised", differing).alias("changed_columns"),
        old["amount"].alias("previous_amount"), new["amount"].alias("current_amount"))


def allocation_change(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Difference of allocated catch per fleet and year between two results of allocated_catch_by_entity_year."""
    key = [FLEET, "year"]
    nothing = F.lit(None).cast("double")
    both = previous.select(*key, F.col("total_catch").alias("_old"), nothing.alias("_new")).union(
        current.select(*key, nothing.alias("_old"), F.col("total_catch").alias("_new"))).groupBy(*key).agg(
        F.coalesce(F.sum("_old"), F.lit(0.0)).alias("previous_catch"),
        F.coalesce(F.sum("_new"), F.lit(0.0)).alias("current_catch"))
    old, new = F.col("previous_catch"), F.col("current_catch")
    change = F.when(F.abs(new - old) < SAME_CATCH * F.greatest(F.abs(old), F.abs(new)), 0.0).otherwise(new - old)
    return both.withColumn("change", change).withColumn("relative_change", safe_ratio(F.col("change"), old))
