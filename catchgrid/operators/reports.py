"""Reports over catch records and the weighted allocation.

Allocation reports never shuffle the records-times-cells expansion. A weighted
contribution is catch * weight / record weight, so its sums can be taken per
(area, taxon, year, fleet) group first: the group's sum of catch / record weight
times each cell's weight. Counts of distinct records per cell need care only for
records with several fact rows (a doubled hybrid match or a depth tie), which are
few; those alone are expanded to cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.functions.columns import safe_ratio
from catchgrid.functions.lookups import allocation_years, code_lookup
from catchgrid.operators.area_weights import PART_KEY, AreaWeights

UID = "universal_data_id"
UA = "unique_area_id"
SIMPLE = "allocation_simple_area_id"
FLEET = "original_fishing_entity_id"


def record_rows(pooled: DataFrame) -> DataFrame:
    """Pooled record rows flagged with whether their record has other rows."""
    per_record = Window.partitionBy(UID)
    return pooled.withColumn("_record_rows", F.count(F.lit(1)).over(per_record))


def group_shares(rows: DataFrame) -> DataFrame:
    """Per (area, taxon, year, fleet): sum of catch / record weight and catch signs."""
    catch = F.col("catch_amount")
    return rows.groupBy(UA, "taxon_key", "year", FLEET).agg(
        F.sum(catch / F.col("_record_weight")).alias("_share"),
        F.count(catch).alias("_n_catch"),
        F.count(F.when(catch.isNotNull() & (F.col("_record_rows") == 1), F.lit(1))).alias("_n_single"),
        F.max(catch > 0).alias("_has_pos"),
        F.max(catch < 0).alias("_has_neg"),
    )


def group_cells(groups: DataFrame, weights: DataFrame | AreaWeights, keys: tuple[str, ...] = ()) -> DataFrame:
    """Groups joined to the weighted cells of their (area, taxon): non-null contributions only.

    With ``AreaWeights``, groups that share ``keys`` and a simple area are put together before they are repeated for
    its cells. Used areas grow with the catch, simple areas don't.
    """
    caught = groups.filter(F.col("_n_catch") > 0)
    if isinstance(weights, AreaWeights):
        merged = caught.join(weights.parts, UA).groupBy(*dict.fromkeys([*keys, *PART_KEY, "last_band", "restricted"])).agg(
            F.sum("_share").alias("_share"), F.max("_has_pos").alias("_has_pos"), F.max("_has_neg").alias("_has_neg"))
        cells = weights.cells_of(merged).filter(F.col("weight").isNotNull())
    else:
        cells = caught.join(weights.filter(F.col("weight").isNotNull()), [UA, "taxon_key"])
    positive = ((F.col("weight") > 0) & F.col("_has_pos")) | ((F.col("weight") < 0) & F.col("_has_neg"))
    return cells.withColumn("_amount", F.col("_share") * F.col("weight")).withColumn("_positive", positive)


def _record_counts(rows: DataFrame, groups: DataFrame, weights: DataFrame) -> DataFrame:
    """(cell_id, taxon_key, year, _n): records with a non-null contribution, each once per cell.

    Records with several rows are counted per set of areas first, and a set lists each of its cells once.
    """
    cells = weights.filter(F.col("weight").isNotNull()).select(UA, "taxon_key", "cell_id").distinct()
    keys = ["cell_id", "taxon_key", "year"]
    singles = groups.filter(F.col("_n_single") > 0).join(cells, [UA, "taxon_key"]).select(*keys, F.col("_n_single").alias("_n"))
    several = rows.filter((F.col("_record_rows") > 1) & F.col("catch_amount").isNotNull())
    sets = several.groupBy(UID, "taxon_key", "year").agg(F.sort_array(F.collect_set(UA)).alias("_areas")).groupBy(
        "_areas", "taxon_key", "year").agg(F.count(F.lit(1)).alias("_n"))
    set_cells = sets.select("_areas", "taxon_key").distinct().withColumn(UA, F.explode("_areas")).join(
        cells, [UA, "taxon_key"]).select("_areas", "taxon_key", "cell_id").distinct()
    shared = sets.join(set_cells, ["_areas", "taxon_key"]).select(*keys, "_n")
    return singles.unionByName(shared).groupBy(*keys).agg(F.sum("_n").alias("_n"))


def _catch_by_cell(rows: DataFrame, weights: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    groups = group_shares(rows)
    totals = group_cells(groups, weights).groupBy(*keys).agg(F.sum("_amount").alias("total_catch"))
    counts = _record_counts(rows, groups, weights).groupBy(*keys).agg(F.sum("_n").alias("n_records"))
    return totals.join(counts, list(keys), "left").select(
        *[F.col(k).cast("int") for k in keys], "total_catch",
        F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"))


def allocated_catch_by_cell_year(rows: DataFrame, weights: DataFrame) -> DataFrame:
    return _catch_by_cell(rows, weights, ("cell_id", "year"))


def allocated_catch_by_cell_taxon_year(rows: DataFrame, weights: DataFrame) -> DataFrame:
    return _catch_by_cell(rows, weights, ("cell_id", "taxon_key", "year"))


def allocated_catch_by_eez_year(rows: DataFrame, weights: DataFrame, simple: DataFrame) -> DataFrame:
    zones = simple.select(SIMPLE, F.col("inherited_att_belongs_to_reconstruction_eez_id").alias("eez_id"))
    cells = group_cells(group_shares(rows), weights).join(zones, SIMPLE, "left")
    return cells.groupBy("eez_id", "year").agg(F.sum("_amount").alias("total_catch")).select(
        F.col("eez_id").cast("int"), F.col("year").cast("int"), "total_catch")


def allocated_catch_by_entity_year(rows: DataFrame, weights: DataFrame | AreaWeights) -> DataFrame:
    cells = group_cells(group_shares(rows), weights, (FLEET, "year"))
    return cells.groupBy(FLEET, "year").agg(
        F.sum("_amount").alias("total_catch"),
        F.count_distinct(F.when(F.col("_positive"), F.col("cell_id"))).alias("n_cells"),
    ).select(F.col(FLEET).cast("int"), F.col("year").cast("int"), "total_catch",
             F.col("n_cells").cast("long"))


def allocated_catch_by_taxon_year(rows: DataFrame, weights: DataFrame | AreaWeights,
                                  by_area: DataFrame | None = None) -> DataFrame:
    """``by_area`` has the total weights of simple areas, needed if ``weights`` don't list the pairs of area and taxon."""
    cells = group_cells(group_shares(rows), weights, ("taxon_key", "year"))
    totals = cells.groupBy("taxon_key", "year").agg(
        F.sum("_amount").alias("total_catch"),
        F.count_distinct(F.when(F.col("_positive"), F.col("cell_id"))).alias("n_cells"),
    )
    # All rows of a record share its taxon and year: count each contributing record once.
    pairs = (weights if by_area is None else by_area).filter(F.col("weight").isNotNull()).select(UA, "taxon_key").distinct().withColumn(
        "_has_cells", F.lit(True))
    flagged = rows.filter(F.col("catch_amount").isNotNull()).join(pairs, [UA, "taxon_key"], "left")
    records = flagged.filter(F.col("_has_cells")).groupBy("taxon_key", "year").agg(
        F.count_distinct(UID).alias("n_records"))
    return totals.join(records, ["taxon_key", "year"], "left").select(
        F.col("taxon_key").cast("int"), F.col("year").cast("int"), "total_catch",
        F.col("n_cells").cast("long"), F.coalesce(F.col("n_records"), F.lit(0)).cast("long").alias("n_records"))


def foreign_zone_catch_share(rows: DataFrame, weights: DataFrame, simple: DataFrame,
                             eez_zone: DataFrame) -> DataFrame:
    zones = simple.select(SIMPLE, F.col("inherited_att_belongs_to_reconstruction_eez_id").alias("_zone"))
    homes = eez_zone.select(F.col("eez_id").alias("_zone"), F.col("is_home_eez_of_fishing_entity_id").alias("_home"),
                            F.lit(True).alias("_listed"))
    cells = group_cells(group_shares(rows), weights).join(zones, SIMPLE, "left").join(homes, "_zone", "left")
    zone = F.col("_zone")
    foreign = (zone > 0) & (F.col("_listed").isNull() | F.col("_home").isNull() | (F.col("_home") != F.col(FLEET)))
    totals = cells.groupBy(FLEET, "year").agg(
        F.sum("_amount").alias("total_catch"),
        F.sum(F.when(foreign, F.col("_amount")).otherwise(F.lit(0.0))).alias("foreign_catch"),
        F.sum(F.when(zone == rules.HIGH_SEAS_EEZ, F.col("_amount")).otherwise(F.lit(0.0))).alias("high_seas_catch"),
    )
    return totals.select(
        F.col(FLEET).cast("int"), F.col("year").cast("int"), "total_catch", "foreign_catch",
        "high_seas_catch", safe_ratio(F.col("foreign_catch"), F.col("total_catch")).alias("foreign_share"))


def top_cells_by_catch(by_cell_year: DataFrame, k: int = 10) -> DataFrame:
    """The k cells with most catch per year (a year holds at most one row per grid cell)."""
    order = Window.partitionBy("year").orderBy(F.desc("total_catch"), F.asc("cell_id"))
    ranked = by_cell_year.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        F.col("year").cast("int"), F.col("rank").cast("int"), F.col("cell_id").cast("int"), "total_catch")


def cell_catch_percentiles(by_cell_year: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50/90/99th percentiles of per-cell catch per year (rank error 1/accuracy)."""
    q = F.percentile_approx("total_catch", [0.5, 0.9, 0.99], accuracy)
    agg = by_cell_year.groupBy("year").agg(F.count(F.lit(1)).alias("n_cells"), q.alias("_q"))
    return agg.select(F.col("year").cast("int"), F.col("n_cells").cast("long"),
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def distinct_cells_approx(rows: DataFrame, weights: DataFrame | AreaWeights, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of the distinct cells each fleet's catch reaches."""
    cells = group_cells(group_shares(rows), weights, (FLEET,)).filter(F.col("_positive"))
    return cells.groupBy(FLEET).agg(F.approx_count_distinct("cell_id", rsd).alias("approx_cells")).select(
        F.col(FLEET).cast("int"), F.col("approx_cells").cast("long"))


def allocation_conservation_check(records: DataFrame, by_entity_year: DataFrame) -> DataFrame:
    inputs = records.groupBy("fishing_entity_id", "year").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("input_catch"))
    allocated = by_entity_year.select(F.col(FLEET).alias("_fleet"), F.col("year").alias("_year"),
                                      F.col("total_catch").alias("_allocated"))
    joined = inputs.join(allocated, (inputs["fishing_entity_id"] == allocated["_fleet"])
                         & (inputs["year"] == allocated["_year"]), "left")
    allocated_catch = F.coalesce(F.col("_allocated"), F.lit(0.0))
    return joined.select(
        F.col("fishing_entity_id").cast("int"), F.col("year").cast("int"), "input_catch",
        allocated_catch.alias("allocated_catch"), (F.col("input_catch") - allocated_catch).alias("unallocated_catch"))


def catch_summary_by_area_type(records: DataFrame) -> DataFrame:
    return records.groupBy("area_type", "year").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("amount").alias("total_amount"),
        F.count_distinct("fishing_entity_id").alias("n_fleets"),
    ).select("area_type", F.col("year").cast("int"), F.col("n_records").cast("long"), "total_amount",
             F.col("n_fleets").cast("long"))


def hybrid_share_by_entity(records: DataFrame) -> DataFrame:
    hybrid = F.col("area_type") == rules.AREA_HYBRID
    agg = records.groupBy("fishing_entity_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.sum(F.when(hybrid, F.col("amount"))), F.lit(0.0)).alias("hybrid_amount"))
    return agg.select(F.col("fishing_entity_id").cast("int"), "total_amount", "hybrid_amount",
                      safe_ratio(F.col("hybrid_amount"), F.col("total_amount")).alias("hybrid_share"))


def access_zone_count_by_entity_year(access_agreement: DataFrame, code_list: DataFrame) -> DataFrame:
    """Agreements are expanded to their years (a closed range) and matched to allocation years."""
    valid = access_agreement.filter(F.col("end_year") >= F.col("start_year"))
    per_year = valid.select("fishing_entity_id", "eez_id",
                            F.explode(F.sequence("start_year", "end_year")).alias("year"))
    kept = per_year.join(allocation_years(code_list), "year", "left_semi")
    return kept.groupBy("fishing_entity_id", "year").agg(
        F.count_distinct("eez_id").alias("n_zones"), F.count(F.lit(1)).alias("n_agreements"),
    ).filter(F.col("n_zones") > 0).select(
        F.col("fishing_entity_id").cast("int"), F.col("year").cast("int"),
        F.col("n_zones").cast("long"), F.col("n_agreements").cast("long"))


def depth_adjusted_share_by_taxon(adjusted: DataFrame) -> DataFrame:
    moved = F.col("internal_audit_depth_function_override")
    agg = adjusted.groupBy("taxon_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(moved, F.lit(1))).alias("n_adjusted"),
        F.coalesce(F.sum(F.when(moved, F.col("catch_amount"))), F.lit(0.0)).alias("adjusted_catch"))
    return agg.select(F.col("taxon_key").cast("int"), F.col("n_rows").cast("long"),
                      F.col("n_adjusted").cast("long"), "adjusted_catch",
                      (F.col("n_adjusted") / F.col("n_rows")).alias("share"))


def eez_catch_trend(main_records: DataFrame) -> DataFrame:
    known = main_records.filter(F.col("area_type").isin(rules.AREA_EEZ, rules.AREA_IFA))
    totals = known.groupBy("eez_id", "year").agg(F.sum("amount").alias("total_amount"))
    previous = totals.select(F.col("eez_id").alias("_eez"), (F.col("year") + 1).alias("_year"),
                             F.col("total_amount").alias("previous_amount"))
    joined = totals.join(previous, (totals["eez_id"] == previous["_eez"]) & (totals["year"] == previous["_year"]),
                         "left")
    return joined.select(F.col("eez_id").cast("int"), F.col("year").cast("int"), "total_amount",
                         "previous_amount", (F.col("total_amount") - F.col("previous_amount")).alias("change"))


def unallocated_catch_causes(catch: DataFrame, gridded: DataFrame, code_list: DataFrame,
                             resolved: DataFrame, weights_by_record: DataFrame,
                             fleets: DataFrame) -> DataFrame:
    """First cause for every source row without allocation: counts and lost tonnage.

    Rows dropped during normalisation are classified on the feeds; the rest are
    classified per record, and each record is one source row.
    """
    years = allocation_years(code_list).withColumn("_year_ok", F.lit(True))
    sectors = code_lookup(code_list, "sector_type").select(F.col("code_id").alias("sector_type_id"),
                                                           F.lit(True).alias("_sector_ok"))
    inputs = code_lookup(code_list, "input_type").select(F.col("code_id").alias("input_type_id"),
                                                         F.lit(True).alias("_input_ok"))
    main = catch.select("year", "sector_type_id", "input_type_id", "amount").join(years, "year", "left").join(
        sectors, "sector_type_id", "left").join(inputs, "input_type_id", "left")
    main_cause = (F.when(F.col("_year_ok").isNull(), F.lit("year"))
                  .when(F.col("_sector_ok").isNull() | F.col("_input_ok").isNull(), F.lit("dimension")))
    main_lost = main.select(main_cause.alias("cause"), "amount").filter(F.col("cause").isNotNull())

    cells = code_lookup(code_list, "big_cell", values=("flag",)).select(
        F.col("code_id").alias("big_cell_id"), F.col("flag").alias("_land_locked"), F.lit(True).alias("_listed"))
    grid = gridded.select("year", "big_cell_id", "catch_type_id", F.col("catch").alias("amount")).join(
        years, "year", "left").join(cells, "big_cell_id", "left")
    grid_cause = (F.when(F.col("_year_ok").isNull(), F.lit("year"))
                  .when(F.col("_listed").isNull() | F.col("_land_locked").isNull() | F.col("_land_locked"),
                        F.lit("big_cell"))
                  .when(~F.coalesce(F.col("catch_type_id").isin(*rules.GRIDDED_CATCH_TYPE_INPUT), F.lit(False)),
                        F.lit("dimension")))
    grid_lost = grid.select(grid_cause.alias("cause"), "amount").filter(F.col("cause").isNotNull())

    per_record = resolved.groupBy(UID).agg(
        F.first("catch_amount").alias("amount"), F.first(FLEET).alias(FLEET),
        F.max(F.col("generic_allocation_area_id").isNotNull()).alias("_has_area"))
    listed = fleets.select(FLEET, F.lit(True).alias("_fleet_listed"))
    per_record = per_record.join(weights_by_record.select(UID, F.lit(True).alias("_weighted")), UID, "left").join(
        listed, FLEET, "left")
    record_cause = (F.when(~F.col("_has_area"), F.lit("no_area"))
                    .when(F.col("_weighted").isNull(), F.lit("no_weight"))
                    .when(F.col("_fleet_listed").isNull(), F.lit("not_listed")))
    record_lost = per_record.select(record_cause.alias("cause"), "amount").filter(F.col("cause").isNotNull())

    lost = main_lost.unionByName(grid_lost).unionByName(record_lost)
    return lost.groupBy("cause").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("lost_catch")).select(
        "cause", F.col("n_rows").cast("long"), "lost_catch")
