"""Data-quality checks on arrival: validation rules, copies, lookup keys and substitutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchgrid.functions.lookups import code_entries, key_text
from catchgrid.functions.ids import repeated_ids, stored


def _codes(code_list: DataFrame, list_name: str, alias: str, flag: str | None = None) -> DataFrame:
    entries = code_entries(code_list, list_name).filter(F.col("code_id").isNotNull())
    # A code listed twice would repeat rows here, so each code id is kept once.
    kept = entries.groupBy("code_id").agg(F.max("flag").alias("_flag"))
    cols = [F.col("code_id").alias(alias), F.lit(True).alias(f"_{alias}_listed")]
    if flag:
        cols.append(F.col("_flag").alias(flag))
    return kept.select(*cols)


def _first_failure(rules_in_order: list[tuple[str, F.Column]]) -> F.Column:
    expr = None
    for reason, failed in rules_in_order:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def catch_validation(catch: DataFrame, code_list: DataFrame, taxon: DataFrame) -> DataFrame:
    """Every main-feed row with its first failing rule (null when it passes)."""
    taxa = taxon.select("taxon_key").distinct().withColumn("_taxon_known", F.lit(True))
    substitutes = _codes(code_list, "taxon_substitute", "_subst_taxon")
    rows = (
        catch.join(_codes(code_list, "sector_type", "sector_type_id"), "sector_type_id", "left")
        .join(_codes(code_list, "input_type", "input_type_id"), "input_type_id", "left")
        .join(taxa, "taxon_key", "left")
        .join(substitutes, F.col("taxon_key") == F.col("_subst_taxon"), "left")
        .join(_codes(code_list, "fishing_entity", "fishing_entity_id"), "fishing_entity_id", "left")
        .join(_codes(code_list, "year", "year", flag="_year_flag"), "year", "left")
    )
    reason = _first_failure([
        ("null_year", F.col("year").isNull()),
        ("null_amount", F.col("amount").isNull()),
        ("negative_amount", F.col("amount") < 0),
        ("null_area", F.col("fao_area_id").isNull() | (F.col("fao_area_id") == 0) | F.col("eez_id").isNull()),
        ("unknown_sector", F.col("_sector_type_id_listed").isNull()),
        ("unknown_input", F.col("_input_type_id_listed").isNull()),
        ("unknown_taxon", F.col("_taxon_known").isNull() & F.col("_subst_taxon").isNull()),
        ("unknown_fleet", F.col("_fishing_entity_id_listed").isNull()),
        ("late_year", ~F.coalesce(F.col("_year_flag"), F.lit(False))),
    ])
    return rows.withColumn("reason", reason)


def catch_record_validation(catch: DataFrame, code_list: DataFrame, taxon: DataFrame) -> DataFrame:
    """Quarantined main-feed rows: id, year and first failing rule."""
    checked = catch_validation(catch, code_list, taxon)
    return checked.filter(F.col("reason").isNotNull()).select(
        F.col("id").cast("long"), F.col("year").cast("int"), "reason")


def with_outcome(checked: DataFrame, columns: list[str]) -> DataFrame:
    """Checked rows with their reason and outcome, clean or quarantine, by which they can be stored apart."""
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    return checked.select(*columns, "reason", outcome.alias("outcome"))


def clean_rows(checked: DataFrame) -> DataFrame:
    """The rows that passed every rule, as they were delivered."""
    return checked.where("outcome = 'clean'").drop("reason", "outcome")


def one_of_each(rows: DataFrame, identity: str) -> DataFrame:
    """Rows with each id once. Of rows that share an id but differ, the smallest stays, column by column.

    Rows without an id are no copies of each other. Only repeated ids are grouped, and their copies are reduced
    before they are shuffled. The repeated ids are stored first: while they are few, all other rows stay in place.
    """
    repeated = stored(repeated_ids(rows.select(identity)))
    first = rows.join(repeated, identity, "left_semi").groupBy(identity).agg(
        F.min(F.struct(*rows.columns)).alias("first")).select("first.*")
    return rows.join(repeated, identity, "left_anti").select(*rows.columns).unionByName(first)


def gridded_validation(gridded: DataFrame, code_list: DataFrame) -> DataFrame:
    rows = (
        gridded.join(_codes(code_list, "big_cell", "big_cell_id", flag="_land_locked"), "big_cell_id", "left")
        .join(_codes(code_list, "fishing_entity", "fishing_entity_id"), "fishing_entity_id", "left")
        .join(_codes(code_list, "year", "year", flag="_year_flag"), "year", "left")
    )
    reason = _first_failure([
        ("null_catch", F.col("catch").isNull()),
        ("negative_catch", F.col("catch") < 0),
        ("unknown_big_cell", F.col("big_cell_id").isNull() | F.col("_big_cell_id_listed").isNull()),
        ("land_locked", F.col("_land_locked")),
        ("no_input_type", ~F.coalesce(F.col("catch_type_id").isin(1, 2), F.lit(False))),
        ("unknown_fleet", F.col("_fishing_entity_id_listed").isNull()),
        ("late_year", ~F.coalesce(F.col("_year_flag"), F.lit(False))),
    ])
    return rows.withColumn("reason", reason)


def gridded_catch_validation(gridded: DataFrame, code_list: DataFrame) -> DataFrame:
    checked = gridded_validation(gridded, code_list)
    return checked.filter(F.col("reason").isNotNull()).select(
        F.col("row_id").cast("long"), F.col("year").cast("int"), "reason")


def catch_duplicate_report(catch: DataFrame) -> DataFrame:
    """Ids on more than one row and whether all their rows are equal.

    Ids are counted alone and the repeated ones stored first, so that only rows with such an id are shuffled whole.
    They are counted per (id, full row), which collapses copies on the map side.
    """
    repeated = stored(repeated_ids(catch.select("id"))).withColumnRenamed("id", "_repeated")
    variants = catch.join(repeated, F.col("id").eqNullSafe(F.col("_repeated")), "left_semi").groupBy(*catch.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("id").agg(F.sum("_n").alias("n_copies"), F.count(F.lit(1)).alias("_variants"))
    return per_id.filter(F.col("n_copies") > 1).select(
        F.col("id").cast("long"), F.col("n_copies").cast("long"), (F.col("_variants") == 1).alias("identical"))


def taxon_distribution_validation(distribution: DataFrame, taxon: DataFrame, cells: DataFrame) -> DataFrame:
    taxa = taxon.select("taxon_key").distinct().withColumn("_taxon_known", F.lit(True))
    known_cells = cells.select("cell_id").distinct().withColumn("_cell_known", F.lit(True))
    pair = Window.partitionBy("taxon_key", "cell_id")
    rows = distribution.join(taxa, "taxon_key", "left").join(known_cells, "cell_id", "left").withColumn(
        "_first_id", F.min("taxon_distribution_id").over(pair)).withColumn(
        "_pair_rows", F.count(F.lit(1)).over(pair))
    abundance = F.col("relative_abundance")
    reason = _first_failure([
        ("null_abundance", abundance.isNull()),
        ("abundance_out_of_range", (abundance < 0) | (abundance > 1)),
        ("unknown_taxon", F.col("_taxon_known").isNull()),
        ("unknown_cell", F.col("_cell_known").isNull()),
        ("repeated_pair", (F.col("_pair_rows") > 1) & (F.col("taxon_distribution_id") != F.col("_first_id"))),
    ])
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        F.col("taxon_distribution_id").cast("int"), "reason")


def area_cell_orphans(assignment: DataFrame, cells: DataFrame, source: DataFrame) -> DataFrame:
    known_cells = cells.groupBy("cell_id").agg(F.max("water_area").alias("_cell_water")).withColumn(
        "_cell_known", F.lit(True))
    areas = source.select(
        F.col("marine_layer_id").alias("_ml"), F.col("area_id").alias("_area"),
        F.col("fao_area_id").cast("double").alias("_fao")).distinct().withColumn("_area_known", F.lit(True))
    rows = assignment.join(known_cells, "cell_id", "left").join(
        areas,
        (F.col("marine_layer_id") == F.col("_ml")) & (F.col("area_id") == F.col("_area"))
        & (F.col("fao_area_id").cast("double") == F.col("_fao")),
        "left")
    reason = _first_failure([
        ("unknown_cell", F.col("_cell_known").isNull()),
        ("unknown_area", F.col("_area_known").isNull()),
        ("excess_water", F.col("water_area") > F.col("_cell_water")),
    ])
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        F.col("id").cast("int"), "reason")


CODE_LOOKUPS = ("year", "sector_type", "input_type", "ices_area", "nafo_division", "big_cell",
                "functional_group", "fishing_entity", "taxon_substitute")
COMBO_LOOKUPS = ("ices", "nafo", "ccamlr")


def lookup_key_check(code_list: DataFrame, zone_combo: DataFrame, source: DataFrame) -> DataFrame:
    """Lookup keys held by more than one row, per lookup table."""
    codes = code_list.filter(F.col("list_name").isin(*CODE_LOOKUPS)).select(
        F.lit("code_list").alias("lookup"), key_text(["list_name", "code_id"]).alias("key_text"))
    combos = zone_combo.filter(F.col("combo_kind").isin(*COMBO_LOOKUPS)).select(
        F.lit("zone_combo").alias("lookup"),
        key_text(["combo_kind", "eez_id", "sub_area", "is_ifa"]).alias("key_text"))
    areas = source.select(
        F.lit("simple_area_source").alias("lookup"),
        key_text(["marine_layer_id", "area_id", "fao_area_id"]).alias("key_text"))
    keys = codes.unionByName(combos).unionByName(areas)
    return keys.groupBy("lookup", "key_text").agg(F.count(F.lit(1)).alias("n_rows")).filter(
        F.col("n_rows") > 1).select("lookup", "key_text", F.col("n_rows").cast("long"))


def taxon_substitute_closure(code_list: DataFrame) -> DataFrame:
    """Final stand-in taxon of each substitute chain, found by pointer doubling.

    Each round composes the successor map with itself, so chains of length L need
    log2(L) rounds of a join on the (small) substitute list; each round is checkpointed.
    A taxon listed with two different stand-ins is ambiguous, and so is any chain
    through it; a chain that returns to a taxon already visited never ends.
    """
    entries = code_entries(code_list, "taxon_substitute").filter(F.col("code_id").isNotNull())
    edges = entries.groupBy("code_id").agg(
        F.count_distinct("ref_id").alias("_targets"), F.max("ref_id").alias("_next"),
        F.max(F.col("ref_id").isNull().cast("int")).alias("_null_target"))
    ambiguous = (F.col("_targets") != 1) | (F.col("_null_target") == 1)
    state = edges.select(
        F.col("code_id").alias("original_taxon_key"), F.col("code_id").alias("_node"),
        F.when(ambiguous, F.lit(None)).otherwise(F.col("_next")).alias("_to"),
        ambiguous.alias("_bad"), F.lit(1).alias("_hops"),
    ).checkpoint(eager=True)
    n = state.count()
    # step: where the chain stands after 2^k hops; a node without an entry is final.
    step = edges.select(F.col("code_id").alias("_from"),
                        F.when(ambiguous, F.lit(None)).otherwise(F.col("_next")).alias("_step_to"),
                        ambiguous.alias("_step_bad"), F.lit(1).alias("_step_hops"))
    rounds = max(1, (n + 1).bit_length())
    for _ in range(rounds):
        joined = state.join(step, state["_to"] == step["_from"], "left")
        moves = F.col("_from").isNotNull() & ~F.col("_bad")
        state = joined.select(
            "original_taxon_key", "_node",
            F.when(moves, F.col("_step_to")).otherwise(F.col("_to")).alias("_to"),
            (F.col("_bad") | F.coalesce(F.col("_step_bad") & moves, F.lit(False))).alias("_bad"),
            F.when(moves, F.col("_hops") + F.col("_step_hops")).otherwise(F.col("_hops")).alias("_hops"),
        ).checkpoint(eager=True)
        step = step.alias("a").join(
            step.select(F.col("_from").alias("_b_from"), F.col("_step_to").alias("_b_to"),
                        F.col("_step_bad").alias("_b_bad"), F.col("_step_hops").alias("_b_hops")),
            F.col("a._step_to") == F.col("_b_from"), "left",
        ).select(
            F.col("_from"),
            F.when(F.col("_b_from").isNotNull() & ~F.col("_step_bad"), F.col("_b_to")).otherwise(F.col("_step_to")).alias("_step_to"),
            (F.col("_step_bad") | F.coalesce(F.col("_b_bad"), F.lit(False))).alias("_step_bad"),
            F.when(F.col("_b_from").isNotNull() & ~F.col("_step_bad"), F.col("_step_hops") + F.col("_b_hops"))
            .otherwise(F.col("_step_hops")).alias("_step_hops"),
        ).checkpoint(eager=True)
    # After the rounds a chain still standing on a listed taxon has a cycle.
    listed = edges.select(F.col("code_id").alias("_listed"))
    final = state.join(listed, state["_to"] == listed["_listed"], "left")
    unresolved = F.col("_bad") | F.col("_listed").isNotNull() | F.col("_to").isNull()
    return final.select(
        F.col("original_taxon_key").cast("int"),
        F.when(unresolved, F.lit(None)).otherwise(F.col("_to")).cast("int").alias("final_taxon_key"),
        F.when(unresolved, F.lit(None)).otherwise(F.col("_hops")).cast("int").alias("hops"),
    )
