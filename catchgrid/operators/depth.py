"""Depth adjustment: narrow a fishery that has not yet peaked to its first depth bands.

The catch series are aggregated first (area x year x taxon, a size fixed by the
geography and the year span), so windows run on small tables. Records are then
matched to their depth area through a join with a per-(area, taxon, year) table,
so the record table itself is never shuffled for this step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.functions.columns import safe_ratio
from catchgrid.functions.ids import sequential_ids, stored, with_ids
from catchgrid.functions.lookups import code_lookup
from catchgrid.schemas import ADJUSTED_COLUMNS

AREA = "generic_allocation_area_id"
SIMPLE = "allocation_simple_area_id"
BAND = "local_depth_adjustment_row_id"


def depth_taxa(taxon: DataFrame, code_list: DataFrame) -> DataFrame:
    """Taxa whose functional group is flagged for depth adjustment."""
    groups = code_lookup(code_list, "functional_group", values=("flag",)).filter(
        F.col("flag") == F.lit(True)).select(F.col("code_id").alias("functional_group_id"))
    return taxon.join(groups, "functional_group_id", "left_semi").select("taxon_key").filter(
        F.col("taxon_key") != rules.NEVER_DEPTH_ADJUSTED_TAXON).distinct()


def qualifies(df: DataFrame) -> F.Column:
    """Row-level part of depth qualification (the taxon part is a join with depth_taxa)."""
    return (
        (F.col("allocation_area_type_id") == rules.AREA_SIMPLE)
        & (F.col("data_layer_id") == 1)
        & (F.col("sector_type_id") == rules.INDUSTRIAL_SECTOR_ID)
        & (F.col("taxon_key") != rules.NEVER_DEPTH_ADJUSTED_TAXON)
    )


def qualifying_records(resolved: DataFrame, taxa: DataFrame) -> DataFrame:
    return resolved.filter(qualifies(resolved)).join(taxa, "taxon_key", "left_semi")


def annual_catch(qualifying: DataFrame) -> DataFrame:
    """Yearly catch per (simple area, year, taxon) over all fleets; a null area is a group."""
    return qualifying.groupBy(AREA, "year", "taxon_key").agg(
        F.sum("catch_amount").alias("sum_catch_amount"))


def peak_catch_ratio(annual: DataFrame) -> DataFrame:
    """Yearly catch over the all-time peak of the same (area, taxon)."""
    peak = F.max("sum_catch_amount").over(Window.partitionBy(AREA, "taxon_key"))
    return annual.filter(F.col(AREA).isNotNull()).select(
        AREA, "year", "taxon_key", "sum_catch_amount",
        safe_ratio(F.col("sum_catch_amount"), peak).alias("ratio"))


def catch_ratchet(peaks: DataFrame) -> DataFrame:
    """Running maximum of the ratio per taxon over all areas and earlier years.

    The maximum per (taxon, year) is taken first, so the running window sees one row
    per year of each taxon.
    """
    yearly = peaks.groupBy("taxon_key", "year").agg(F.max("ratio").alias("_year_max"))
    upto = Window.partitionBy("taxon_key").orderBy("year").rangeBetween(Window.unboundedPreceding, 0)
    running = yearly.select("taxon_key", "year", F.max("_year_max").over(upto).alias("ratchet"))
    return peaks.join(running, ["taxon_key", "year"], "left").select(
        AREA, "year", "taxon_key", "ratio", "ratchet")


def catch_ratchet_per_area(peaks: DataFrame) -> DataFrame:
    """Running maximum of the ratio of the same area and taxon over earlier years."""
    upto = Window.partitionBy(AREA, "taxon_key").orderBy("year").rangeBetween(
        Window.unboundedPreceding, 0)
    return peaks.select(AREA, "year", "taxon_key", "ratio", F.max("ratio").over(upto).alias("ratchet"))


def eligible_groups(ratchets: DataFrame) -> DataFrame:
    """(area, year, taxon) groups whose ratchet is below the limit."""
    return ratchets.filter(F.col("ratchet") < rules.RATCHET_LIMIT).select(
        AREA, "year", "taxon_key", F.col("ratchet").alias("peak_catch_ratio_ratchet_effect"))


def depth_eligible_records(qualifying: DataFrame, groups: DataFrame) -> DataFrame:
    return qualifying.filter(F.col(AREA).isNotNull()).join(groups, [AREA, "year", "taxon_key"]).select(
        "universal_data_id", AREA, "year", "taxon_key", "peak_catch_ratio_ratchet_effect")


def band_cells(area_cells: DataFrame, simple: DataFrame, depth_row_cell: DataFrame) -> DataFrame:
    """Each simple-area cell row with the depth bands of its cell in the area's zone."""
    zones = simple.select(SIMPLE, F.col("inherited_att_belongs_to_reconstruction_eez_id").alias("_zone"))
    cells = area_cells.join(zones, SIMPLE)
    bands = depth_row_cell.select(F.col("cell_id").alias("_band_cell"), F.col("eez_id").alias("_band_zone"), BAND)
    return cells.join(bands, (cells["cell_id"] == bands["_band_cell"]) & (cells["_zone"] == bands["_band_zone"])).select(
        SIMPLE, "cell_id", "water_area", BAND)


def depth_band_areas(area_cells: DataFrame, simple: DataFrame, depth_row_cell: DataFrame,
                     taxon_distribution: DataFrame) -> DataFrame:
    """Water area per (simple area, taxon, band) over cells where the taxon has any range row.

    Water is summed per (area, band, cell) before the range join, which repeats it per taxon.
    """
    per_cell = band_cells(area_cells, simple, depth_row_cell).groupBy(SIMPLE, BAND, "cell_id").agg(
        F.sum("water_area").alias("_water"))
    taxa = taxon_distribution.select("cell_id", "taxon_key")
    return per_cell.join(taxa, "cell_id").groupBy(SIMPLE, "taxon_key", BAND).agg(
        F.sum("_water").alias("water_area")).select(SIMPLE, "taxon_key", "water_area", BAND)


def depth_coverage(band_areas: DataFrame) -> DataFrame:
    """Share of the (area, taxon) habitat reached up to each band, and its first band."""
    pair = Window.partitionBy(SIMPLE, "taxon_key")
    upto = pair.orderBy(BAND).rangeBetween(Window.unboundedPreceding, 0)
    return band_areas.select(
        SIMPLE, BAND, "taxon_key",
        safe_ratio(F.sum("water_area").over(upto), F.sum("water_area").over(pair)).alias("ratio"),
        F.min(BAND).over(pair).alias("min_possible_row"),
    )


def depth_areas(coverage: DataFrame, eligible: DataFrame) -> DataFrame:
    """Coverage bands of (area, taxon) pairs with an eligible record, numbered 1..N.

    ``eligible`` is the eligible records or, equivalently and much smaller, the
    eligible (area, year, taxon) groups.
    """
    pairs = eligible.select(F.col(AREA).alias(SIMPLE), "taxon_key").distinct()
    kept = coverage.join(pairs, [SIMPLE, "taxon_key"], "left_semi")
    numbered = sequential_ids(kept, [SIMPLE, "taxon_key", BAND], "depth_adjustment_function_area_id")
    return numbered.select(
        F.col("depth_adjustment_function_area_id").cast("int"), SIMPLE, BAND, "taxon_key",
        F.col("ratio").alias("coverage_ratio"), "min_possible_row")


def depth_band_match(eligible: DataFrame, areas: DataFrame) -> DataFrame:
    """For each eligible (area, taxon, year), the bands with the smallest coverage at or
    above the ratchet; equal coverages (a band without water) all match.

    ``eligible`` is the eligible records or the eligible groups (the same keys).
    """
    groups = eligible.select(AREA, "taxon_key", "year", "peak_catch_ratio_ratchet_effect").distinct()
    bands = areas.select(F.col(SIMPLE).alias("_area"), F.col("taxon_key").alias("_taxon"),
                         "depth_adjustment_function_area_id", "coverage_ratio")
    reached = groups.join(
        bands,
        (groups[AREA] == bands["_area"]) & (groups["taxon_key"] == bands["_taxon"])
        & (bands["coverage_ratio"] >= groups["peak_catch_ratio_ratchet_effect"]),
    )
    group = Window.partitionBy(AREA, "taxon_key", "year", "peak_catch_ratio_ratchet_effect")
    return reached.withColumn("_first", F.min("coverage_ratio").over(group)).filter(
        F.col("coverage_ratio") == F.col("_first")).select(
        AREA, "taxon_key", "year", "depth_adjustment_function_area_id", "coverage_ratio")


def _moved(resolved: DataFrame, taxa: DataFrame, matches: DataFrame) -> DataFrame:
    """Records with the depth areas of their eligible group in place of their own area."""
    flagged = resolved.join(taxa.select("taxon_key", F.lit(True).alias("_depth_taxon")), "taxon_key", "left")
    eligible_area = F.when(qualifies(flagged) & F.col("_depth_taxon").isNotNull(), F.col(AREA))
    flagged = flagged.withColumn("_eligible_area", eligible_area)
    m = matches.select(F.col(AREA).alias("_m_area"), F.col("taxon_key").alias("_m_taxon"),
                       F.col("year").alias("_m_year"), "depth_adjustment_function_area_id")
    joined = flagged.join(
        m,
        (flagged["_eligible_area"] == m["_m_area"]) & (flagged["taxon_key"] == m["_m_taxon"])
        & (flagged["year"] == m["_m_year"]),
        "left",
    )
    moved = F.col("depth_adjustment_function_area_id").isNotNull()
    return joined.select(
        *[c for c in resolved.columns if c not in (AREA, "allocation_area_type_id")],
        F.when(moved, F.col("depth_adjustment_function_area_id")).otherwise(F.col(AREA)).alias(AREA),
        F.when(moved, F.lit(rules.AREA_DEPTH)).otherwise(F.col("allocation_area_type_id"))
        .alias("allocation_area_type_id"),
        moved.alias("internal_audit_depth_function_override"),
    )


def adjusted_records(resolved: DataFrame, taxa: DataFrame, matches: DataFrame) -> DataFrame:
    """Final fact table: qualifying records of an eligible group move to their depth areas
    (k matched bands give k rows), and every row gets the dense id of its area.

    Hybrid areas are almost as many as their records; the other areas are bounded by geography. Their ids are stored
    apart, so that most records get them without a shuffle.
    """
    hybrid = F.col("allocation_area_type_id").eqNullSafe(F.lit(rules.AREA_HYBRID_TYPE))
    located = _moved(resolved.filter(~hybrid), taxa, matches)
    unknown = resolved.filter(hybrid).withColumn("internal_audit_depth_function_override", F.lit(False))
    key = ["data_layer_id", "allocation_area_type_id", AREA]
    ids = sequential_ids(located.select(*key).unionByName(unknown.select(*key)).distinct(), key, "unique_area_id")
    return with_ids(located, stored(ids.filter(~hybrid)), key).select(*ADJUSTED_COLUMNS).unionByName(
        with_ids(unknown, ids.filter(hybrid), key).select(*ADJUSTED_COLUMNS))
