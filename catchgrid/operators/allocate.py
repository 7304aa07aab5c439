"""Allocation of each record's catch to the cells of its area.

Weights are computed once per simple area and taxon (``area_weights``), never per record. The total
weight behind a record is summed over that record's rows with a window on its id
(a record has at most a few rows), and the fan-out to cells is the last join, so
the largest rows - records times cells - are produced by it and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchgrid.functions.lookups import code_entries
from catchgrid.schemas import ALLOCATION_COLUMNS

UID = "universal_data_id"
UA = "unique_area_id"
SIMPLE = "allocation_simple_area_id"


def area_taxon_totals(weights: DataFrame) -> DataFrame:
    """Total weight of each (area, taxon) pair from weights by cell or by simple area; records' totals add these up."""
    return weights.groupBy(UA, "taxon_key").agg(F.sum("weight").alias("_pair_weight"))


def weight_totals(adjusted: DataFrame, totals: DataFrame) -> DataFrame:
    """Total weight behind each record id, pooled over its rows; only positive totals."""
    rows = adjusted.select(UID, UA, "taxon_key").join(totals, [UA, "taxon_key"])
    return rows.groupBy(UID).agg(F.sum("_pair_weight").alias("sum_relative_abundance")).filter(
        F.col("sum_relative_abundance") > 0)


def roster_fleets(code_list: DataFrame) -> DataFrame:
    return code_entries(code_list, "fishing_entity").filter(F.col("code_id").isNotNull()).select(
        F.col("code_id").alias("original_fishing_entity_id")).distinct()


def entity_roster(adjusted: DataFrame, code_list: DataFrame) -> DataFrame:
    """Listed fleets with their record counts, smallest first."""
    counts = adjusted.groupBy("original_fishing_entity_id").agg(F.count(F.lit(1)).alias("n_records"))
    fleets = code_entries(code_list, "fishing_entity").select(
        F.col("code_id").alias("fishing_entity_id"), "name")
    return fleets.join(counts, fleets["fishing_entity_id"] == counts["original_fishing_entity_id"]).select(
        F.col("fishing_entity_id").cast("int"), "name", F.col("n_records").cast("long")
    ).orderBy("n_records", "fishing_entity_id")


def pooled_rows(adjusted: DataFrame, totals: DataFrame, fleets: DataFrame | None,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Record rows that get an allocation, each with its record's pooled total weight."""
    rows = adjusted.select(UID, UA, "taxon_key", "catch_amount", "original_fishing_entity_id", *extra)
    if fleets is not None:
        rows = rows.join(fleets, "original_fishing_entity_id", "left_semi")
    rows = rows.join(totals, [UA, "taxon_key"], "left")
    pooled = F.sum("_pair_weight").over(Window.partitionBy(UID))
    return rows.withColumn("_record_weight", pooled).filter(F.col("_record_weight") > 0).drop("_pair_weight")


def allocate(adjusted: DataFrame, totals: DataFrame, weights: DataFrame, fleets: DataFrame | None,
             weighted: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (record row, cell of its area with a range row for its taxon).

    As written by the standard method the share is catch / total weight for every cell;
    ``weighted`` multiplies by the cell's weight so the shares add up to the catch.
    """
    return cell_shares(pooled_rows(adjusted, totals, fleets, extra).join(weights, [UA, "taxon_key"]), weighted, extra)


def cell_shares(cells: DataFrame, weighted: bool, extra: tuple[str, ...] = ()) -> DataFrame:
    """The catch of each cell from pooled record rows repeated for their weighted cells."""
    share = F.col("catch_amount") / F.col("_record_weight")
    if weighted:
        share = F.col("catch_amount") * F.col("weight") / F.col("_record_weight")
    return cells.select(
        UID, F.col(SIMPLE).alias("allocation_simple_id"), "cell_id", share.alias("allocated_catch"),
        "original_fishing_entity_id", *extra)


def allocation_result(allocated: DataFrame) -> DataFrame:
    return allocated.select(*ALLOCATION_COLUMNS)
