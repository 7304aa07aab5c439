"""Simple allocation areas and their grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchgrid.functions.ids import sequential_ids
from catchgrid.schemas import SIMPLE_AREA_COLUMNS

INHERITED = (
    "inherited_att_belongs_to_reconstruction_eez_id",
    "inherited_att_is_ifa",
    "inherited_att_allows_coastal_fishing_for_layer2_data",
)


def simple_areas(source: DataFrame) -> DataFrame:
    """Number the candidate areas 1..N in source-column order, inactive and repeated rows kept.

    The ocean area arrives as a double and is rounded half away from zero.
    """
    order = ["marine_layer_id", "area_id", "fao_area_id", "is_active", *INHERITED]
    numbered = sequential_ids(source.select(*order), order, "allocation_simple_area_id")
    return numbered.select(
        F.col("allocation_simple_area_id").cast("int"),
        "marine_layer_id",
        "area_id",
        F.round(F.col("fao_area_id"), 0).cast("int").alias("fao_area_id"),
        F.col("is_active").alias("active"),
        *INHERITED,
    ).select(*SIMPLE_AREA_COLUMNS)


def area_cells(simple: DataFrame, assignment: DataFrame) -> DataFrame:
    """Cells of the active simple areas, matched on layer, area and ocean area."""
    active = simple.filter(F.col("active") == 1).select(
        "allocation_simple_area_id", "marine_layer_id", "area_id", "fao_area_id")
    return assignment.join(active, ["marine_layer_id", "area_id", "fao_area_id"]).select(
        "allocation_simple_area_id", "cell_id", "water_area")


def simple_area_cells(simple: DataFrame, assignment: DataFrame) -> DataFrame:
    """``area_cells`` with a distinct row id per output row."""
    return area_cells(simple, assignment).select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col("allocation_simple_area_id").cast("int"),
        "cell_id",
        "water_area",
    )
