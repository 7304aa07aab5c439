"""Expansion of allocation areas to grid cells.

Simple areas list their cells directly, hybrid areas through their member simple
areas and depth areas through their bands. Layer-2 catch is kept out of protected
coastal cells unless the simple area allows coastal fishing for that layer.

``unique_area_cells`` expands only the (area, type, layer) triples that records
actually use, instead of expanding every area for every layer first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.functions.lookups import code_entries
from catchgrid.operators.depth import BAND, SIMPLE, band_cells

PARTS_PER_TASK = 30_000  # a few million cells


def depth_area_cells(areas: DataFrame, area_cells: DataFrame, simple: DataFrame,
                     depth_row_cell: DataFrame) -> DataFrame:
    """Cells of each depth area: its simple area's cells in bands from the first band up to
    the area's own band (a range join on the band, with the simple area as equi-key)."""
    cells = band_cells(area_cells, simple, depth_row_cell).withColumnRenamed(BAND, "_cell_band")
    d = areas.select("depth_adjustment_function_area_id", F.col(SIMPLE).alias("_d_area"),
                     F.col(BAND).alias("_d_band"), "min_possible_row")
    joined = d.join(
        cells,
        (d["_d_area"] == cells[SIMPLE])
        & (cells["_cell_band"] >= d["min_possible_row"]) & (cells["_cell_band"] <= d["_d_band"]),
    )
    return joined.select("depth_adjustment_function_area_id", SIMPLE, "cell_id", "water_area")


def coastal_cells(code_list: DataFrame) -> tuple[DataFrame, bool]:
    """Distinct protected coastal cell ids, and whether the list holds a null id.

    A null in the list makes 'cell not in list' unknown for every cell, so no cell
    passes the coastal test then; the flag is one scalar read from the fixed list.
    """
    entries = code_entries(code_list, "coastal_cell")
    has_null = len(entries.filter(F.col("code_id").isNull()).limit(1).collect()) > 0
    cells = entries.filter(F.col("code_id").isNotNull()).select(
        F.col("code_id").alias("_coastal_cell")).distinct()
    return cells, has_null


def mark_open(df: DataFrame, simple: DataFrame, coastal: DataFrame, coastal_has_null: bool) -> DataFrame:
    """Add ``_open``: whether layer-2 catch may lie in the cell. Protected coastal cells are open only where their
    simple area allows it."""
    allows = simple.select(SIMPLE, F.col("inherited_att_allows_coastal_fishing_for_layer2_data").alias("_allows"))
    marked = df.join(allows, SIMPLE, "left").join(
        coastal.select("_coastal_cell", F.lit(True).alias("_is_coastal")),
        F.col("cell_id") == F.col("_coastal_cell"), "left")
    not_in_list = F.lit(False) if coastal_has_null else F.col("_is_coastal").isNull()
    is_open = F.coalesce(F.col("_allows") == 1, F.lit(False)) | not_in_list
    return marked.withColumn("_open", is_open).drop("_allows", "_coastal_cell", "_is_coastal")


def _kept_in_layer() -> Column:
    return (F.col("data_layer_id") != rules.COASTAL_RESTRICTED_LAYER) | F.col("_open")


def keep_for_layer(df: DataFrame, simple: DataFrame, coastal: DataFrame, coastal_has_null: bool) -> DataFrame:
    """Drop layer-2 rows in protected coastal cells unless their simple area allows them."""
    return mark_open(df, simple, coastal, coastal_has_null).filter(_kept_in_layer()).drop("_open")


def piece_cells(area_cells: DataFrame, depth_cells: DataFrame, simple: DataFrame, code_list: DataFrame) -> DataFrame:
    """Cells of the pieces that areas consist of: whole simple areas, and depth areas (``_by_depth``)."""
    whole = area_cells.select(F.lit(False).alias("_by_depth"), F.col(SIMPLE).cast("int").alias("_piece"), SIMPLE,
                              "cell_id", "water_area")
    part = depth_cells.select(F.lit(True).alias("_by_depth"),
                              F.col("depth_adjustment_function_area_id").cast("int").alias("_piece"), SIMPLE,
                              "cell_id", "water_area")
    return mark_open(whole.unionByName(part), simple, *coastal_cells(code_list))


def expand(parts: DataFrame, pieces: DataFrame, key: str) -> DataFrame:
    """``parts``, rows with a ``_piece`` and a data layer, repeated for each cell of that piece.

    The cells of all pieces are bounded by the grid, while parts grow with the catch and their cells are hundreds of
    times as many. So parts are dealt out by ``key`` first and the pieces are sent to every task: no row is shuffled
    once it is repeated. Equal pieces of a layer follow each other, as their repeated cells take little room in a file.
    """
    tasks = max(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), parts.count() // PARTS_PER_TASK + 1)
    # Spark leaves out a sort below a join, unless a condition in between depends on the order of the rows.
    dealt = parts.repartition(tasks, key).sortWithinPartitions("data_layer_id", "_by_depth", "_piece", key).filter(
        F.monotonically_increasing_id() >= 0)
    return dealt.join(F.broadcast(pieces), ["_by_depth", "_piece"])


def generic_area_cells(members: DataFrame, pieces: DataFrame) -> DataFrame:
    """Every area's cells once per data layer, layer 2 without protected coastal cells.

    Members are repeated for the layers before they are repeated for their cells, so that each task lists one layer
    after another.
    """
    layer = F.explode(F.array(*map(F.lit, rules.DATA_LAYERS))).alias("data_layer_id")
    kind = F.when(F.col("_by_depth"), rules.AREA_DEPTH).otherwise(rules.AREA_SIMPLE)
    single = pieces.select(F.col("_piece").alias("generic_area_id"), kind.alias("allocation_area_type_id"), SIMPLE,
                           "cell_id", "water_area", "_open", layer)
    parts = members.select(F.col("hybrid_area_id").alias("generic_area_id"), F.lit(False).alias("_by_depth"),
                           F.col("contains_simple_area_id").cast("int").alias("_piece"), layer)
    hybrid = expand(parts, pieces, "generic_area_id").select(
        "generic_area_id", F.lit(rules.AREA_HYBRID_TYPE).alias("allocation_area_type_id"), SIMPLE, "cell_id",
        "water_area", "_open", "data_layer_id")
    return single.unionByName(hybrid).filter(_kept_in_layer()).select(
        F.col("generic_area_id").cast("int"), F.col(SIMPLE).cast("int"), "cell_id", "water_area",
        F.col("allocation_area_type_id").cast("int"), "data_layer_id")


def unique_areas(adjusted: DataFrame) -> DataFrame:
    """Distinct areas used by records, with their unique area id."""
    return adjusted.select("unique_area_id", "data_layer_id", "allocation_area_type_id",
                           "generic_allocation_area_id").distinct()


def used_parts(used: DataFrame, members: DataFrame) -> DataFrame:
    """The pieces of each used area: one for simple and depth areas, the members for hybrid areas."""
    areas = used.filter(
        F.col("generic_allocation_area_id").isNotNull()
        & F.col("data_layer_id").isin(*rules.DATA_LAYERS)
    ).select(
        "unique_area_id", "data_layer_id", "allocation_area_type_id",
        F.col("generic_allocation_area_id").cast("int").alias("_piece"))
    kind = F.col("allocation_area_type_id")
    cols = ["unique_area_id", "data_layer_id", (kind == rules.AREA_DEPTH).alias("_by_depth"), "_piece"]
    single = areas.filter(kind.isin(rules.AREA_SIMPLE, rules.AREA_DEPTH)).select(*cols)
    hybrid = areas.filter(kind == rules.AREA_HYBRID_TYPE).withColumnRenamed("_piece", "hybrid_area_id").join(
        members.select("hybrid_area_id", F.col("contains_simple_area_id").cast("int").alias("_piece")), "hybrid_area_id")
    return single.unionByName(hybrid.select(*cols))


def unique_area_cells(parts: DataFrame, pieces: DataFrame) -> DataFrame:
    """Cells of each used area, listed once per area rather than once per record; ``parts`` come from ``used_parts``."""
    return expand(parts, pieces, "unique_area_id").filter(_kept_in_layer()).select(
        "unique_area_id", F.col(SIMPLE).cast("int"), "cell_id", "water_area")
