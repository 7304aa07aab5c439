"""Weights of allocation areas, kept per simple area instead of per used area.

A used area is a set of parts: a simple area as a whole or up to a depth band. Thousands of hybrid areas share the
same few simple areas, so the weight of a cell (water area x relative abundance) is computed once for each simple
area and taxon. The total of a used area is added up from those of its parts, and running sums over the bands give
the total of a depth area without its cells. Areas are expanded to cells only where a result lists cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.operators.cells import coastal_cells
from catchgrid.operators.depth import BAND, SIMPLE

UA = "unique_area_id"
PAIR = [UA, "taxon_key"]
PART_KEY = [SIMPLE, "taxon_key", "by_band"]


def area_parts(used: DataFrame, members: DataFrame, depth_areas: DataFrame) -> DataFrame:
    """(unique_area_id, allocation_simple_area_id, by_band, last_band, restricted) for each part of each used area.

    A part with by_band reaches to last_band only. Restricted parts leave out protected coastal cells. A simple area
    that a hybrid area lists twice is two parts.
    """
    areas = used.filter(F.col("data_layer_id").isin(*rules.DATA_LAYERS)).select(
        UA, "allocation_area_type_id", F.col("generic_allocation_area_id").alias("_area"),
        (F.col("data_layer_id") == rules.COASTAL_RESTRICTED_LAYER).alias("restricted"))

    def parts(kind: int, of: DataFrame, key: str, simple: str, band: Column, by_band: bool) -> DataFrame:
        found = of.select(F.col(key).alias("_area"), F.col(simple).cast("int").alias(SIMPLE), band.cast("int").alias("last_band"))
        return areas.filter(F.col("allocation_area_type_id") == kind).join(found, "_area").select(
            UA, SIMPLE, F.lit(by_band).alias("by_band"), "last_band", "restricted")

    simple = areas.filter((F.col("allocation_area_type_id") == rules.AREA_SIMPLE) & F.col("_area").isNotNull()).select(
        UA, F.col("_area").cast("int").alias(SIMPLE), F.lit(False).alias("by_band"), F.lit(0).alias("last_band"), "restricted")
    return simple.unionByName(
        parts(rules.AREA_HYBRID_TYPE, members, "hybrid_area_id", "contains_simple_area_id", F.lit(0), False)).unionByName(
        parts(rules.AREA_DEPTH, depth_areas, "depth_adjustment_function_area_id", SIMPLE, F.col(BAND), True))


def open_cells(area_cells: DataFrame, simple: DataFrame, code_list: DataFrame) -> DataFrame:
    """``area_cells`` with their area's zone and ``open``: whether layer-2 catch may lie in the cell."""
    coastal, has_null = coastal_cells(code_list)
    areas = simple.select(SIMPLE, F.col("inherited_att_belongs_to_reconstruction_eez_id").alias("_zone"),
                          (F.col("inherited_att_allows_coastal_fishing_for_layer2_data") == 1).alias("_allowed"))
    marked = area_cells.join(areas, SIMPLE).join(
        coastal.select(F.col("_coastal_cell").alias("cell_id"), F.lit(True).alias("_coastal")), "cell_id", "left")
    unlisted = F.lit(False) if has_null else F.col("_coastal").isNull()
    return marked.select(F.col(SIMPLE).cast("int"), "cell_id", "water_area", "_zone",
                         (F.coalesce(F.col("_allowed"), F.lit(False)) | unlisted).alias("open"))


def part_cells(pairs: DataFrame, parts: DataFrame, cells: DataFrame, taxon_distribution: DataFrame,
               depth_row_cell: DataFrame) -> DataFrame:
    """(allocation_simple_area_id, taxon_key, by_band, band, cell_id, weight, open), once for all areas that share it.

    ``pairs`` are the used areas and taxa, ``cells`` come from ``open_cells``. Rows by band repeat a cell for each of
    its bands in the area's zone; the others have band 0.
    """
    needed = pairs.join(parts, UA).select(*PART_KEY).distinct()
    ranges = taxon_distribution.select("taxon_key", "cell_id", "relative_abundance")
    weighted = needed.join(cells, SIMPLE).join(ranges, ["taxon_key", "cell_id"]).withColumn(
        "weight", F.col("water_area") * F.col("relative_abundance"))
    bands = depth_row_cell.select("cell_id", F.col("eez_id").alias("_zone"), F.col(BAND).alias("band"))
    columns = [*PART_KEY, F.col("band").cast("int"), "cell_id", "weight", "open"]
    whole = weighted.filter(~F.col("by_band")).withColumn("band", F.lit(0)).select(*columns)
    return whole.unionByName(weighted.filter("by_band").join(bands, ["cell_id", "_zone"]).select(*columns))


@dataclass
class AreaWeights:
    """Weights of the pairs of used area and taxon in ``pairs``, by ``parts`` and their ``cells``."""

    pairs: DataFrame
    parts: DataFrame
    cells: DataFrame

    def expand(self, rows: DataFrame) -> DataFrame:
        """``rows``, which have a used area and a taxon, repeated for each weighted cell of the area."""
        return self.cells_of(rows.join(self.parts, UA))

    def cells_of(self, rows: DataFrame) -> DataFrame:
        """``rows``, which have a part and a taxon, repeated for each weighted cell of the part."""
        reached = (F.col("band") <= F.col("last_band")) & (~F.col("restricted") | F.col("open"))
        return rows.join(self.cells, PART_KEY).filter(reached).drop("by_band", "last_band", "restricted", "band", "open")

    def by_cell(self) -> DataFrame:
        """Weight of each cell of a used (area, taxon) pair."""
        return self.expand(self.pairs).select(*PAIR, SIMPLE, "cell_id", "weight")

    def by_area(self) -> DataFrame:
        """Total weight of each part of a used (area, taxon) pair; no area is expanded to cells.

        A taxon has no cells before a depth area's first band, so the running sum at the last band is the total.
        """
        upto = Window.partitionBy(*PART_KEY).orderBy("band")
        sums = self.cells.groupBy(*PART_KEY, "band").agg(
            F.sum("weight").alias("_all"), F.sum(F.when(F.col("open"), F.col("weight"))).alias("_open")).select(
            *PART_KEY, F.col("band").alias("last_band"), F.sum("_all").over(upto).alias("_all"),
            F.sum("_open").over(upto).alias("_open"))
        total = F.when(F.col("restricted"), F.col("_open")).otherwise(F.col("_all"))
        return self.pairs.join(self.parts, UA).join(sums, [*PART_KEY, "last_band"]).select(*PAIR, SIMPLE, total.alias("weight"))
