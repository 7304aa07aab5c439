"""Reports on the allocated catch of zones: ecosystem indicators, stock status and the published catch table.

Weights are added up per (area, taxon, zone) first, so that catch is spread over zones without being
expanded to cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.functions.lookups import code_lookup
from catchgrid.operators.reports import FLEET, SIMPLE, UA

DIMENSIONS = ("sector_type_id", "gear_type_id", "catch_type_id", "reporting_status_id")
ENERGY_PER_LEVEL = 10.0    # a trophic level needs ten times the production of the one above it
WET_TO_CARBON = 9.0        # grams of catch that hold one gram of carbon
EQUAL = 1e-9               # of a stock's peak; catches closer than this are the same
FULL, COLLAPSED = 0.5, 0.1  # shares of the peak above which a stock is exploited, below which it has collapsed


def catch_by_zone(rows: DataFrame, weights: DataFrame, simple: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(eez_id, *keys, tonnes): weighted allocated catch of the zones that the receiving areas belong to.

    ``rows`` are record rows with their pooled weight. A group has a row if any contribution isn't null.
    """
    zones = simple.select(SIMPLE, F.col("inherited_att_belongs_to_reconstruction_eez_id").alias("eez_id"))
    shares = weights.filter(F.col("weight").isNotNull()).groupBy(UA, "taxon_key", SIMPLE).agg(
        F.sum("weight").alias("_weight")).join(zones, SIMPLE, "left").groupBy(UA, "taxon_key", "eez_id").agg(
        F.sum("_weight").alias("_weight"))
    kept = [k for k in keys if k != "taxon_key"]
    catch = rows.filter(F.col("catch_amount").isNotNull()).groupBy(UA, "taxon_key", *kept).agg(
        F.sum(F.col("catch_amount") / F.col("_record_weight")).alias("_share"))
    return catch.join(shares, [UA, "taxon_key"]).groupBy("eez_id", *keys).agg(
        F.sum(F.col("_share") * F.col("_weight")).alias("tonnes"))


def zone_ecosystem_indicators(by_zone: DataFrame, taxon: DataFrame) -> DataFrame:
    """Mean trophic level, primary production required and fishing-in-balance index per zone and year.

    ``by_zone`` has tonnes per eez_id, taxon_key and year. Taxa without a trophic level are left out. The
    index compares a year with the zone's first one with catch; both it and the mean level are null in
    years without catch.
    """
    levels = taxon.filter(F.col("tl").isNotNull()).select("taxon_key", "tl")
    tonnes, level = F.col("tonnes"), F.col("tl")
    years = by_zone.join(levels, "taxon_key").groupBy("eez_id", "year").agg(
        F.sum(tonnes).alias("total_catch"), F.sum(tonnes * level).alias("_levels"),
        F.sum(tonnes / WET_TO_CARBON * F.pow(F.lit(ENERGY_PER_LEVEL), level - 1)).alias("primary_production_required"))
    caught = F.col("total_catch") > 0
    years = years.withColumn("mean_trophic_level", F.when(caught, F.col("_levels") / F.col("total_catch")))
    first = F.min(F.when(caught, F.struct("year", "total_catch", "mean_trophic_level"))).over(Window.partitionBy("eez_id"))
    index = (F.log10(F.col("total_catch") / F.col("_first.total_catch"))
             + F.col("mean_trophic_level") - F.col("_first.mean_trophic_level"))
    return years.withColumn("_first", first).select(
        F.col("eez_id").cast("int"), F.col("year").cast("int"), "total_catch", "mean_trophic_level",
        "primary_production_required", F.when(caught, index).alias("fib_index"))


def stock_status_by_year(by_zone: DataFrame) -> DataFrame:
    """Status of each stock, a taxon in a zone, in every year from its first catch to its last.

    ``by_zone`` has tonnes per eez_id, taxon_key and year. Years without catch in between count as 0. High
    seas and stocks that never had a positive catch are left out.
    """
    key = ("eez_id", "taxon_key")
    stock = Window.partitionBy(*key)
    following = F.coalesce(F.lead("year").over(stock.orderBy("year")) - 1, F.col("year"))
    years = by_zone.filter(F.col("eez_id") > 0).withColumn("_until", following).select(
        *key, F.col("year").alias("_caught"), "tonnes", F.explode(F.sequence("year", "_until")).alias("year")).select(
        *key, "year", F.when(F.col("year") == F.col("_caught"), F.col("tonnes")).otherwise(0.0).alias("catch"))
    peaks = years.withColumn("_peak", F.max("catch").over(stock)).filter(F.col("_peak") > 0).withColumn(
        "peak_share", F.col("catch") / F.col("_peak"))
    share, year, peak_year = F.col("peak_share"), F.col("year"), F.col("peak_year")
    marked = peaks.withColumn("peak_year", F.min(F.when(share > 1 - EQUAL, year)).over(stock)).withColumn(
        "_low", F.min(F.when(year > peak_year, share)).over(stock)).withColumn(
        "_low_year", F.min(F.when((year > peak_year) & (share - F.col("_low") < EQUAL), year)).over(stock))
    status = (F.when(share >= FULL + EQUAL, "exploited")
              .when(year < peak_year, "developing")
              .when(share <= COLLAPSED - EQUAL, "collapsed")
              .when((year > F.col("_low_year")) & (F.col("_low") <= COLLAPSED - EQUAL), "rebuilding")
              .otherwise("overexploited"))
    return marked.select(*[F.col(k).cast("int") for k in key], year.cast("int"), "catch", peak_year.cast("int"),
                         "peak_share", status.alias("status"))


def published_catch_table(by_group: DataFrame, eez_zone: DataFrame, taxon: DataFrame, code_list: DataFrame) -> DataFrame:
    """Catch per zone, year, taxon, fleet and ``DIMENSIONS``, with the names that users read.

    Ids that are null or unlisted have null names; such rows stay.
    """
    def names(code: str, key: str, name: str) -> DataFrame:
        return code_lookup(code_list, code).select(F.col("code_id").alias(key), F.col("name").alias(name))

    groups = names("functional_group", "functional_group_id", "functional_group")
    taxa = taxon.select("taxon_key", "scientific_name", "common_name", "functional_group_id").join(
        groups, "functional_group_id", "left")
    rows = by_group.join(eez_zone.select("eez_id", F.col("name").alias("_zone")), "eez_id", "left").join(taxa, "taxon_key", "left")
    for code, key, name in (("fishing_entity", FLEET, "fleet"), ("sector_type", "sector_type_id", "sector"),
                            ("gear", "gear_type_id", "gear"), ("catch_type", "catch_type_id", "catch_type"),
                            ("reporting_status", "reporting_status_id", "reporting_status")):
        rows = rows.join(names(code, key, name), key, "left")
    zone = F.when(F.col("eez_id") == rules.HIGH_SEAS_EEZ, "High Seas").otherwise(F.col("_zone")).alias("zone_name")

    def whole(key: str):
        return F.col(key).cast("int")

    return rows.select(
        whole("eez_id"), zone, whole("year"), whole("taxon_key"), "scientific_name", "common_name", "functional_group",
        whole(FLEET), "fleet", whole("sector_type_id"), "sector", whole("gear_type_id"), "gear", whole("catch_type_id"),
        "catch_type", whole("reporting_status_id"), "reporting_status", "tonnes")
