"""Fisheries behind the allocated catch: competing fleets, access agreements, fishing grounds and sustainable yields."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchgrid.functions.columns import list_holds_group, safe_ratio
from catchgrid.operators.reports import FLEET

EQUAL = 1e-9  # relative difference below which two amounts are the same


def fleet_competition(by_fleet: DataFrame) -> DataFrame:
    """Pairs of fleets that caught from the same stocks in a year, and how much of their catch is contested.

    ``by_fleet`` has tonnes per eez_id, taxon_key, year and fleet. High seas and amounts that aren't above 0 are
    left out. A stock's contested catch is the smaller one of the two fleets. A stock meets itself once per pair
    of fleets, so that the rows between grow with the number of fleets, not of records.
    """
    caught = by_fleet.filter((F.col("eez_id") > 0) & (F.col("tonnes") > 0)).select(
        "eez_id", "taxon_key", "year", F.col(FLEET).alias("fleet"), "tonnes")
    totals = caught.groupBy("year", "fleet").agg(F.sum("tonnes").alias("total"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumnsRenamed({"fleet": f"fleet_{name}", "tonnes": f"_{name}", "total": f"_total_{name}"})

    pairs = side(caught, "a").join(side(caught, "b"), ["eez_id", "taxon_key", "year"]).filter("fleet_a < fleet_b").groupBy(
        "year", "fleet_a", "fleet_b").agg(F.count(F.lit(1)).alias("n_stocks"), F.sum(F.least("_a", "_b")).alias("shared_catch"))
    pairs = pairs.join(side(totals, "a"), ["year", "fleet_a"]).join(side(totals, "b"), ["year", "fleet_b"])
    return pairs.select(*[F.col(c).cast("int") for c in ("year", "fleet_a", "fleet_b")], "n_stocks", "shared_catch",
                        *[F.least(F.col("shared_catch") / F.col(f"_total_{x}"), F.lit(1.0)).alias(f"share_{x}") for x in "ab"])


def catch_by_access_agreement(by_fleet: DataFrame, taxon: DataFrame, agreements: DataFrame) -> DataFrame:
    """Catch that each access agreement supports, what of it no other one covers, and its share of the fleet's catch.

    ``by_fleet`` has tonnes per eez_id, taxon_key, year and fleet. Agreements without an end cover nothing. Catch
    under several agreements counts in each one's total, but is no one's sole catch. Catch is added up by
    functional group before it meets the agreements.
    """
    terms = agreements.select("id", F.col("fishing_entity_id").alias("fleet"), "eez_id", "start_year", "end_year",
                              F.col("functional_group_id").alias("_groups"))
    in_force = F.col("year").between(F.col("start_year"), F.col("end_year"))
    groups = by_fleet.withColumnRenamed(FLEET, "fleet").join(
        taxon.select("taxon_key", F.col("functional_group_id").alias("_group")), "taxon_key", "left")
    covered = groups.groupBy("fleet", "eez_id", "year", "_group").agg(F.sum("tonnes").alias("_tonnes")).join(
        terms, ["fleet", "eez_id"]).filter(in_force & list_holds_group(F.col("_groups"), F.col("_group")))
    others = F.count(F.lit(1)).over(Window.partitionBy("fleet", "eez_id", "year", "_group")) - 1
    found = covered.withColumn("_others", others).groupBy("id").agg(
        F.count_distinct("year").alias("n_years"), F.sum("_tonnes").alias("total_catch"),
        F.sum(F.when(F.col("_others") == 0, F.col("_tonnes"))).alias("sole_catch"))
    yearly = groups.groupBy("fleet", "year").agg(F.sum("tonnes").alias("_fleet_year"))
    whole = terms.select("id", "fleet", "start_year", "end_year").join(yearly, "fleet").filter(in_force).groupBy("id").agg(
        F.sum("_fleet_year").alias("_fleet_catch"))
    amounts = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("total_catch", "sole_catch")]
    return terms.join(found, "id", "left").join(whole, "id", "left").select(
        F.col("id").cast("int"), F.col("fleet").cast("int").alias("fishing_entity_id"), F.col("eez_id").cast("int"),
        F.coalesce("n_years", F.lit(0).cast("long")).alias("n_years"), *amounts,
        safe_ratio(F.coalesce("total_catch", F.lit(0.0)), F.col("_fleet_catch")).alias("fleet_share"))


def fishing_ground_expansion(by_cell: DataFrame, ocean_cell: DataFrame, catch_share: float = 0.9) -> DataFrame:
    """How the main fishing grounds spread over the ocean, by year.

    ``by_cell`` has total_catch per cell_id and year. The main grounds of a year are its best cells, ties by id, that
    together hold ``catch_share`` of its catch. A year's window holds at most all cells of the grid.
    """
    year = Window.partitionBy("year")
    before = F.coalesce(F.sum("total_catch").over(year.orderBy(F.desc("total_catch"), "cell_id").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = by_cell.filter(F.col("total_catch") > 0).select("year", "cell_id", "total_catch").withColumns(
        {"_before": before, "_all": F.sum("total_catch").over(year)})
    main = ranked.filter(F.col("_before") <= (catch_share - EQUAL) * F.col("_all")).withColumn(
        "_first", F.min("year").over(Window.partitionBy("cell_id"))).join(ocean_cell.select("cell_id", "water_area"), "cell_id", "left")
    water = F.coalesce("water_area", F.lit(0.0))
    years = main.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum(water).alias("water_area"),
        F.sum(F.when(F.col("_first") == F.col("year"), water).otherwise(0.0)).alias("new_water_area"))
    ocean = ocean_cell.agg(F.sum("water_area").alias("_ocean"))
    total = F.sum("new_water_area").over(Window.orderBy("year"))  # one row per year
    return years.withColumn("cumulative_water_area", total).join(ocean).select(
        F.col("year").cast("int"), "n_cells", "water_area", "new_water_area", "cumulative_water_area",
        safe_ratio(F.col("cumulative_water_area"), F.col("_ocean")).alias("ocean_share"))


GROWTH = 0.05 * np.arange(1, 31)       # yearly growth rates that are tried
CAPACITY = np.arange(1, 27) / 4        # carrying capacities, as powers of two of the highest catch
YIELD = "n_viable long, r double, k double, msy double, biomass_share double, catch_to_msy double"


def viable_histories(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Growth rates, capacities (powers of two) and last biomass of the pairs that a catch history allows.

    ``shares`` are yearly catches as shares of the highest one. Biomass, as a share of the capacity, grows
    logistically and loses the catch. It must never run out, and end low after low catches and higher after high ones.
    """
    rate, power = (x.ravel() for x in np.meshgrid(GROWTH, CAPACITY, indexing="ij"))
    biomass = np.full(len(rate), 0.7 if shares[0] < 0.5 - EQUAL else 0.45)
    low, high = (0.3, 0.7) if shares[-1] > 0.5 + EQUAL else (0.01, 0.4)
    for share in shares:
        biomass = biomass + rate * biomass * (1 - biomass) - share / 2 ** power
        alive = biomass >= 0.01 - EQUAL
        rate, power, biomass = rate[alive], power[alive], biomass[alive]
    fits = (biomass >= low - EQUAL) & (biomass <= high + EQUAL)
    return rate[fits], power[fits], biomass[fits]


def stock_sustainable_yield(status: DataFrame, min_years: int = 10) -> DataFrame:
    """Maximum sustainable yield and remaining biomass of each stock, estimated from its catch history alone.

    ``status`` is the result of ``zone_reports.stock_status_by_year``. Stocks with fewer than ``min_years`` years are
    left out. Estimates are means over all viable pairs of growth rate and capacity, and null if there are none.
    """
    stocks = status.groupBy("eez_id", "taxon_key").agg(
        F.sort_array(F.collect_list(F.struct("year", "peak_share", "catch"))).alias("years"), F.max("catch").alias("peak")).filter(
        F.size("years") >= min_years).select("eez_id", "taxon_key", "peak", F.col("years.peak_share").alias("shares"),
                                             F.element_at("years.catch", -1).alias("last"))

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for stock in batch.itertuples(index=False):
                rate, power, biomass = viable_histories(np.asarray(stock.shares, float))
                if not len(rate):
                    rows.append((stock.eez_id, stock.taxon_key, 0, *[None] * 5))
                    continue
                r, k = float(np.exp(np.log(rate).mean())), float(stock.peak * 2 ** power.mean())
                rows.append((stock.eez_id, stock.taxon_key, len(rate), r, k, r * k / 4, float(biomass.mean()), stock.last / (r * k / 4)))
            yield pd.DataFrame(rows, columns=names)

    schema = f"eez_id int, taxon_key int, {YIELD}"
    names = [c.split()[0] for c in schema.split(", ")]
    return stocks.mapInPandas(estimate, schema)
