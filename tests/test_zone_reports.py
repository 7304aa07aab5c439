"""Zone reports on hand-worked catches, and their totals against the cell and zone maps."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from catchgrid.operators import allocate, reports, zone_reports
from catchgrid.plans.pipeline import Pipeline

BY_ZONE = "eez_id int, taxon_key int, year int, tonnes double"


def test_stock_status(spark):
    catches = {1990: 20.0, 1991: 100.0, 1992: 60.0, 1993: 30.0, 1995: 5.0, 1996: 40.0, 1997: 9.0}
    rows = [(7, 1, y, c) for y, c in catches.items()] + [(0, 1, 1990, 5.0), (8, 1, 1990, 0.0), (None, 1, 1990, 3.0)]
    got = {r.year: (r.catch, r.peak_year, r.status) for r in
           zone_reports.stock_status_by_year(spark.createDataFrame(rows, BY_ZONE)).collect()}
    assert got == {
        1990: (20.0, 1991, "developing"), 1991: (100.0, 1991, "exploited"), 1992: (60.0, 1991, "exploited"),
        1993: (30.0, 1991, "overexploited"), 1994: (0.0, 1991, "collapsed"), 1995: (5.0, 1991, "collapsed"),
        1996: (40.0, 1991, "rebuilding"), 1997: (9.0, 1991, "collapsed")}


def test_ecosystem_indicators(spark):
    taxa = spark.createDataFrame([(1, 3.0), (2, 4.0), (3, None)], "taxon_key int, tl double")
    rows = [(7, 1, 2000, 0.0), (7, 1, 2001, 9.0), (7, 1, 2002, 9.0), (7, 2, 2002, 9.0), (7, 3, 2003, 1.0), (None, 1, 2001, 9.0)]
    got = {(r.eez_id, r.year): r[2:] for r in
           zone_reports.zone_ecosystem_indicators(spark.createDataFrame(rows, BY_ZONE), taxa).collect()}
    assert set(got) == {(7, 2000), (7, 2001), (7, 2002), (None, 2001)}
    assert got[7, 2000] == (0.0, None, 0.0, None)
    assert got[7, 2001] == got[None, 2001] == pytest.approx((9.0, 3.0, 100.0, 0.0))
    assert got[7, 2002] == pytest.approx((18.0, 3.5, 1100.0, math.log10(2) + 0.5))


def test_totals_agree_with_the_maps(spark, small_root):
    p = Pipeline.open(spark, small_root)
    pooled = allocate.pooled_rows(p.adjusted_records, p.area_taxon_totals, p.roster_fleets, ("year", *zone_reports.DIMENSIONS))
    rows = reports.record_rows(pooled)

    def totals(df, keys, value):
        return {tuple(r[:-1]): r[-1] for r in df.groupBy(*keys).agg(F.sum(value)).collect()}

    keys = ("taxon_key", "year", reports.FLEET, *zone_reports.DIMENSIONS)
    groups = zone_reports.catch_by_zone(pooled, p.cell_weights, p.simple_areas, keys)
    published = zone_reports.published_catch_table(groups, p.snapshot.eez_zone, p.snapshot.taxon, p.snapshot.code_list)
    zones = totals(reports.allocated_catch_by_eez_year(rows, p.cell_weights, p.simple_areas), ("eez_id", "year"), "total_catch")
    assert totals(published, ("eez_id", "year"), "tonnes") == pytest.approx(zones) and zones

    by_taxon = reports.allocated_catch_by_cell_taxon_year(rows, p.cell_weights)
    direct = pooled.join(p.cell_weights, ["unique_area_id", "taxon_key"]).where("catch_amount * weight is not null").groupBy(
        "cell_id", "taxon_key", "year").agg(F.count_distinct("universal_data_id").alias("n"))
    assert totals(by_taxon, ("cell_id", "taxon_key", "year"), "n_records") == totals(direct, ("cell_id", "taxon_key", "year"), "n")
