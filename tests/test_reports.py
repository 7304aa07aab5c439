"""Allocation reports equal a direct computation over the expanded contributions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from catchgrid.operators import allocate, reports
from catchgrid.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def setup(spark, small_root):
    p = Pipeline.open(spark, small_root)
    pooled = allocate.pooled_rows(p.adjusted_records, p.area_taxon_totals, p.roster_fleets, ("year",))
    rows = reports.record_rows(pooled)
    # The expanded contributions, record row by cell, computed directly.
    contributions = pooled.join(p.cell_weights, ["unique_area_id", "taxon_key"]).withColumn(
        "c", F.col("catch_amount") * F.col("weight") / F.col("_record_weight")).filter(F.col("c").isNotNull())
    return p, rows, contributions


def _close(a, b):
    assert set(a) == set(b)
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (k, x, y)


def test_by_cell_year(setup):
    p, rows, c = setup
    got = {(r[0], r[1]): (r[2], r[3]) for r in reports.allocated_catch_by_cell_year(rows, p.cell_weights).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in c.groupBy("cell_id", "year").agg(
        F.sum("c"), F.count_distinct("universal_data_id")).collect()}
    _close(got, want)


def test_by_entity_year(setup):
    p, rows, c = setup
    got = {(r[0], r[1]): (r[2], r[3]) for r in reports.allocated_catch_by_entity_year(rows, p.cell_weights).collect()}
    want = {(r[0], r[1]): (r[2], r[3]) for r in c.groupBy("original_fishing_entity_id", "year").agg(
        F.sum("c"), F.count_distinct(F.when(F.col("c") > 0, F.col("cell_id")))).collect()}
    _close(got, want)


def test_cells_by_simple_area_give_the_same_reports(setup):
    p, rows, _ = setup
    for of_cells, of_parts, keys in (
            (reports.allocated_catch_by_entity_year(rows, p.cell_weights), reports.allocated_catch_by_entity_year(rows, p.weights), 2),
            (reports.allocated_catch_by_taxon_year(rows, p.cell_weights),
             reports.allocated_catch_by_taxon_year(rows, p.weights, p.area_weights), 2),
            (reports.distinct_cells_approx(rows, p.cell_weights), reports.distinct_cells_approx(rows, p.weights), 1)):
        _close(*({r[:keys]: r[keys:] for r in df.collect()} for df in (of_parts, of_cells)))


def test_by_taxon_year(setup):
    p, rows, c = setup
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in reports.allocated_catch_by_taxon_year(rows, p.cell_weights).collect()}
    want = {(r[0], r[1]): (r[2], r[3], r[4]) for r in c.groupBy("taxon_key", "year").agg(
        F.sum("c"), F.count_distinct(F.when(F.col("c") > 0, F.col("cell_id"))),
        F.count_distinct("universal_data_id")).collect()}
    _close(got, want)


def test_by_eez_year(setup):
    p, rows, c = setup
    zones = p.simple_areas.select("allocation_simple_area_id",
                                  F.col("inherited_att_belongs_to_reconstruction_eez_id").alias("eez_id"))
    got = {(r[0], r[1]): (r[2],) for r in reports.allocated_catch_by_eez_year(rows, p.cell_weights, p.simple_areas).collect()}
    want = {(r[0], r[1]): (r[2],) for r in c.join(zones, "allocation_simple_area_id", "left").groupBy(
        "eez_id", "year").agg(F.sum("c")).collect()}
    _close(got, want)


def test_weighted_allocation_sums_to_catch(setup):
    p, _, _ = setup
    alloc = p.allocation(weighted=True)
    single = p.adjusted_records.groupBy("universal_data_id").count().filter("count = 1").select("universal_data_id")
    sums = alloc.join(single, "universal_data_id").groupBy("universal_data_id").agg(F.sum("allocated_catch").alias("s"))
    check = sums.join(p.adjusted_records.select("universal_data_id", "catch_amount"), "universal_data_id")
    bad = check.filter(F.abs(F.col("s") - F.col("catch_amount")) > 1e-6 * F.greatest(F.lit(1.0), F.abs("catch_amount")))
    assert check.count() > 0 and bad.count() == 0


def test_top_cells_and_percentiles(setup):
    p, rows, _ = setup
    by_cell = reports.allocated_catch_by_cell_year(rows, p.cell_weights)
    top = reports.top_cells_by_catch(by_cell).collect()
    per_year = {}
    for r in by_cell.collect():
        per_year.setdefault(r["year"], []).append((-r["total_catch"], r["cell_id"]))
    for r in top:
        assert sorted(per_year[r["year"]])[r["rank"] - 1][1] == r["cell_id"]
    for r in reports.cell_catch_percentiles(by_cell).collect():
        values = sorted(-v for v, _ in per_year[r["year"]])
        n = len(values)
        assert r["n_cells"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            # Tied values share one rank span: v may stand for any rank from the
            # count below it plus one up to the count at or below it.
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            assert below + 1 - (0.01 * n + 1) <= target <= at_or_below + 0.01 * n + 1
