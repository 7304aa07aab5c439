"""Reviews on small hand-worked rows, and area footprints against the cells of all areas."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from catchgrid.operators import reviews
from catchgrid.plans.pipeline import Pipeline
from catchgrid.schemas import INPUT_SCHEMAS

CATCH = INPUT_SCHEMAS["reconstructed_catch"]


def feed(spark, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in CATCH.names) for r in rows], CATCH)


def test_release_changes(spark):
    same = {"id": 1, "amount": 2.0, "ccamlr_area": None, "notes": "not archived"}
    old = feed(spark, same | {"notes": None}, {"id": 2, "amount": 5.0}, {"id": 3, "amount": 1.0, "year": 2000, "ccamlr_area": "a"})
    new = feed(spark, same, same, {"id": 3, "amount": None, "year": 2000, "ccamlr_area": "A"}, {"id": 4, "amount": 7.0})
    got = sorted(tuple(r) for r in reviews.catch_release_changes(old, new).collect())
    assert got == [(2, "withdrawn", None, 5.0, None), (3, "revised", ["amount", "ccamlr_area"], 1.0, None),
                   (4, "added", None, None, 7.0)]
    assert reviews.catch_release_changes(new, new).count() == 0


def test_catch_without_access(spark):
    records = spark.createDataFrame(
        [(1, 10, 2000, 5, 1.0), (1, 10, 2000, 6, 2.0), (1, 10, 2000, 6, 2.0), (1, 10, 2000, 99, None), (1, 10, 2005, 5, 4.0),
         (1, 0, 2000, 5, 1.0), (1, 999, 2000, 5, 1.0), (1, 11, 2000, 5, 1.0), (1, 12, 2000, 5, 1.0), (1, 77, 2000, 5, 1.0)],
        "fishing_entity_id int, eez_id int, year int, taxon_key int, amount double")
    taxa = spark.createDataFrame([(5, 3), (6, 4)], "taxon_key int, functional_group_id int")
    # Zone 11 is the fleet's home, zone 12 was declared later.
    zones = spark.createDataFrame([(0, None, None), (999, None, None), (10, 2, 1980), (11, 1, 1980), (12, None, 2001)],
                                  "eez_id int, is_home_eez_of_fishing_entity_id int, declaration_year int")
    access = spark.createDataFrame([(1, 10, 1999, 2001, "3; 4"), (1, 10, 2004, None, None), (2, 10, 2005, 2005, None)],
                                   "fishing_entity_id int, eez_id int, start_year int, end_year int, functional_group_id string")
    got = sorted(tuple(r) for r in reviews.catch_without_access(records, taxa, zones, access).collect())
    assert got == [(1, 10, 2000, 3, 4.0, True), (1, 10, 2005, 1, 4.0, False)]


def test_allocation_change(spark):
    kind = "original_fishing_entity_id int, year int, total_catch double"
    old = spark.createDataFrame([(1, 2000, 4.0), (1, 2001, 1.0), (2, 2000, 3.0)], kind)
    new = spark.createDataFrame([(1, 2000, 5.0), (1, 2001, 1.0 + 1e-12), (3, 2000, 2.0)], kind)
    got = {tuple(r[:2]): tuple(r[4:]) for r in reviews.allocation_change(old, new).collect()}
    assert got == {(1, 2000): (1.0, 0.25), (1, 2001): (0.0, 0.0), (2, 2000): (-3.0, -1.0), (3, 2000): (2.0, None)}


def test_footprints(spark, small_root):
    p = Pipeline.open(spark, small_root)
    cells = p.generic_area_cells.where("allocation_area_type_id = 2").groupBy("generic_area_id", "data_layer_id", "cell_id").agg(
        F.max("water_area").alias("w")).groupBy("generic_area_id", "data_layer_id").agg(F.count("*"), F.sum("w"))
    want = {tuple(r[:2]): tuple(r[2:]) for r in cells.collect()}
    rows = reviews.hybrid_area_footprint(p.hybrid_areas, p.hybrid_area_members, p.area_cells, p.simple_areas,
                                         p.snapshot.code_list, p.shared_resolved_records).collect()
    assert len(rows) == 3 * p.hybrid_areas.count() and want
    for r in rows:
        assert (r.n_cells, r.water_area) == pytest.approx(want.get((r.allocation_hybrid_area_id, r.data_layer_id), (0, 0.0)))
    assert sum(r.n_records for r in rows) == p.resolved_records.where(
        "allocation_area_type_id = 2 and generic_allocation_area_id is not null and data_layer_id in (1, 2, 3)").count()


def test_depth_band_choice(spark):
    records = spark.createDataFrame(
        [(1, 5, 2000, 2.0, True), (1, 5, 2000, None, True), (2, 5, 2000, 1.0, True), (3, 5, 2000, 4.0, True), (1, 5, 2001, None, True),
         (1, 5, 2000, 8.0, False)],
        "generic_allocation_area_id int, taxon_key int, year int, catch_amount double, internal_audit_depth_function_override boolean")
    areas = spark.createDataFrame([(1, 4, 0.5), (2, 4, 0.8), (3, 6, 1.0)], "depth_adjustment_function_area_id int, "
                                  "local_depth_adjustment_row_id int, coverage_ratio double")
    got = {tuple(r[:3]): tuple(r[3:]) for r in reviews.depth_band_choice_by_taxon(records, areas).collect()}
    assert set(got) == {(5, 2000, 4), (5, 2000, 6), (5, 2001, 4)}
    assert got[5, 2000, 4] == pytest.approx((3, 0.75, 3.0, 0.5, 0.6, 0.8))
    assert got[5, 2000, 6] == (1, 0.25, 4.0, 1.0, 1.0, 1.0)
    assert got[5, 2001, 4] == (1, 1.0, 0.0, 0.5, 0.5, 0.5)


def test_footprints_count_cells_without_lists_of_members(spark, small_root):
    p = Pipeline.open(spark, small_root)
    rows = reviews.hybrid_area_footprint(p.hybrid_areas, p.hybrid_area_members, p.area_cells, p.simple_areas,
                                         p.snapshot.code_list, p.shared_resolved_records)
    keys = re.findall(r"keys=\[(.*?cell_id.*?)\], functions", rows._jdf.queryExecution().executedPlan().toString())
    assert keys and not any("_members" in k for k in keys)
