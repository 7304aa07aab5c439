"""Cells of areas: rows are dealt out before they are repeated for their cells, not after."""

from __future__ import annotations

import re

import pytest

from catchgrid.operators import cells
from catchgrid.plans.pipeline import Pipeline


@pytest.fixture()
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def shuffles(df) -> list[str]:
    return re.findall(r"(?<!Broadcast)Exchange (.*)", df._jdf.queryExecution().executedPlan().toString())


def test_only_the_parts_of_areas_are_shuffled(spark, small_root, no_broadcast):
    p = Pipeline.open(spark, small_root)
    for df in (p.generic_area_cells, p.unique_area_cells, p.unique_area_cells.groupBy("unique_area_id", "cell_id").count()):
        assert len(shuffles(df)) == 1 and "REPARTITION_BY_NUM" in shuffles(df)[0]


def test_cells_of_each_kind_of_area_and_layer(spark):
    """Areas 1 and 2 have two cells each, the second of them closed to layer 2; depth area 1 is one cell of area 2."""
    pieces = spark.createDataFrame(
        [(False, 1, 1, 10, 1.0, True), (False, 1, 1, 11, 2.0, False), (False, 2, 2, 20, 3.0, True),
         (False, 2, 2, 21, 4.0, False), (True, 1, 2, 21, 4.0, False)],
        "_by_depth BOOLEAN, _piece INT, allocation_simple_area_id INT, cell_id INT, water_area DOUBLE, _open BOOLEAN")
    members = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 2)], "hybrid_area_id INT, contains_simple_area_id INT")
    used = spark.createDataFrame([(100, 1, 1, 1), (200, 2, 2, 1), (300, 3, 2, 2), (400, 1, 3, 1), (500, 1, 1, None), (600, 9, 1, 1)],
                                 "unique_area_id LONG, data_layer_id INT, allocation_area_type_id INT, generic_allocation_area_id INT")
    listed = cells.unique_area_cells(cells.used_parts(used, members), pieces)
    assert sorted((r[0], r[2]) for r in listed.collect()) == [
        (100, 10), (100, 11), (200, 10), (200, 20), (300, 20), (300, 20), (300, 21), (300, 21), (400, 21)]

    found = cells.generic_area_cells(members, pieces).select(
        "allocation_area_type_id", "generic_area_id", "cell_id", "data_layer_id").collect()
    areas = [(1, 1, 10), (1, 1, 11), (1, 2, 20), (1, 2, 21), (2, 1, 10), (2, 1, 11), (2, 1, 20), (2, 1, 21),
             (2, 2, 20), (2, 2, 20), (2, 2, 21), (2, 2, 21), (3, 1, 21)]
    assert sorted(map(tuple, found)) == sorted((*a, layer) for a in areas for layer in (1, 2, 3) if layer != 2 or a[2] in (10, 20))


def test_each_task_lists_one_layer_after_another(spark):
    pieces = spark.createDataFrame(
        [(False, 1, 1, 10, 1.0, True), (False, 1, 1, 11, 2.0, False)],
        "_by_depth BOOLEAN, _piece INT, allocation_simple_area_id INT, cell_id INT, water_area DOUBLE, _open BOOLEAN")
    members = spark.range(1, 100).selectExpr("cast(id as int) hybrid_area_id", "1 contains_simple_area_id")
    tasks = cells.generic_area_cells(members, pieces).where("allocation_area_type_id = 2").select("data_layer_id").rdd.glom().collect()
    layers = [[row[0] for row in task] for task in tasks]
    assert sum(map(len, layers)) == 99 * 5
    assert all(task == sorted(task) for task in layers)
