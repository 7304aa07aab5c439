"""Hybrid areas and their members, with and without repairs, on small hand-worked rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from catchgrid import rules
from catchgrid.operators import hybrid
from catchgrid.rules import Repairs
from catchgrid.schemas import INPUT_SCHEMAS

COMBOS = [
    (100, "ices", 5, 27, "IVa", None, False, None), (101, "ices", 5, 27, "IVa", None, True, None),
    (102, "big_cell", 5, 27, None, 77, False, None), (103, "big_cell", 6, 27, None, 77, False, None),
]


@pytest.fixture(scope="module")
def combos(spark):
    return spark.createDataFrame(COMBOS, INPUT_SCHEMAS["zone_combo"])


@pytest.mark.parametrize("repairs, want", [
    (Repairs(), {(1, 1): 2, (1, 2): 2, (1, 3): 1, (2, 1): 1, (2, 2): 1}),
    (Repairs(match_fao=True), {(1, 1): 2, (1, 3): 1, (2, 1): 1, (2, 2): 1}),
    (Repairs(distinct_members=True), {(1, 1): 1, (1, 2): 1, (1, 3): 1, (2, 1): 1, (2, 2): 1}),
    (Repairs(match_combo_ids=True), {(1, 1): 2, (1, 2): 2, (1, 3): 1, (2, 1): 1, (2, 2): 1, (3, 4): 1}),
])
def test_members(spark, combos, repairs, want):
    areas = spark.createDataFrame(
        [(1, 27, rules.LAYER_EEZ, "5,5,9", rules.LAYER_HIGH_SEAS, "27", None),
         (2, 0, rules.LAYER_EEZ, "5", rules.LAYER_HIGH_SEAS, None, None),
         (3, 27, rules.LAYER_ICES, "5", rules.LAYER_HIGH_SEAS, "", "IVa")],
        "allocation_hybrid_area_id INT, fao_area_id INT, marine_layer_id_1 INT, area_ids_1 STRING, "
        "marine_layer_id_2 INT, area_ids_2 STRING, ices_area STRING").selectExpr(
        "*", "cast(null as int) big_cell_id", "cast(null as string) ccamlr_area", "cast(null as string) nafo_division")
    simple = spark.createDataFrame(
        [(1, rules.LAYER_EEZ, 5, 27), (2, rules.LAYER_EEZ, 5, 21), (3, rules.LAYER_HIGH_SEAS, 27, 27),
         (4, rules.LAYER_ICES, 100, 27), (5, rules.LAYER_ICES, 101, 27)],
        "allocation_simple_area_id INT, marine_layer_id INT, area_id INT, fao_area_id INT")
    rows = hybrid.hybrid_area_members(areas, simple, combos, repairs).collect()
    assert Counter((r.hybrid_area_id, r.contains_simple_area_id) for r in rows) == want
    assert len({r.row_id for r in rows}) == len(rows)


@pytest.mark.parametrize("repairs, want", [
    (Repairs(), {(1, False, "5"), (1, True, "0,5,6"), (3, False, None), (4, False, "8,9")}),
    (Repairs(exclusive_big_cell=True), {(1, False, "5"), (2, True, "0,5,6"), (3, False, None), (4, False, "8,9")}),
    (Repairs(null_lists_as_empty=True), {(1, False, "5"), (1, True, "0,5,6"), (3, False, "9"), (4, False, "8,9")}),
])
def test_areas(spark, combos, repairs, want):
    """Fleets 1 and 2 fished in a big cell, 3 and 4 at an unknown place; 2 has no zones at all, 3 no agreements."""
    contexts = spark.createDataFrame(
        [(1, 77, [5], []), (2, 77, None, None), (3, None, None, [9]), (4, None, [9], [8])],
        "fishing_entity_id INT, big_cell_id INT, agreement_eezs ARRAY<INT>, undeclared_eezs ARRAY<INT>").selectExpr(
        "*", "3 layer", "27 fao_area_id", "2000 year", "7 taxon_key", "cast(null as string) ices_area",
        "cast(null as string) ccamlr_area", "cast(null as string) nafo_division")
    rows = hybrid.hybrid_areas(contexts, combos, repairs).collect()
    assert {(r.fishing_entity_id, r.reassign_to_unknown_fishing_entity, r.area_ids_1) for r in rows} == want
    assert sorted(r.allocation_hybrid_area_id for r in rows) == list(range(1, len(want) + 1))


def test_contexts_are_matched_with_zones_in_several_tasks(spark):
    contexts = spark.createDataFrame([(i, 21, 1990) for i in range(200)], "fishing_entity_id INT, fao_area_id INT, year INT")
    combos = spark.createDataFrame([("fao", 1, 21), ("fao", 2, 21)], "combo_kind STRING, eez_id INT, fao_area_id INT")
    zones = spark.createDataFrame([(1, 1995, 5, True), (2, 1980, 6, True)], "eez_id INT, declaration_year INT, "
                                  "is_home_eez_of_fishing_entity_id INT, is_currently_used_for_reconstruction BOOLEAN")
    found = hybrid.undeclared_eezs(contexts, combos, zones)
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    assert {r.fishing_entity_id for r in rows} == set(range(200)) - {5} and all(r.eezs == [1] for r in rows)
    assert len({r.task for r in rows}) > 1
