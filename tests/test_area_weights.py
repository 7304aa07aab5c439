"""Weights by parts of areas, on small areas worked out by hand."""

from __future__ import annotations

import pytest

from catchgrid.operators import area_weights
from catchgrid.operators.area_weights import AreaWeights
from catchgrid.schemas import INPUT_SCHEMAS

TAXON = 9


@pytest.fixture(scope="module")
def weights(spark) -> AreaWeights:
    """Areas 1 (cells 11, 12, 13) and 2 (cell 13), and used areas of every type over them."""
    used = spark.createDataFrame(
        [(100, 1, 1, 1), (101, 2, 1, 1), (200, 1, 2, 7), (201, 2, 2, 7), (300, 1, 3, 31), (301, 1, 3, 33), (400, 9, 1, 1), (401, 1, 2, None)],
        "unique_area_id LONG, data_layer_id INT, allocation_area_type_id INT, generic_allocation_area_id INT")
    members = spark.createDataFrame([(0, 7, 1), (1, 7, 2), (2, 7, 2)],
                                    "row_id LONG, hybrid_area_id INT, contains_simple_area_id INT")
    depth_areas = spark.createDataFrame([(31, 1, 2), (33, 1, 5)], "depth_adjustment_function_area_id INT, "
                                        "allocation_simple_area_id INT, local_depth_adjustment_row_id INT")
    simple = spark.createDataFrame([(1, 50, 0), (2, 51, 1)], "allocation_simple_area_id INT, "
                                   "inherited_att_belongs_to_reconstruction_eez_id INT, "
                                   "inherited_att_allows_coastal_fishing_for_layer2_data INT")
    cells = spark.createDataFrame([(1, 11, 10.0), (1, 12, 20.0), (1, 13, 40.0), (2, 13, 40.0)],
                                  "allocation_simple_area_id INT, cell_id INT, water_area DOUBLE")
    codes = spark.createDataFrame([("coastal_cell", 13, None, None, None)], INPUT_SCHEMAS["code_list"])
    ranges = spark.createDataFrame([(1, TAXON, 11, 0.5), (2, TAXON, 12, None), (3, TAXON, 13, 0.25), (4, 8, 11, 1.0)],
                                   INPUT_SCHEMAS["taxon_distribution"])
    bands = spark.createDataFrame([(1, 50, 13), (2, 50, 12), (3, 50, 11), (5, 50, 11), (1, 51, 11)], INPUT_SCHEMAS["depth_row_cell"])
    pairs = used.selectExpr("unique_area_id", f"{TAXON} AS taxon_key")
    parts = area_weights.area_parts(used, members, depth_areas)
    open_cells = area_weights.open_cells(cells, simple, codes)
    return AreaWeights(pairs, parts, area_weights.part_cells(pairs, parts, open_cells, ranges, bands))


def test_weights_by_cell(weights):
    """Cell 13 is a protected coastal cell, which area 1 closes to layer 2; area 7 lists area 2 twice."""
    found = sorted((r[0], r[2], r[3], r[4] or 0.0) for r in weights.by_cell().collect())
    first, second = [(1, 11, 5.0), (1, 12, 0.0), (1, 13, 10.0)], [(2, 13, 10.0)] * 2
    assert found == [(area, *x) for area, rows in (
        (100, first), (101, first[:2]), (200, first + second), (201, first[:2] + second), (300, first[1:]),
        (301, sorted(first + first[:1]))) for x in rows]


def test_weights_by_area_are_those_of_its_cells(weights):
    found = sorted((r[0], r[2], r[3]) for r in weights.by_area().collect())
    assert found == [(100, 1, 15.0), (101, 1, 5.0), (200, 1, 15.0), (200, 2, 10.0), (200, 2, 10.0), (201, 1, 5.0),
                     (201, 2, 10.0), (201, 2, 10.0), (300, 1, 10.0), (301, 1, 20.0)]


def test_cells_are_kept_once_per_simple_area(weights):
    """Two used areas of each type share one copy of the cells; only depth areas add a row per band."""
    assert weights.cells.count() == 3 + 1 + 4
