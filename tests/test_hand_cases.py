"""Hand-worked cases of the allocation rules on small rows built here."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from catchgrid.functions.columns import classify_area_type, list_holds_group
from catchgrid.operators import allocate, cells, depth, records
from catchgrid.schemas import INPUT_SCHEMAS


def test_area_type_first_match_wins(spark):
    rows = [(999, 27, 1, None, None), (0, 27, 1, None, None), (0, 21, 1, None, None),
            (5, 48, 2, None, None), (5, 21, 1, None, None), (5, 0, 1, None, None),
            (5, 21, 1, "N1", None), (5, 48, 1, None, "C1"), (None, 27, 1, None, None)]
    df = spark.createDataFrame(rows, "eez INT, fao INT, sector INT, nafo STRING, ccamlr STRING")
    got = [r[0] for r in df.select(classify_area_type(
        F.col("eez"), F.col("fao"), F.col("sector"), F.col("nafo"), F.col("ccamlr"))).collect()]
    assert got == ["Hybrid", "ICES", "High Seas", "IFA", "EEZ", None, "NAFO", "CCAMLR", "ICES"]


def test_main_feed_rows(spark):
    """Years, codes, stand-in taxa and area ids of a few worked records; a repeated row stays."""
    codes = spark.createDataFrame(
        [("year", 2000, None, True, None), ("year", 2021, None, False, None), ("sector_type", 1, "Industrial", None, None),
         ("sector_type", 2, "Artisanal", None, None), ("input_type", 2, "Reconstructed", None, None),
         ("taxon_substitute", 70, None, None, 71), ("taxon_substitute", 71, None, None, 72),
         ("ices_area", 4, "IVa", None, None), ("nafo_division", 6, "3K", None, None)], INPUT_SCHEMAS["code_list"])
    combos = spark.createDataFrame(
        [(11, "ices", 5, None, "IVa", None, False, None), (12, "ices", 5, None, "IVa", None, True, None),
         (13, "nafo", 5, None, "3K", None, False, None), (14, "ccamlr", 0, None, "48.1", None, False, None)],
        INPUT_SCHEMAS["zone_combo"])
    base = {"year": 2000, "sector_type_id": 1, "input_type_id": 2, "taxon_key": 9, "eez_id": 5, "fao_area_id": 27,
            "amount": 1.0}
    changes = [
        ({"ices_area_id": 4}, (9, "IVa", "ICES", 11)), ({"ices_area_id": 4, "sector_type_id": 2}, (9, "IVa", "ICES", 12)),
        ({"ices_area_id": 99}, (9, None, "ICES", None)), ({"fao_area_id": 21, "nafo_division_id": 6}, (9, None, "NAFO", 13)),
        ({"fao_area_id": 48, "ccamlr_area": "48.1", "eez_id": 0}, (9, None, "CCAMLR", 14)),
        ({"fao_area_id": 34, "eez_id": 0}, (9, None, "High Seas", 34)), ({"fao_area_id": 34}, (9, None, "EEZ", 5)),
        ({"fao_area_id": 34, "sector_type_id": 2}, (9, None, "IFA", 5)), ({"eez_id": 999}, (9, None, "Hybrid", None)),
        ({"fao_area_id": 34, "taxon_key": 70}, (71, None, "EEZ", 5)), ({"fao_area_id": 34, "taxon_key": 70}, (71, None, "EEZ", 5)),
        ({"year": 2021}, None), ({"year": None}, None), ({"sector_type_id": 9}, None), ({"input_type_id": 9}, None)]
    schema = INPUT_SCHEMAS["reconstructed_catch"]
    rows = [tuple({**base, "id": i, "raw_catch_id": i, **change}.get(f.name) for f in schema)
            for i, (change, _) in enumerate(changes)]
    found = records.normalise_main_feed(spark.createDataFrame(rows, schema), codes, combos).collect()
    assert {r.raw_catch_id: (r.taxon_key, r.ices_area, r.area_type, r.area_id) for r in found} == {
        i: want for i, (_, want) in enumerate(changes) if want}


def test_group_list_tokens_are_not_trimmed(spark):
    df = spark.createDataFrame([(None, 2), ("1;2", 2), ("12", 2), ("1; 2", 2), ("1;2", None), (None, None)],
                               "groups STRING, g INT")
    got = [r[0] for r in df.select(list_holds_group(F.col("groups"), F.col("g"))).collect()]
    assert got == [True, True, False, False, False, True]


def _weights(spark):
    # One record of catch 100 over three cells: (water, abundance) = (10, .5), (30, .5), (20, 0).
    adjusted = spark.createDataFrame([(1, 7, 5, 100.0, 3)],
                                     "universal_data_id LONG, unique_area_id LONG, taxon_key INT, "
                                     "catch_amount DOUBLE, original_fishing_entity_id INT")
    weights = spark.createDataFrame([(7, 5, 1, 11, 5.0), (7, 5, 1, 12, 15.0), (7, 5, 1, 13, 0.0)],
                                    "unique_area_id LONG, taxon_key INT, allocation_simple_area_id INT, "
                                    "cell_id INT, weight DOUBLE")
    return adjusted, weights, allocate.area_taxon_totals(weights)


def test_allocation_as_written_ignores_the_weight(spark):
    adjusted, weights, totals = _weights(spark)
    got = sorted(r["allocated_catch"] for r in allocate.allocate(adjusted, totals, weights, None).collect())
    assert got == [5.0, 5.0, 5.0]


def test_weighted_allocation_conserves_catch(spark):
    adjusted, weights, totals = _weights(spark)
    got = sorted(r["allocated_catch"] for r in allocate.allocate(adjusted, totals, weights, None, True).collect())
    assert got == [0.0, 25.0, 75.0]


def test_zero_weight_record_is_not_allocated(spark):
    adjusted, weights, _ = _weights(spark)
    zero = weights.withColumn("weight", F.lit(0.0))
    totals = allocate.area_taxon_totals(zero)
    assert allocate.weight_totals(adjusted, totals).count() == 0
    assert allocate.allocate(adjusted, totals, zero, None).count() == 0


def test_shared_ratchet_and_per_area_ratchet(spark):
    # One taxon, years 1-3; area X catches 20, 10, 100 and area Y 50, 100, 25.
    annual = spark.createDataFrame(
        [(1, 1, 9, 20.0), (1, 2, 9, 10.0), (1, 3, 9, 100.0), (2, 1, 9, 50.0), (2, 2, 9, 100.0), (2, 3, 9, 25.0)],
        "generic_allocation_area_id INT, year INT, taxon_key INT, sum_catch_amount DOUBLE")
    peaks = depth.peak_catch_ratio(annual)
    shared = {(r[0], r[1]): r[4] for r in depth.catch_ratchet(peaks).collect()}
    assert [shared[(1, y)] for y in (1, 2, 3)] == [0.5, 1.0, 1.0]
    assert [shared[(2, y)] for y in (1, 2, 3)] == [0.5, 1.0, 1.0]
    own = {(r[0], r[1]): r[4] for r in depth.catch_ratchet_per_area(peaks).collect()}
    assert [own[(1, y)] for y in (1, 2, 3)] == [0.2, 0.2, 1.0]
    assert [own[(2, y)] for y in (1, 2, 3)] == [0.5, 1.0, 1.0]


def test_zero_peak_gives_null_ratio(spark):
    annual = spark.createDataFrame([(1, 1, 9, 0.0), (1, 2, 9, 0.0)],
                                   "generic_allocation_area_id INT, year INT, taxon_key INT, sum_catch_amount DOUBLE")
    assert [r["ratio"] for r in depth.peak_catch_ratio(annual).collect()] == [None, None]


def _coverage(spark, waters):
    bands = spark.createDataFrame([(1, 9, w, b) for b, w in waters],
                                  "allocation_simple_area_id INT, taxon_key INT, water_area DOUBLE, "
                                  "local_depth_adjustment_row_id INT")
    return depth.depth_coverage(bands)


def test_coverage_rises_to_one(spark):
    got = sorted((r[1], r[3], r[4]) for r in _coverage(spark, [(2, 10.0), (3, 30.0), (5, 60.0)]).collect())
    assert got == [(2, 0.1, 2), (3, 0.4, 2), (5, 1.0, 2)]


def _match(spark, waters, ratchets):
    coverage = _coverage(spark, waters)
    number = F.row_number().over(Window.orderBy("local_depth_adjustment_row_id"))
    areas = coverage.select(number.alias("depth_adjustment_function_area_id"),
                            "allocation_simple_area_id", "local_depth_adjustment_row_id", "taxon_key",
                            F.col("ratio").alias("coverage_ratio"), "min_possible_row")
    eligible = spark.createDataFrame([(i, 1, 2000 + i, 9, r) for i, r in enumerate(ratchets)],
                                     "universal_data_id LONG, generic_allocation_area_id INT, year INT, "
                                     "taxon_key INT, peak_catch_ratio_ratchet_effect DOUBLE")
    matched = depth.depth_band_match(eligible, areas).join(
        areas.select("depth_adjustment_function_area_id", "local_depth_adjustment_row_id"),
        "depth_adjustment_function_area_id")
    return sorted((r["year"], r["local_depth_adjustment_row_id"]) for r in matched.collect())


def test_band_is_the_first_reaching_the_ratchet(spark):
    assert _match(spark, [(2, 10.0), (3, 30.0), (5, 60.0)], [0.05, 0.4, 0.41]) == [
        (2000, 2), (2001, 3), (2002, 5)]


def test_band_without_water_ties_and_doubles(spark):
    assert _match(spark, [(1, 10.0), (2, 0.0), (3, 10.0)], [0.3]) == [(2000, 1), (2000, 2)]


def _coastal(spark, coastal_ids, allows):
    simple = spark.createDataFrame([(1, allows)], "allocation_simple_area_id INT, "
                                                  "inherited_att_allows_coastal_fishing_for_layer2_data INT")
    rows = spark.createDataFrame([(1, 1, 2), (1, 2, 2)], "allocation_simple_area_id INT, cell_id INT, data_layer_id INT")
    code_list = spark.createDataFrame([("coastal_cell", c) for c in coastal_ids], "list_name STRING, code_id INT")
    listed, has_null = cells.coastal_cells(code_list)
    return sorted(r["cell_id"] for r in cells.keep_for_layer(rows, simple, listed, has_null).collect())


def test_coastal_cells_are_kept_out_of_layer_two(spark):
    assert _coastal(spark, [1], 0) == [2]
    assert _coastal(spark, [1], 1) == [1, 2]


def test_a_null_in_the_coastal_list_blocks_every_cell(spark):
    assert _coastal(spark, [1, None], 0) == []
    assert _coastal(spark, [1, None], 1) == [1, 2]
