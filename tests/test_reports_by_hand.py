"""Reports and table reviews on small rows with results worked out by hand."""

from __future__ import annotations

from catchgrid.operators import quality, reports
from catchgrid.schemas import CATCH_RECORD_SCHEMA, INPUT_SCHEMAS


def table(spark, schema, *rows: dict):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def found(df) -> set:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def records(spark, *rows: tuple):
    names = ("area_type", "fishing_entity_id", "eez_id", "year", "amount")
    return table(spark, CATCH_RECORD_SCHEMA, *(dict(zip(names, r)) for r in rows))


def test_summary_by_area_type(spark):
    rows = records(spark, ("EEZ", 1, 5, 2000, 2.0), ("EEZ", 1, 5, 2000, 2.0), ("EEZ", None, 5, 2000, None),
                   ("EEZ", 2, 5, 2001, None), (None, 3, 5, None, 1.0))
    assert found(reports.catch_summary_by_area_type(rows)) == {
        ("EEZ", 2000, 3, 4.0, 1), ("EEZ", 2001, 1, None, 1), (None, None, 1, 1.0, 1)}


def test_hybrid_share(spark):
    rows = records(spark, ("Hybrid", 1, 5, 2000, 1.0), ("EEZ", 1, 5, 2000, 3.0), (None, 1, 5, 2000, None),
                   ("Hybrid", 2, 5, 2000, None), ("Hybrid", None, 5, 2000, 2.0))
    assert found(reports.hybrid_share_by_entity(rows)) == {
        (1, 4.0, 1.0, 0.25), (2, 0.0, 0.0, None), (None, 2.0, 2.0, 1.0)}


def test_zone_trend(spark):
    rows = records(spark, ("EEZ", 1, 5, 2000, 2.0), ("IFA", 1, 5, 2000, 1.0), ("EEZ", 1, 5, 2001, 7.0),
                   ("EEZ", 1, 5, 2003, None), ("EEZ", 1, 5, 2004, 1.0), ("High Seas", 1, 5, 2002, 9.0))
    assert found(reports.eez_catch_trend(rows)) == {
        (5, 2000, 3.0, None, None), (5, 2001, 7.0, 3.0, 4.0), (5, 2003, None, None, None), (5, 2004, 1.0, None, None)}


def test_conservation(spark):
    rows = records(spark, ("EEZ", 1, 5, 2000, 5.0), ("EEZ", 1, 5, 2000, None), ("EEZ", 2, 5, 2000, None), ("EEZ", None, 5, 2000, 3.0))
    allocated = spark.createDataFrame([(1, 2000, 4.0, 9), (1, 2001, 8.0, 9)],
                                      "original_fishing_entity_id INT, year INT, total_catch DOUBLE, n_cells LONG")
    assert found(reports.allocation_conservation_check(rows, allocated)) == {
        (1, 2000, 5.0, 4.0, 1.0), (2, 2000, 0.0, 0.0, 0.0), (None, 2000, 3.0, 0.0, 3.0)}


def test_access_zones(spark):
    names = ("fishing_entity_id", "eez_id", "start_year", "end_year")
    agreements = table(spark, INPUT_SCHEMAS["access_agreement"], *(dict(zip(names, r)) for r in [
        (1, 5, 1999, 2001), (1, 5, 2001, 2001), (1, 6, 2001, 2009), (2, 5, None, 2001), (2, 5, 2001, 2000), (3, None, 2000, 2000)]))
    years = table(spark, INPUT_SCHEMAS["code_list"], *(
        {"list_name": "year", "code_id": year, "flag": flag} for year, flag in [(2000, True), (2001, True), (2002, False)]))
    assert found(reports.access_zone_count_by_entity_year(agreements, years)) == {(1, 2000, 1, 1), (1, 2001, 2, 3)}


def test_depth_adjusted_share(spark):
    rows = spark.createDataFrame([(7, True, 2.0), (7, True, None), (7, False, 9.0), (7, None, 9.0), (8, False, 1.0)],
                                 "taxon_key INT, internal_audit_depth_function_override BOOLEAN, catch_amount DOUBLE")
    assert found(reports.depth_adjusted_share_by_taxon(rows)) == {(7, 4, 2, 2.0, 0.5), (8, 1, 0, 0.0, 0.0)}


def test_foreign_share(spark):
    """One record over a home zone, a foreign one, an unlisted one, the high seas and an area without a zone."""
    rows = spark.createDataFrame(
        [(1, 7, 2000, 3, 10.0, 10.0, 1), (1, 7, 2001, 3, None, 10.0, 1)],
        "unique_area_id INT, taxon_key INT, year INT, original_fishing_entity_id INT, catch_amount DOUBLE, "
        "_record_weight DOUBLE, _record_rows LONG")
    weights = spark.createDataFrame(
        [(1, 7, area, 100 + area, weight) for area, weight in enumerate((1.0, 2.0, 3.0, 3.0, 1.0))],
        "unique_area_id INT, taxon_key INT, allocation_simple_area_id INT, cell_id INT, weight DOUBLE")
    areas = spark.createDataFrame(list(enumerate((50, 51, 52, 0, None))),
                                  "allocation_simple_area_id INT, inherited_att_belongs_to_reconstruction_eez_id INT")
    zones = table(spark, INPUT_SCHEMAS["eez_zone"], {"eez_id": 50, "is_home_eez_of_fishing_entity_id": 3},
                  {"eez_id": 51, "is_home_eez_of_fishing_entity_id": 4}, {"eez_id": 0})
    assert found(reports.foreign_zone_catch_share(rows, weights, areas, zones)) == {(3, 2000, 10.0, 5.0, 3.0, 0.5)}


def test_orphaned_cell_assignments(spark):
    cells = table(spark, INPUT_SCHEMAS["ocean_cell"], {"cell_id": 1, "water_area": 5.0})
    areas = table(spark, INPUT_SCHEMAS["simple_area_source"], {"marine_layer_id": 1, "area_id": 2, "fao_area_id": 27.0})
    names = ("id", "marine_layer_id", "area_id", "fao_area_id", "cell_id", "water_area")
    rows = table(spark, INPUT_SCHEMAS["area_cell_assignment"], *(dict(zip(names, r)) for r in [
        (1, 1, 2, 27, 1, 5.0), (2, 1, 2, 27, 9, 5.0), (3, 1, 2, 21, 1, 9.0), (4, 1, 2, 27, 1, 5.1), (5, 1, 2, 27, None, 1.0)]))
    assert found(quality.area_cell_orphans(rows, cells, areas)) == {
        (2, "unknown_cell"), (3, "unknown_area"), (4, "excess_water"), (5, "unknown_cell")}


def test_species_ranges(spark):
    cells = table(spark, INPUT_SCHEMAS["ocean_cell"], {"cell_id": 1}, {"cell_id": 2})
    taxa = table(spark, INPUT_SCHEMAS["taxon"], {"taxon_key": 7})
    names = INPUT_SCHEMAS["taxon_distribution"].names
    rows = table(spark, INPUT_SCHEMAS["taxon_distribution"], *(dict(zip(names, r)) for r in [
        (1, 7, 1, 0.5), (2, 7, 1, 0.5), (3, 7, 2, None), (4, 7, 2, 1.5), (5, 8, 2, 0.5), (6, 7, 9, 0.5), (7, 7, 1, 1.0)]))
    assert found(quality.taxon_distribution_validation(rows, taxa, cells)) == {
        (2, "repeated_pair"), (3, "null_abundance"), (4, "abundance_out_of_range"), (5, "unknown_taxon"),
        (6, "unknown_cell"), (7, "repeated_pair")}


def test_gridded_feed(spark):
    """Each row fails one rule more than the next, but for the last, which passes."""
    codes = table(spark, INPUT_SCHEMAS["code_list"], *(
        dict(zip(("list_name", "code_id", "flag"), r)) for r in [
            ("big_cell", 1, False), ("big_cell", 2, True), ("fishing_entity", 3, None), ("year", 2000, True), ("year", 2021, False)]))
    names = ("row_id", "catch", "big_cell_id", "catch_type_id", "fishing_entity_id", "year")
    rows = table(spark, INPUT_SCHEMAS["gridded_catch"], *(dict(zip(names, r)) for r in [
        (1, None, None, 9, 9, 2021), (2, -1.0, None, 9, 9, 2021), (3, 0.0, None, 9, 9, 2021), (4, 0.0, 2, 9, 9, 2021),
        (5, 0.0, 1, None, 9, 2021), (6, 0.0, 1, 2, 9, 2021), (7, 0.0, 1, 2, 3, 2021), (8, 0.0, 1, 2, 3, 2000)]))
    reasons = ("null_catch", "negative_catch", "unknown_big_cell", "land_locked", "no_input_type", "unknown_fleet", "late_year")
    assert found(quality.gridded_catch_validation(rows, codes)) == {(n, 2021, r) for n, r in enumerate(reasons, 1)}
