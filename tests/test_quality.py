"""Data-quality checks against brute-force answers on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from catchgrid.operators import quality


def _chains(mapping: list[tuple[int, int | None]]) -> dict[int, tuple[int | None, int | None]]:
    """Brute-force substitute closure."""
    targets: dict[int, set] = {}
    for k, v in mapping:
        targets.setdefault(k, set()).add(v)
    out = {}
    for start in targets:
        node, hops, seen, result = start, 0, {start}, None
        while True:
            t = targets.get(node)
            if t is None:
                result = (node, hops)
                break
            if len(t) != 1 or None in t:
                result = (None, None)
                break
            node = next(iter(t))
            hops += 1
            if node in seen:
                result = (None, None)
                break
            seen.add(node)
        out[start] = result
    return out


def test_substitute_closure_matches_brute_force(spark):
    # Chains of several lengths, a cycle, a self-loop, and a code listed with two stand-ins.
    mapping = [(1, 2), (2, 3), (3, 4), (10, 11), (20, 21), (21, 20), (30, 30), (40, 41), (40, 42),
               (50, 40), (60, 61), (61, 62), (62, 63), (63, 64), (64, 65), (65, 66), (66, 67), (67, 68)]
    code_list = spark.createDataFrame([("taxon_substitute", k, v) for k, v in mapping],
                                      "list_name STRING, code_id INT, ref_id INT")
    got = {r[0]: (r[1], r[2]) for r in quality.taxon_substitute_closure(code_list).collect()}
    assert got == _chains(mapping)
    assert got[1] == (4, 3) and got[60] == (68, 8)


def test_lookup_key_check_finds_repeated_keys(spark):
    code_list = spark.createDataFrame(
        [("year", 2000, "2000", True, None), ("year", 2000, "2000", True, None), ("gear", 1, "a", None, None),
         ("gear", 1, "b", None, None), ("sector_type", 1, "Industrial", None, None)],
        "list_name STRING, code_id INT, name STRING, flag BOOLEAN, ref_id INT")
    combos = spark.createDataFrame([(1, "ices", 5, 27, "A", None, False, None), (2, "ices", 5, 27, "A", None, False, None),
                                    (3, "fao", 5, 27, None, None, None, 1), (4, "fao", 5, 27, None, None, None, 1)],
                                   "combo_id INT, combo_kind STRING, eez_id INT, fao_area_id INT, sub_area STRING, "
                                   "big_cell_id INT, is_ifa BOOLEAN, socio_economic_area_id INT")
    areas = spark.createDataFrame([(12, 5, 27.0, 1, 5, 0, 1), (12, 5, 27.0, 0, 5, 0, 1)],
                                  "marine_layer_id INT, area_id INT, fao_area_id DOUBLE, is_active INT, "
                                  "inherited_att_belongs_to_reconstruction_eez_id INT, inherited_att_is_ifa INT, "
                                  "inherited_att_allows_coastal_fishing_for_layer2_data INT")
    got = sorted(tuple(r) for r in quality.lookup_key_check(code_list, combos, areas).collect())
    assert got == [("code_list", "year|2000", 2), ("simple_area_source", "12|5|27.0", 2),
                   ("zone_combo", "ices|5|A|false", 2)]


def test_duplicate_report(spark, small_root):
    from catchgrid.sources.snapshot import read_table

    catch = read_table(spark, small_root, "reconstructed_catch")
    got = {r["id"]: (r["n_copies"], r["identical"]) for r in quality.catch_duplicate_report(catch).collect()}
    counts = {}
    for r in catch.select("id").collect():
        counts[r[0]] = counts.get(r[0], 0) + 1
    assert set(got) == {k for k, n in counts.items() if n > 1}
    assert all(got[k][0] == counts[k] for k in got)


def test_only_rows_with_a_repeated_id_are_shuffled_whole(spark, tmp_path):
    rows = spark.range(20000).select(F.when(F.col("id") < 2, 7).otherwise(F.col("id")).cast("long").alias("id"), F.uuid().alias("notes"))
    rows.write.parquet(f"{tmp_path}/feed")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        report = quality.catch_duplicate_report(spark.read.parquet(f"{tmp_path}/feed"))
        assert [tuple(r) for r in report.collect()] == [(7, 3, False)]
        assert "SortMergeJoin" not in report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
