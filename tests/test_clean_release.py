"""Cleaned releases: copies, the account of every delivered row, and what a second delivery changes."""

from __future__ import annotations

import shutil

import pytest

from catchgrid.operators import quality
from catchgrid.plans.clean_release import clean_release_run


def test_one_of_each_copy(spark):
    rows = spark.createDataFrame([(1, "b", 2.0), (1, "a", 9.0), (1, None, 3.0), (2, "x", 1.0), (3, "y", 1.0), (3, "y", 1.0),
                                  (None, "z", 1.0), (None, "z", 1.0)], "id long, name string, amount double")
    got = quality.one_of_each(rows, "id")
    assert got.columns == rows.columns
    assert sorted(map(tuple, got.where("id is not null").collect())) == [(1, None, 3.0), (2, "x", 1.0), (3, "y", 1.0)]
    assert got.where("id is null").count() == 2
    assert quality.one_of_each(rows.limit(0), "id").count() == 0


def test_rows_with_an_id_of_their_own_stay_in_place(spark, tmp_path):
    spark.range(20000).selectExpr("if(id < 2, 7, id) AS id", "uuid() AS notes").write.parquet(f"{tmp_path}/feed")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        kept = quality.one_of_each(spark.read.parquet(f"{tmp_path}/feed"), "id")
        assert kept.count() == kept.select("id").distinct().count() == 19998
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
