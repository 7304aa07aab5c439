"""Id assignment: sequential numbering and content-based record ids with copies."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from catchgrid.functions import ids


def test_sequential_ids_follow_the_sort_order(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    df = df.union(spark.createDataFrame([(None, 1)], "k LONG, g LONG"))
    got = ids.sequential_ids(df, ["g", "k"], "n", partitions=7)
    want = df.withColumn("want", F.row_number().over(Window.orderBy(F.col("g").asc_nulls_last(),
                                                                      F.col("k").asc_nulls_last())))
    joined = got.join(want, got["g"].eqNullSafe(want["g"]) & got["k"].eqNullSafe(want["k"]))
    assert joined.filter(F.col("n") != F.col("want")).count() == 0
    assert sorted(r[0] for r in got.select("n").collect()) == list(range(1, 5002))


def test_weighted_ids_leave_room_for_each_weight(spark):
    df = spark.createDataFrame([(3, 2), (1, 5), (2, 1)], "k INT, w LONG")
    got = sorted((r["k"], r["first"]) for r in ids.sequential_ids(df, ["k"], "first", weight="w", start=0).collect())
    assert got == [(1, 0), (2, 5), (3, 6)]


def _feed(spark, rows):
    return spark.createDataFrame(rows, "_source_id LONG, v STRING")


def test_record_ids_are_distinct_and_repeatable(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (2, "b"), (3, "c"), (4, "d"), (4, "d")]
    first = ids.record_ids(_feed(spark, rows), "_source_id", 0, ["v"], "uid")
    second = ids.record_ids(_feed(spark, list(reversed(rows))), "_source_id", 0, ["v"], "uid")
    a = sorted((r["uid"], r["v"]) for r in first.collect())
    b = sorted((r["uid"], r["v"]) for r in second.collect())
    assert a == b
    assert len({u for u, _ in a}) == len(rows)
    assert (2, "a") in a and (6, "c") in a


def test_huge_copy_groups_are_split_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(ids, "COPY_CHUNK", 4)
    rows = [(9, "x")] * 11 + [(5, "y")] * 2
    out = ids.record_ids(_feed(spark, rows), "_source_id", 1, ["v"], "uid").collect()
    uids = [r["uid"] for r in out]
    assert len(uids) == 13 and len(set(uids)) == 13
    assert min(uids) >= ids.COPY_BASE + ids.FEED_SPAN
