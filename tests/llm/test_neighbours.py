"""Recall against a comparison with all vectors, exact scores and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from catchgrid.llm import neighbours
from catchgrid.llm.neighbours import nearest_neighbours


def plainly(rows: list[tuple], query: tuple, k: int) -> list[tuple]:
    scores = [(-float(np.dot(v, query[1])), i) for i, v in rows if i != query[0]]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 700)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 32))
    rows = [(i, [float(x) for x in (centres[i % 30] * (i % 2) + rng.normal(size=32)) * (1 + i % 3)]) for i in range(2000)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect()
    right = 0
    for query in rows[::20]:
        got = [(r.vec_id, r.score) for r in found if r.query_id == query[0]]
        want = plainly(rows, query, 20)
        right += len({i for i, _ in got} & {i for i, _ in want})
        assert len(got) == 20 and [s for _, s in got] == sorted((s for _, s in got), reverse=True)
        assert all(abs(s - np.dot(rows[i][1], query[1])) < 1e-9 for i, s in got)
    assert right >= 0.9 * len(found)


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 5.0]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, []), (None, [1.0, 1.0]), (9, [-1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = nearest_neighbours(vectors, vectors.where("vec_id in (0, 3, 4, 8)"), k=20).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 9, -1.0)]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_equal_vectors_and_repeated_queries(spark):
    """Equal vectors tie to the last digit, wherever they lie, and a repeated query is answered once."""
    rng = np.random.default_rng(2)
    vector = [float(x) for x in rng.normal(size=33)]
    rows = [(i, vector if i % 3 else [float(x) for x in rng.normal(size=33) / 9]) for i in range(100)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([rows[1], rows[1]], vectors.schema)
    found = nearest_neighbours(vectors, queries, k=20).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [i for i in range(2, 100) if i % 3][:20] and len({r.score for r in found}) == 1
