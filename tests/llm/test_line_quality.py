"""The line field against sums over all labellings, and its accuracy on held-out documents."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from catchgrid.llm.quality import forward_backward, train_line_model, with_quality


def test_marginals_match_all_labellings():
    rng = np.random.default_rng(0)
    counts, good, bad = np.array([3, 1, 6]), 0.7, -0.4
    unary = rng.normal(size=10)
    ahead, behind = forward_backward(unary, counts, good, bad)
    at = 0
    for n in counts:
        total = np.zeros((n, 2))
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(sum(u for u, y in zip(unary[at:at + n], labels) if y)
                            + sum(good if a else bad for a, b in zip(labels, labels[1:]) if a == b))
            for i, y in enumerate(labels):
                total[i, y] += weight
        assert np.allclose((ahead + behind)[at:at + n], np.log(total[:, 1] / total[:, 0]))
        at += n


def test_held_out_accuracy(spark, small_root):
    root = small_root.replace("sf0.001", "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_line_model(docs, labels.where(~held))
    rows = with_quality(docs, model).join(labels.where(held), "doc_id").select("score", "quality").collect()
    right = [(r.score >= 0.5) == (r.quality == 1) for r in rows]
    bad = [r.score < 0.5 for r in rows if r.quality == 0]
    assert np.mean(right) > 0.95
    assert np.mean(bad) > 0.8


def test_odd_texts_and_labels(spark, documents):
    docs = documents([None, "", "\n\n", "fine words, one by one.", "#### $$$$ ####", "x" * 100_000], [None, 1, 1, 2, 3, 4])
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (3, None), (None, 1), (9, 7)], "doc_id long, quality int")
    model = train_line_model(docs, labels)
    scored = with_quality(docs.withColumn("Score", F.lit("old")), model)
    assert all(0 <= r.score <= 1 for r in scored.collect())
    assert {r.score for r in with_quality(docs, train_line_model(docs, labels.limit(0))).collect()} == {0.5}
    assert with_quality(docs.limit(0), model).count() == 0
