"""Targets by repeated dealing, and totals, limits and expectations of the rounded copies."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchgrid.llm.mixture import copy_counts, mix_documents, source_targets, word_count

SIZES = "id long, source string, size long"


def dealt(sizes: dict, weights: tuple, share: float, most: float) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    open_names = set(names)
    while left > 1e-9 and open_names:
        total = sum(weight[s] for s in open_names)
        for s in open_names:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in names)
        target = {s: min(target[s], most * sizes[s]) for s in names}
        open_names = {s for s in open_names if target[s] < most * sizes[s]}
    return target


@pytest.fixture(scope="module")
def sizes(spark):
    rng = np.random.default_rng(2)
    rows = [(i, f"s{min(rng.integers(0, 14), 9)}", int(rng.lognormal(5, 1))) for i in range(3000)]
    rows += [(None, None, 7), (None, None, 7), (5, None, 0), (6, "Z", 0), (7, "é", 30_000)]
    return spark.createDataFrame(rows, SIZES)


@pytest.mark.parametrize("share", [0, 0.4, 1.5, 2])
def test_targets(sizes, share):
    by_source = {r.source: r.n for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    want = dealt(by_source, (5, 2, 1), share, 2)
    found = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), share, 2).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[s] - want[s]) < 1e-6 * (1 + want[s]) for s in want)


@pytest.mark.parametrize("share", [0.4, 1.5])
def test_totals_and_limits(sizes, share):
    rows = copy_counts(sizes, share=share).collect()
    assert sorted((r.id or -1, r.source or "", r.size) for r in rows) == sorted(
        (r.id or -1, r.source or "", r.size) for r in sizes.collect())
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 2
        assert r.size == 0 or r.copies in (int(r.target / r.source_size), int(r.target / r.source_size) + 1)
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)


def test_reruns_agree_and_seeds_keep_expectations(spark):
    rows = [(i, "a" if i < 60 else "b", 10 + i % 7) for i in range(120)]
    sizes = spark.createDataFrame(rows, SIZES)
    once = {r.id: r.copies for r in copy_counts(sizes, share=0.5).collect()}
    assert once == {r.id: r.copies for r in copy_counts(sizes.repartition(5, "size"), share=0.5).collect()}
    mean, rounds = defaultdict(float), 12
    for seed in range(rounds):
        for r in copy_counts(sizes, weights=(1,), share=0.5, seed=seed).collect():
            mean[r.id] += r.copies / rounds
    assert abs(np.mean(list(mean.values())) - 0.5) < 0.02
    assert 0 < min(mean.values()) + 0.01 and len({round(m, 3) for m in mean.values()}) > 2


def test_documents_and_odd_rows(documents, spark):
    docs = documents([None, "", "a b", "a b", "\x0ba\x0b b\x1f c\n"], [1, 2, 3, 3, None])
    assert [r[0] for r in docs.orderBy("n_chars", "doc_id").select(word_count(F.col("text"))).collect()] == [0, 0, 2, 2, 3]
    mixed = mix_documents(docs.withColumn("Copies", F.lit(9)), share=2)
    assert sorted((r.doc_id or 0, r.copies) for r in mixed.collect()) == [(0, 2), (3, 4)]
    assert mix_documents(docs.limit(0)).count() == 0
