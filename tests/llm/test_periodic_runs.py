"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from catchgrid.llm.periodic_runs import collapse_runs, find_runs, lyndon_lengths, runs_of_texts


def plain_runs(values: list, least_periods: int, least_length: int) -> list[tuple]:
    found = {}
    for p in range(1, len(values) // least_periods + 1):
        i = 0
        while i + p < len(values):
            j = i
            while j + p < len(values) and values[j] == values[j + p]:
                j += 1
            if j + p - i >= max(least_length, least_periods * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((start, stop, p) for (start, stop), p in found.items())


def some_values(pick: random.Random) -> list[int]:
    values = [pick.randrange(pick.randint(1, 4)) for _ in range(pick.randint(1, 24))]
    return values + values[:pick.randint(1, 4)] * pick.randint(0, 6) + values[:2]


def test_lyndon_lengths():
    pick = random.Random(1)
    for _ in range(300):
        values = some_values(pick)
        words = [[j - i for j in range(i + 1, len(values) + 1) if all(values[i:j] < values[k:j] for k in range(i + 1, j))]
                 for i in range(len(values))]
        assert lyndon_lengths(np.array(values)).tolist() == [max(x) for x in words]


@pytest.mark.parametrize("least", [(2, 2), (3, 3), (3, 4), (4, 6)])
def test_runs_of_one_and_of_many_texts(least):
    pick = random.Random(2)
    for _ in range(300):
        texts = [some_values(pick) for _ in range(3)]
        assert [tuple(r) for r in find_runs(np.array(texts[0]), *least).tolist()] == plain_runs(texts[0], *least)
        found = runs_of_texts(np.array(sum(texts, [])), np.repeat(np.arange(3), [len(t) for t in texts]), *least)
        first = [0, len(texts[0]), len(texts[0]) + len(texts[1])]
        assert sorted(map(tuple, found.tolist())) == [
            (a + start, a + stop, p) for a, t in zip(first, texts) for start, stop, p in plain_runs(t, *least)]


def test_collapsed_texts(documents):
    """Null, blank and very long texts, equal rows and columns with clashing names."""
    chorus = "la la la la la la li"
    texts = [None, " \n", chorus, chorus, f"so\t{'we sing on ' * 4}again", "a b a b a b a", "no\xa0no " * 3, "x y z " * 50000]
    docs = documents(texts).withColumns({"Runs": F.lit(1), "words": F.lit(2)})
    rows = collapse_runs(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["", "", "la li", "la li", "so we sing on again", "a b a b a b a", "no\xa0no " * 2 + "no\xa0no", "x y z"]
    assert [[tuple(x) for x in r.runs] for r in rows] == [
        [], [], [(0, 6, 1)], [(0, 6, 1)], [(1, 12, 3)], [], [], [(0, 150000, 3)]]
    assert [(r.n_words, r.n_removed, r.words) for r in rows][-2:] == [(3, 0, 2), (150000, 149997, 2)]
    assert collapse_runs(docs.limit(0)).count() == 0
