"""Fingerprints and near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from catchgrid.llm.components import connected_components
from catchgrid.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_duplicates


def plain_print(text: str | None) -> int:
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], most: int = 3) -> dict[int, int]:
    group = {p: p for p in prints}

    def root(p: int) -> int:
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[i + 1:]:
            if (a ^ b).bit_count() <= most:
                group[max(root(a), root(b))] = min(root(a), root(b))
    return {p: root(p) for p in prints}


def signed(p: int) -> int:
    return p - (1 << 64) if p >> 63 else p


@pytest.mark.parametrize("spread", [2, 12])
def test_groups_match_all_pairs(spark, spread):
    """Chains, dense clusters and lone fingerprints; links of exactly three bits in any place."""
    pick = random.Random(spread)
    prints = {0, (1 << 64) - 1, 0b111, 1 << 63}
    for _ in range(12):
        p = pick.getrandbits(64)
        for _ in range(60):
            prints.add(p)
            p ^= sum(1 << b for b in pick.sample(range(64), pick.choice([1, 2, 3, 4])))
            p = p if spread > 2 else p & ~0xFFFFFF
    prints = sorted(signed(p) for p in prints)
    want = plain_groups([p & (1 << 64) - 1 for p in prints])
    found = near_duplicate_groups(spark.createDataFrame([(p,) for p in prints * 2], "fingerprint long")).collect()
    assert len(found) == len(prints)
    groups, wanted = {}, {}
    for r in found:
        groups.setdefault(r.group, set()).add(r.fingerprint)
    for p, g in want.items():
        wanted.setdefault(g, set()).add(signed(p))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5)]
    random.Random(3).shuffle(links)
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, **{1000 + i: 1000 for i in range(300)}}


def test_fingerprints_and_components(documents):
    long = " ".join(str(i * i) for i in range(400))
    texts = [None, "", " ", "one", "One two", "a b c d", "A  b\tc D", long, long + " end", "É é", "zz " * 50]
    found = {r.id: r for r in near_duplicates(documents(texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i].fingerprint == signed(plain_print((text or "").replace("\t", " "))), text
    groups = plain_groups([found[i].fingerprint & (1 << 64) - 1 for i in found])
    for i in found:
        same = [j for j in found if groups[found[j].fingerprint & (1 << 64) - 1] == groups[found[i].fingerprint & (1 << 64) - 1]]
        assert found[i].component_id == min(same)


def test_one_document_of_each_group_stays(documents):
    docs = documents(["a b c d"] * 4 + ["other words stand here", None, None], [4, 3, 3, None, 9, None, None])
    kept = drop_near_duplicates(docs.withColumns({"key": F.lit(1), "Group": F.lit(2)}))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, ""), (4, "a b c d"), (9, "other words stand here")]
    assert kept.columns == [*docs.columns, "key", "Group"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_more_bits_than_the_anchors_reach(spark):
    with pytest.raises(ValueError):
        near_duplicate_groups(spark.createDataFrame([(1,)], "fingerprint long"), 4)
    assert np.bitwise_count(np.uint64(7)) == 3
