"""Merkle manifests against a recursive tree, and what a check finds after changes."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from catchgrid.llm.merkle import folded, merkle_manifest, path_digest

COLUMNS = ("doc_id", "lang", "text")


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def top(nodes: list[str], fanout: int) -> str:
    return nodes[0] if len(nodes) == 1 else top([digest(nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)], fanout)


def leaf(row: tuple) -> str:
    return digest(["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


@pytest.mark.parametrize("fanout", [2, 3])
def test_every_proof_leads_to_the_root(spark, fanout):
    """Groups of one, several and no name; null ids and texts, and equal rows."""
    rows = [(i, "a", f"text é {i}") for i in range(10)] + [(50, "b", None)] + [(i, None, "") for i in (3, 3, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("digest", F.lit(1)).withColumn("Tree", F.lit(2))
    proofs = merkle_manifest(docs.repartition(4), COLUMNS, fanout=fanout).proofs()
    subroots = {lang: top([leaf(r) for r in sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is None, r[0] or 0, leaf(r)))],
                          fanout) for lang in (None, "a", "b")}
    root = top(list(subroots.values()), fanout)
    found = proofs.withColumn("end", folded("leaf", "path")).collect()
    assert sorted((r.leaf, r.subroot) for r in found) == sorted((leaf(r), subroots[r[1]]) for r in rows)
    assert {(r.root, r.end) for r in found} == {(root, root)}


def test_changed_and_missing_rows_are_not_verified(spark):
    """A row that shares its id with another is verified as long as an equal one is there."""
    rows = [(1, "a", "one"), (2, "a", "two"), (2, "a", "two again"), (3, "a", "three"), (4, "b", "four"), (None, "b", "none")]
    schema = "doc_id long, lang string, text string"
    manifest = merkle_manifest(spark.createDataFrame(rows, schema), COLUMNS)
    later = [(1, "a", "One"), *rows[1:3], *rows[4:], (9, "b", "new")]
    checked = manifest.check(spark.createDataFrame(later, schema)).collect()
    assert {(r.id, r.verified, r.folded_root is None) for r in checked} == {
        (1, False, False), (2, True, False), (3, False, True), (4, True, False), (None, True, False)}
    assert len(checked) == len(rows)


def test_one_row_and_none(spark):
    one = merkle_manifest(spark.createDataFrame([(1, "a", "x")], "doc_id long, lang string, text string"), COLUMNS)
    row = one.proofs().withColumn("proof", path_digest("path")).first()
    assert row.leaf == row.subroot == row.root == leaf((1, "a", "x")) and row.path == [] and row.proof == digest([])
    assert merkle_manifest(one.leaves.selectExpr("id doc_id", "digest lang", "digest text").limit(0), COLUMNS).proofs().count() == 0
