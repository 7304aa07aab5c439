"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    def make(texts: list, ids: list | None = None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in zip(ids, texts)], DOCS)
    return make


@pytest.fixture(scope="session")
def sample(spark, small_root):
    """All documents of the smallest test tables and of those with nulls and repeated rows."""
    return spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "text")
