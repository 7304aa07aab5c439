"""The whole corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_narrow_the_corpus(spark, small_root):
    given = {r.doc_id for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    mixed = corpus_pipeline.run(spark, small_root)
    assert mixed.columns == [*corpus_pipeline.COLUMNS, "copies"]
    ids = [r.doc_id for r in mixed.collect()]
    assert len(ids) == len(set(ids)) and set(ids) < given


def test_shared_lines_survive_near_dedup_once(spark, documents, small_root):
    """The last holder of each shared line has a near-copy with a smaller id."""
    lines = [f"This line number {i} is long enough to count as a shared one" for i in range(3)]
    texts = []
    for i, line in enumerate(lines):
        body = "\n".join(f"{i} {n * n} own words" for n in range(2000))
        texts += [f"{line}\n" + " ".join(f"{i}x{k}y{n}" for n in range(50)) for k in range(4)] + [f"{body}\n{line}"] * 2
    docs = corpus_pipeline.drop_common_lines(spark, documents(texts), small_root)
    kept = [r.text.split("\n") for r in corpus_pipeline.keep_one_of_each(spark, docs, small_root).collect()]
    assert len(kept) == len(texts) - len(lines)
    assert [sum(text.count(line) for text in kept) for line in lines] == [1, 1, 1]


def test_the_last_holder_of_a_line_outlives_a_later_near_copy_without_it(spark, documents, small_root):
    line = "This line is long enough to count as a shared one"
    body = "\n".join(f"{n * n} own words" for n in range(2000))
    texts = [*(f"{line}\n" + " ".join(f"x{k}y{n}" for n in range(50)) for k in range(4)), f"{body}\n{line}", body]
    docs = corpus_pipeline.drop_common_lines(spark, documents(texts), small_root)
    kept = {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_each(spark, docs, small_root).collect()}
    assert set(kept) == {0, 1, 2, 3, 4} and [i for i, text in kept.items() if line in text] == [4]
