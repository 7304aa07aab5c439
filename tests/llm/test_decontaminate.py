"""Benchmark passages against a search for every window in every text."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from catchgrid.llm import decontaminate
from catchgrid.llm.decontaminate import benchmark_passages, remove_benchmark_passages

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plainly(texts: list, items: list[tuple], window: int) -> list[tuple]:
    windows = {}
    for i, text in items:
        w = words(text)
        for at in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[at:at + window]), set()).add(i)
    sizes = {len(w) for w in windows}
    out = []
    for text in texts:
        w, hit, named = words(text), set(), set()
        for n in sizes:
            for at in range(len(w) - n + 1):
                if tuple(w[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    named |= windows[tuple(w[at:at + n])]
        out.append((len(w), sorted(hit), sorted(named - {None})))
    return out


def found(df) -> list[tuple]:
    return [(r.n_words, [i for x in r.passages for i in range(x.start, x.stop)], r["items"])
            for r in df.orderBy("doc_id").collect()]


def random_texts(pick: random.Random, n: int, longest: int) -> list[str]:
    return [" ".join(pick.choice("a b c É x1".split()) for _ in range(pick.randint(0, longest))) for _ in range(n)]


def test_random_texts_in_one_and_many_blocks(spark, documents, monkeypatch):
    pick = random.Random(5)
    texts = [None, "", "A-b, C!", *random_texts(pick, 150, 80)]
    items = list(enumerate([None, "", "?!", *random_texts(pick, 30, 12), "a b c a", "B C"])) + [(None, "c c c"), (3, "a É a É")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 200):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        assert found(benchmark_passages(documents(texts), benchmark, window=5)) == plainly(texts, items, 5)


def test_real_texts(spark, small_root, sample):
    benchmark = spark.read.parquet(f"{small_root}/benchmark.parquet")
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    texts = [r.text for r in sample.orderBy("doc_id").collect()]
    want = plainly(texts, items, 10)
    assert found(benchmark_passages(sample, benchmark)) == want
    assert any(hit for _, hit, _ in want)


def test_copies_of_an_item_are_searched_for_once(spark, documents, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 60)
    items = [(i, "a b c d e") for i in range(500)] + [(500, "f g h"), (None, "i j k l m n")]
    texts = ["x a b c d e y", "x a b c d e y", "f g h i j k l m", "z"]
    built = []
    of = decontaminate.ItemAutomaton.of
    monkeypatch.setattr(decontaminate.ItemAutomaton, "of", lambda items, window: built.append(len(items)) or of(items, window))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert found(benchmark_passages(documents(texts), benchmark, window=5)) == plainly(texts, items, 5)
    assert sum(built) == 3


def test_passages_are_cut_out(spark, documents):
    item = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rest = "Some words of its own, that nobody asks for in any of the known tests.\n"
    docs = documents([rest + item.upper() + ".\n" + rest, item, None, rest, ""]).withColumn("items", F.lit("kept"))
    left = remove_benchmark_passages(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {0: rest + ".\n" + rest, 2: None, 3: rest, 4: ""}
    assert {r["items"] for r in left.collect()} == {"kept"}
    assert remove_benchmark_passages(docs.limit(0), benchmark.limit(0)).count() == 0
