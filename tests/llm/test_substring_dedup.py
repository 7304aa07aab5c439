"""Passage removal against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from catchgrid.llm import substring_dedup
from catchgrid.llm.substring_dedup import remove_repeated_passages


def plainly(texts: list, window: int) -> list[tuple[str, int, int]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone)))
    return out


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.orderBy("doc_id").select("text", "n_words", "n_removed").collect()]


def odd_texts() -> list:
    pick = random.Random(1)
    words = [pick.choice("a b c d é ñandú x\x00 x long-er".split(" ")) for _ in range(3000)]
    shared = " ".join(words[:60])
    return [None, "", " \n\t ", "one", shared, f"before {shared} after", f"x {shared} {shared} y", shared,
            " ".join(words), "the " * 200, "\x0b".join(words[100:140]), " ".join(words[100:134])]


def test_small_texts(documents):
    texts = odd_texts()
    assert rows(remove_repeated_passages(documents(texts), window=35)) == plainly(texts, 35)
    assert rows(remove_repeated_passages(documents(texts), window=3)) == plainly(texts, 3)


def test_many_chunks_and_buckets(documents, monkeypatch):
    """Copies that meet only after the shuffle are found as well as those within a task."""
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 500)
    monkeypatch.setattr(substring_dedup, "PIECE_BYTES", 100)
    texts = odd_texts() * 3
    assert rows(remove_repeated_passages(documents(texts).repartition(7), window=10)) == plainly(texts, 10)


def test_windows_around_a_common_phrase_are_spread(documents, monkeypatch):
    """Different windows that share a phrase don't all meet in one bucket."""
    pick = random.Random(2)
    notice = "all rights reserved by the owner of this site"
    texts = [" ".join([*(str(pick.random()) for _ in range(12)), notice, *(str(pick.random()) for _ in range(12))])
             for _ in range(300)]
    texts += [texts[7], "x " + texts[8]]
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 5000)
    docs = documents(texts)

    def largest() -> int:
        windows = substring_dedup.dealt_windows(docs.select(F.col("doc_id").alias("key"), "text"), 20)
        return windows.groupBy("bucket").agg((F.sum(F.length("hashes")) / 8).alias("n")).agg(F.max("n")).first()[0]

    together = largest()
    monkeypatch.setattr(substring_dedup, "PHRASE_WINDOWS", 100)
    assert largest() * 4 < together
    assert rows(remove_repeated_passages(docs, window=20)) == plainly(texts, 20)


def test_real_texts(sample):
    texts = [r.text for r in sample.orderBy("doc_id").collect()]
    assert rows(remove_repeated_passages(sample)) == plainly(texts, 35)


def test_other_columns_and_empty_table(documents):
    docs = documents(["a b", None]).withColumns({"N_Words": F.lit("x"), "key": F.lit(1), "start": F.lit(2)})
    out = remove_repeated_passages(docs)
    assert sorted(out.columns) == sorted(["doc_id", "lang", "source", "n_chars", "key", "start", "text", "n_words",
                                          "n_removed", "removed"])
    assert out.count() == 2
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_rows_and_null_ids(documents):
    text = " ".join(map(str, range(40)))
    out = remove_repeated_passages(documents([text, text, text, "x y"], [None, None, 5, 5]))
    assert sorted(r.n_removed for r in out.collect()) == [0, 40, 40, 40]
