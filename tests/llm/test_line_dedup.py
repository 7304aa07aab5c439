"""Shared-line removal against a plain dictionary of lines."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from catchgrid.llm.line_dedup import drop_shared_lines

BLANK = " \t\n\r\x0b\x0c"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANK))


def plainly(rows: list[tuple], least_chars: int = 40, least_documents: int = 5) -> list[tuple]:
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_documents
                or max(holders[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def found(df) -> list[tuple]:
    return [tuple(r) for r in df.select("doc_id", "text", "n_lines", "n_dropped").orderBy("doc_id").collect()]


def test_odd_lines(documents):
    shared, accents = "Subscribe to our weekly letter for more news", "É" * 40
    texts = [None, "", "\n\n", *[f"start {i}\n {shared.upper()}\t\r\n{accents}\nend" for i in range(4)],
             f"{shared}\n{shared}", f"{accents}\r", "É" * 39, *["É" * 39] * 6, f"{shared} "]
    docs = documents(texts)
    assert found(drop_shared_lines(docs)) == plainly(list(enumerate(texts)))


def test_real_texts(sample):
    rows = [tuple(r) for r in sample.orderBy("doc_id").collect()]
    assert found(drop_shared_lines(sample)) == plainly(rows)


def test_null_ids_repeated_rows_and_clashing_columns(documents):
    line = "x" * 50
    docs = documents([line] * 5 + [f"{line}\n{i}" for i in range(5)], [7] * 5 + [None] * 5)
    out = drop_shared_lines(docs.withColumns({"line": F.lit(1), "Key": F.lit(2), "gone": F.lit(3)}))
    assert {(r.doc_id, r.n_dropped) for r in out.collect()} == {(7, 0), (None, 1)}
    assert drop_shared_lines(docs.limit(0)).count() == 0
