"""License names against a search word by word; notices with changes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from catchgrid.llm.decontaminate import plain_words
from catchgrid.llm.licenses import NOTICES, PHRASES, aligned, scan_licenses


def plainly(text: str | None) -> tuple:
    words = [w.decode() for w in plain_words((text or "").encode())]
    return len(words), sorted((at, at + len(p.split()), label) for p, label in PHRASES.items()
                              for at in range(len(words)) if words[at:at + len(p.split())] == p.split())


def test_names(documents, sample):
    pick = random.Random(4)
    parts = "gnu general public license apache mit cc by CC-BY. the é".split()
    texts = [None, "", "mit", "MIT License", "mit é license", *[" ".join(pick.choices(parts, k=60)) for _ in range(40)]]
    texts += [r.text for r in sample.collect()]
    found = scan_licenses(documents(texts).withColumns({"licenses": F.lit(1), "key": F.lit(2), "Grams": F.lit(3)}))
    rows = [(r.n_words, [(x.start, x.stop, x.label) for x in r.licenses if x.exact]) for r in found.orderBy("doc_id").collect()]
    assert rows == [plainly(t) for t in texts]


def test_notices_with_changes(documents):
    notice = next(iter(NOTICES)).split()
    changed = " ".join(["Before,", *notice[:6], "really", *notice[6:]])
    texts = [changed, " ".join(notice[:5]), "of charge to any person", " ".join(reversed(notice))]
    found = scan_licenses(documents(texts)).orderBy("doc_id").collect()
    assert [[x.label for x in r.licenses] for r in found] == [["mit"], [], [], []]
    assert found[0].licenses[0][:2] == (1, len(notice) + 2) and 0.7 <= found[0].licenses[0].share < 1


def test_snippets_of_a_notice_are_no_notice(documents):
    """Every three neighbouring words of a notice are there, but with others between them."""
    notice = next(iter(NOTICES)).split()
    snippets = " filler ".join(" ".join(notice[i:i + 3]) for i in range(0, len(notice) - 2, 2))
    twice = " ".join([*notice, "and", "again", *notice])
    found = scan_licenses(documents([snippets, twice])).orderBy("doc_id").collect()
    assert found[0].licenses == []
    assert [x[:2] for x in found[1].licenses] == [(0, len(notice)), (len(notice) + 2, 2 * len(notice) + 2)]


def test_alignment_against_edit_distance():
    def distance(a: list, b: list) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    pick = random.Random(6)
    for _ in range(200):
        words, notice = ([pick.choice([b"a", b"b", b"c"]) for _ in range(n)] for n in (pick.randint(0, 14), 5))
        spans = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words) + 1)]
        best = min((distance(words[i:j], notice) for i, j in spans), default=9)
        found = aligned(words, notice)
        assert all(round(5 * (1 - share)) == distance(words[i:j], notice) for i, j, share in found)
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))
        assert min((round(5 * (1 - share)) for _, _, share in found), default=9) == (best if best <= 1 else 9)


def test_repeated_rows_and_empty_table(documents):
    found = scan_licenses(documents(["mit license"] * 3, [1, 1, None])).collect()
    assert [[x.start for x in r.licenses] for r in found] == [[0]] * 3
    assert scan_licenses(documents(["x"]).limit(0)).count() == 0
