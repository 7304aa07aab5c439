"""Secret patterns against Python's, and random strings against ordinary ones. All secrets here are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from catchgrid.llm.secret_scan import apart, find_secrets

# Made up for the test.
KEY = "AKIA" + "Q7ZX4M2LP9TB6WYD"
HEXADECIMAL = "9f3b" * 8
OTHER = "q7Zx9mT2kLp4Vb8nRw3YsD6f"


def plainly(text: str | None) -> list[tuple]:
    text, found = text or "", []
    named = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for rank, (kind, pattern, group, least) in enumerate(
            [("assign", named, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)]):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def known(row) -> list[tuple]:
    return [(x.start, x.rank, x.kind, x.stop) for x in row.secrets if x.kind != "random"]


def test_known_forms(documents):
    texts = [None, "", "plain words only", f"é𝄞 {KEY}", f"PassWord = \"{HEXADECIMAL}\" and {HEXADECIMAL}0 {KEY}{KEY}",
             "token:secret:abcdefghijk", "token: short, api_key:'long-enough'", "AKIA123AKIA456", "AKIAAKIA" + "Z" * 8,
             f"{HEXADECIMAL}g{HEXADECIMAL[:-1]}", "secret=" * 30, "passwd\n=12345678", "apikey=a.b.c.d.e"]
    found = find_secrets(documents(texts).withColumn("Secrets", F.lit(1))).orderBy("doc_id").collect()
    assert [known(r) for r in found] == [plainly(t) for t in texts]


def test_real_texts(spark, small_root):
    docs = spark.read.parquet(f"{small_root.replace('sf0.001', 'sf0.01')}/documents.parquet").select("doc_id", "text")
    found = {r.doc_id: known(r) for r in find_secrets(docs).collect()}
    assert found == {r.doc_id: plainly(r.text) for r in docs.collect()}


def test_random_strings_are_told_from_words(documents):
    words = "internationalisation characteristically straightforward_configuration_number_2 another_ordinary_identifier_1"
    texts = [f"{words} stand here with other ordinary words and sentences about everything"] * 5
    texts += [f"password={OTHER[::-1]}{i}" for i in range(10)] + [f"see {OTHER} there", words]
    found = {r.doc_id: [x.value for x in r.secrets if x.kind == "random"] for r in find_secrets(documents(texts)).collect()}
    assert found[15] == [OTHER]
    assert not any(found[i] for i in found if i != 15)


def test_letters_alone_and_addresses(spark, small_root):
    """A key without digits is random, the path of an address among others is not. All are made up for the test."""
    docs = spark.read.parquet(f"{small_root.replace('sf0.001', 'sf0.01')}/documents.parquet").select("doc_id", "text")
    key, path = "xKqZvBnmRtYpLwQsDfGh", "com/en/blog/2023/05/my-holiday-photos"
    others = [f"see example.com/en/news/{year}/{month:02}/the-{word}-report there"
              for year in range(2015, 2025) for month, word in enumerate(["garden", "harbour", "music", "holiday", "photo"], 1)]
    added = spark.createDataFrame([(-1, f"see {key} there"), (-2, f"see example.{path} there"),
                                   *((-3 - i, text) for i, text in enumerate(others))], docs.schema)
    found = find_secrets(docs.union(added)).where("doc_id < 0").collect()
    assert [(r.doc_id, x.value) for r in found for x in r.secrets] == [(-1, key)]


def test_many_secrets_in_one_text(documents):
    """40,000 made-up secrets in one text, each beside a string that overlaps none."""
    text = " ".join(f"token={i:08}" for i in range(40_000))
    found = find_secrets(documents([text, "token=abcdefgh"])).orderBy("doc_id").first()
    assert known(found) == plainly(text) and len(found.secrets) == 40_000


def test_spans_apart_from_known_ones(spark):
    pick = random.Random(3)

    def spans(rank: int, most: int) -> list[tuple]:
        cuts = sorted(pick.sample(range(60), 2 * pick.randint(0, most)))
        return [(start, rank, stop) for start, stop in zip(cuts[::2], cuts[1::2])]

    rows = [(sorted(spans(0, 4) + spans(1, 3)), spans(3, 6)) for _ in range(300)]
    kind = "array<struct<start:int,rank:int,stop:int>>"
    found = spark.createDataFrame(rows, f"known {kind}, other {kind}").select("known", "other", apart(F.col("other"), F.col("known"), 3).alias("free"))
    for r in found.collect():
        assert r.free == [x for x in r.other if not any(k.start < x.stop and x.start < k.stop for k in r.known)]


def test_empty_table(documents):
    assert find_secrets(documents(["x"]).limit(0)).count() == 0
