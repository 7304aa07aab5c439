"""The corpus operators applied to the tables of a folder, each with a compact result per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchgrid.llm.decontaminate import benchmark_passages
from catchgrid.llm.licenses import scan_licenses
from catchgrid.llm.line_dedup import drop_shared_lines
from catchgrid.llm.mixture import copy_counts, word_count
from catchgrid.llm.neighbours import nearest_neighbours
from catchgrid.llm.quality import train_line_model, with_quality
from catchgrid.llm.secret_scan import find_secrets
from catchgrid.llm.simhash import near_duplicates
from catchgrid.llm.substring_dedup import remove_repeated_passages
from catchgrid.llm.token_files import read_documents, write_token_files
from catchgrid.llm.url_filter import judge_urls
from catchgrid.session import run_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that occur elsewhere, and a digest of the rest."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because five or more documents hold them, and a digest of the rest."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, least_chars=40, least_documents=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def simhash_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle=3, most_bits=3).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, table(spark, root, "benchmark"), window=10)
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, x: n + x["stop"] - x["start"])
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by id, whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def quality_classifier(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is good, learnt from two thirds of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    model = train_line_model(docs, table(spark, root, "labels").where(~held_out()))
    return with_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                            (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from each document, repeats counted."""
    docs = table(spark, root, "documents")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size"))
    return copy_counts(sizes, weights=(5, 2, 1), share=1.5, most=2).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, access keys, long hexadecimal strings and other random strings."""
    found = find_secrets(table(spark, root, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Which licenses each document names or quotes, and where the names stand."""
    found = scan_licenses(table(spark, root, "documents").select("doc_id", "text"))
    named = F.filter("licenses", lambda x: x["exact"])
    labels = [F.array_join(F.array_sort(F.array_distinct(x["label"])), ",") for x in (named, F.col("licenses"))]
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(named["start"]).cast("long").alias("first_word"),
        F.array_max(named["start"]).cast("long").alias("last_word"), labels[0].alias("base_labels"), labels[1].alias("labels"),
        F.coalesce(F.array_max("licenses.share"), F.lit(0.0)).alias("score"))


URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def url_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether to allow or block each page, by rules for hosts and paths and by what they imply for others."""
    return judge_urls(table(spark, root, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "url")


def token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document lies in the corpus's token files, and a checksum of its ids as read back from there.

    ``tokenizer`` is a tokenizer file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    docs = table(spark, root, "documents").select("doc_id", "text")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(docs, tokenizer, run_folder(spark, "token-files"))
    return read_documents(files, docs.schema["doc_id"].dataType).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
