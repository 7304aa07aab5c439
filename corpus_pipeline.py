"""A training corpus from raw documents: quality, shared lines, near-duplicates, benchmark text and source mix.

Each stage takes (spark, docs, root), where ``docs`` is what the stage before it kept and ``root`` the folder
of the other tables, and returns a DataFrame. ``run`` applies them in order and stores each result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchgrid.llm.batches import stored
from catchgrid.llm.decontaminate import remove_benchmark_passages
from catchgrid.llm.line_dedup import drop_shared_lines
from catchgrid.llm.mixture import mix_documents
from catchgrid.llm.quality import train_line_model, with_quality
from catchgrid.llm.queries import held_out, table
from catchgrid.llm.simhash import drop_near_duplicates

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _documents(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the line classifier takes for good."""
    model = train_line_model(docs, table(spark, root, "labels").where(~held_out()))
    return with_quality(docs, model).where("score >= 0.5").select(COLUMNS)


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines of 40 characters or more that five documents hold."""
    return _documents(drop_shared_lines(docs, least_chars=40, least_documents=5))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, most_bits=3).select(COLUMNS)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items; those that consist largely of them go."""
    return _documents(remove_benchmark_passages(docs, table(spark, root, "benchmark"), window=10))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix, with how often to take each."""
    return mix_documents(docs, weights=(5, 2, 1), share=1.5, most=2)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_common_lines),
    ("simhash near-dedup", keep_one_of_each),
    ("benchmark decontamination", cut_benchmarks),
    ("source mixture", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
