"""A release from cleaned feeds: bad rows set aside, repeated rows counted once, every delivered row accounted for.

Each run stores its tables in a folder of its own and is entered in the list of runs when all of them are
complete. Readers take the last run in that list, so a run replaces the one before at once and never adds to it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchgrid.operators import quality
from catchgrid.plans.pipeline import Pipeline
from catchgrid.sinks.tables import path_exists, read_committed, write_committed
from catchgrid.sources.snapshot import Snapshot

FEED_IDS = {"reconstructed_catch": "id", "gridded_catch": "row_id"}
FEED_AMOUNTS = {"reconstructed_catch": "amount", "gridded_catch": "catch"}
RUNS = "run STRING, finished LONG"


def _store(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    write_committed(df, root, partition_by=partition_by)
    return read_committed(df.sparkSession, root)


def _clean_feed(snapshot: Snapshot, feed: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Store all rows of a feed by outcome, and its clean rows without copies; returns both tables."""
    rows = snapshot.tables[feed]
    if feed == "gridded_catch":
        checked = quality.gridded_validation(rows, snapshot.code_list)
    else:
        checked = quality.catch_validation(rows, snapshot.code_list, snapshot.taxon)
    checked = _store(quality.with_outcome(checked, rows.columns), f"{root}/{feed}/checked", ("outcome",))
    return checked, _store(quality.one_of_each(quality.clean_rows(checked), FEED_IDS[feed]), f"{root}/{feed}/clean")


def clean_release_run(spark: SparkSession, snapshot_root: str, output_root: str) -> DataFrame:
    """Clean both catch feeds, allocate what is left and account for every delivered row.

    Stores ``checked`` (all rows, those that failed a rule with their reason) and ``clean`` of each feed, the
    weighted ``allocation`` of the clean feeds and the ``report``; ``last_run`` gives the folder that holds them.

    Returns the report: per fleet of either feed n_delivered, n_rejected, n_repeated (copies dropped), n_clean,
    clean_catch and allocated_catch. The first count is the sum of the other three.
    """
    run = f"run-{uuid.uuid4().hex}"
    root = f"{output_root.rstrip('/')}/{run}"
    snapshot, clean, parts = Snapshot.read(spark, snapshot_root), {}, []
    for feed, amount in FEED_AMOUNTS.items():
        checked, clean[feed] = _clean_feed(snapshot, feed, root)
        parts += [checked.groupBy("fishing_entity_id").agg(
            F.count(F.lit(1)).alias("n_delivered"), F.count("reason").alias("n_rejected")),
            clean[feed].groupBy("fishing_entity_id").agg(
                F.count(F.lit(1)).alias("n_clean"), F.sum(amount).alias("clean_catch"))]
    pipeline = Pipeline(Snapshot(spark, snapshot.tables | clean))
    allocation = _store(pipeline.catch_allocation_weighted, f"{root}/allocation")
    parts.append(allocation.groupBy(F.col("original_fishing_entity_id").alias("fishing_entity_id")).agg(
        F.sum("allocated_catch").alias("allocated_catch")))
    report = _store(_account(parts), f"{root}/report")
    spark.createDataFrame([(run, time.time_ns())], RUNS).coalesce(1).write.mode("append").json(f"{output_root}/_runs")
    return report


def _account(parts: list[DataFrame]) -> DataFrame:
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)

    def total(column: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)

    counts = rows.groupBy("fishing_entity_id").agg(
        *(total(c, "long") for c in ("n_delivered", "n_rejected", "n_clean")),
        *(total(c, "double") for c in ("clean_catch", "allocated_catch")))
    return counts.where("n_delivered > 0").select(
        "fishing_entity_id", "n_delivered", "n_rejected",
        (F.col("n_delivered") - F.col("n_rejected") - F.col("n_clean")).alias("n_repeated"),
        "n_clean", "clean_catch", "allocated_catch")


def last_run(spark: SparkSession, output_root: str) -> str | None:
    """The folder of the run that finished last, or None before the first one."""
    runs = f"{output_root.rstrip('/')}/_runs"
    if not path_exists(spark, runs):
        return None
    last = spark.read.schema(RUNS).json(runs).agg(F.max_by("run", "finished")).first()[0]
    return last and f"{output_root.rstrip('/')}/{last}"
