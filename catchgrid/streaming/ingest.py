"""Continuous ingestion of the catch feeds with Structured Streaming.

Feeds are read as streams of arriving Parquet files; the lookup tables are static
and joined to each micro-batch. Output goes to file sinks, whose commit log gives
exactly-once output: a stopped query restarted on the same checkpoint neither
loses nor repeats rows, whatever the order or grouping of the arriving files.
"""

from __future__ import annotations

import uuid
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from catchgrid.operators import allocate, records
from catchgrid.plans.pipeline import Pipeline
from catchgrid.rules import Repairs
from catchgrid.schemas import CATCH_RECORD_COLUMNS, CATCH_RECORD_SCHEMA, INPUT_SCHEMAS
from catchgrid.sinks.tables import path_exists, read_committed, write_committed
from catchgrid.sources.snapshot import Snapshot, read_table

PARTS = "number LONG, folder STRING, arrived STRING, whole BOOLEAN"


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def feed_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``source``, a folder or a pattern of paths.

    A single file is only found by a pattern, such as ``<root>/<table>.parquet*``, which fits a
    folder of part files as well.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _run(stream: DataFrame, output: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start(output)
    query.awaitTermination()


def read_records(spark: SparkSession, output: str) -> DataFrame:
    """Committed rows of a record sink (its commit log hides unfinished files)."""
    return spark.read.schema(CATCH_RECORD_SCHEMA).parquet(output).select(*CATCH_RECORD_COLUMNS)


def catch_feed_stream_ingest(spark: SparkSession, source: str, lookup_root: str, output: str,
                             checkpoint: str) -> DataFrame:
    """Normalise main-feed files as they arrive into a table partitioned by area type.

    Processes everything that has arrived, then stops; call again as more files arrive.
    Returns the stored rows.
    """
    code_list = read_table(spark, lookup_root, "code_list")
    zone_combo = read_table(spark, lookup_root, "zone_combo")
    stream = feed_stream(spark, source, "reconstructed_catch")
    rows = records.public_records(records.normalise_main_feed(stream, code_list, zone_combo))
    _run(rows, output, checkpoint, ("area_type",))
    return read_records(spark, output)


def gridded_feed_stream_ingest(spark: SparkSession, source: str, lookup_root: str, output: str,
                               checkpoint: str) -> DataFrame:
    """Normalise gridded-feed files as they arrive; returns the stored rows."""
    code_list = read_table(spark, lookup_root, "code_list")
    stream = feed_stream(spark, source, "gridded_catch")
    rows = records.public_records(records.normalise_gridded_feed(stream, code_list))
    _run(rows, output, checkpoint)
    return read_records(spark, output)


def allocation_stream_refresh(spark: SparkSession, main_source: str, gridded_source: str,
                              lookup_root: str, output_root: str, most_parts: int = 20) -> DataFrame:
    """Keep the weighted allocation current as catch files arrive.

    New files of both feeds are first appended, exactly once, to raw copies under ``output_root``. If there are none,
    the stored result is returned as it is. New records can change other records' results (hybrid contexts, the
    shared depth ratchet, the pooled weights), but only those of their own taxon. So the allocation is computed again
    for the taxa whose catch records differ from those of their last refresh, and stored as a new part; the latest
    complete part of a taxon is its current result. Beyond ``most_parts`` parts all taxa are gathered in a new one.
    """
    feeds = {"reconstructed_catch": main_source, "gridded_catch": gridded_source}
    snapshot, files = Snapshot.read(spark, lookup_root), []
    for name, source in feeds.items():
        raw = _join(output_root, "raw", name)
        _run(feed_stream(spark, source, name), raw, _join(output_root, "_checkpoints", name))
        snapshot.tables[name] = spark.read.schema(INPUT_SCHEMAS[name]).parquet(raw)
        files += snapshot.tables[name].inputFiles()
    arrived = sha256("\n".join(sorted(files)).encode()).hexdigest()
    parts = _parts(spark, output_root)
    if not parts or parts[-1]["arrived"] != arrived:
        _refresh(Pipeline(snapshot, Repairs(weighted=True)), output_root, parts, arrived, most_parts)
    return current_allocation(spark, output_root)


def _parts(spark: SparkSession, output_root: str) -> list[Row]:
    """(number, folder, arrived) of the complete refreshes since all taxa were last gathered, in order."""
    path = _join(output_root, "_parts")
    rows = spark.read.schema(PARTS).parquet(path).orderBy("number").collect() if path_exists(spark, path) else []
    first = max((i for i, row in enumerate(rows) if row["whole"]), default=0)
    return rows[first:]


def _latest_taxa(spark: SparkSession, parts: list[Row]) -> DataFrame:
    """(taxon_key, n_records, digest, number) of each taxon's latest part."""
    states = [read_committed(spark, _join(x["folder"], "taxa")).withColumn("number", F.lit(x["number"])) for x in parts]
    stacked = reduce(DataFrame.unionByName, states)
    latest = F.max(F.struct("number", "n_records", "digest"))
    return stacked.groupBy("taxon_key").agg(latest.alias("latest")).select("taxon_key", "latest.*")


def _refresh(pipeline: Pipeline, output_root: str, parts: list[Row], arrived: str, most_parts: int) -> None:
    """Store the allocation of the taxa whose records have changed since the latest parts."""
    spark, records = pipeline.spark, pipeline.shared_catch_records
    taxa = records.groupBy("taxon_key").agg(F.count(F.lit(1)).alias("n_records"),
                                            F.bit_xor(F.xxhash64(*records.columns)).alias("digest"))
    number, changed, whole = (parts[-1]["number"] + 1 if parts else 1), taxa, not parts
    if parts:
        known = _latest_taxa(spark, parts).select(F.col("taxon_key").alias("_taxon"), F.col("n_records").alias("_n"),
                                                  F.col("digest").alias("_digest"))
        same = F.col("taxon_key").eqNullSafe(F.col("_taxon")) & (F.col("n_records") == F.col("_n")) & (F.col("digest") == F.col("_digest"))
        changed = taxa.join(known, same, "left_anti")
    folder = _join(output_root, "result", f"part-{number:09d}-{uuid.uuid4().hex}")
    write_committed(changed, _join(folder, "taxa"))
    touched = read_committed(spark, _join(folder, "taxa")).select(F.col("taxon_key").alias("_taxon"))
    pipeline.__dict__["shared_catch_records"] = records.join(
        touched, F.col("taxon_key").eqNullSafe(F.col("_taxon")), "left_semi")
    pooled = allocate.pooled_rows(pipeline.adjusted_records, pipeline.area_taxon_totals, pipeline.roster_fleets)
    result = allocate.cell_shares(pipeline.weights.expand(pooled), True, ("taxon_key",))
    if len(parts) >= most_parts:
        kept = _stored_rows(spark, parts).join(touched, F.col("taxon_key").eqNullSafe(F.col("_taxon")), "left_anti")
        result, whole = result.unionByName(kept), True
        folder = _join(output_root, "result", f"part-{number:09d}-{uuid.uuid4().hex}")
        write_committed(taxa, _join(folder, "taxa"))
    write_committed(result, _join(folder, "rows"))
    spark.createDataFrame([(number, folder, arrived, whole)], PARTS).coalesce(1).write.mode("append").parquet(
        _join(output_root, "_parts"))


def _stored_rows(spark: SparkSession, parts: list[Row]) -> DataFrame:
    """The current rows of all taxa, each from its latest part."""
    latest = _latest_taxa(spark, parts).select(F.col("taxon_key").alias("_taxon"), F.col("number").alias("_number"))
    rows = [read_committed(spark, _join(x["folder"], "rows")).join(
        latest.filter(F.col("_number") == x["number"]), F.col("taxon_key").eqNullSafe(F.col("_taxon")), "left_semi") for x in parts]
    return reduce(DataFrame.unionByName, rows)


def current_allocation(spark: SparkSession, output_root: str) -> DataFrame:
    """The refreshed allocation as it stands."""
    parts = _parts(spark, output_root)
    if not parts:
        raise FileNotFoundError(f"no complete allocation under {output_root}")
    return allocate.allocation_result(_stored_rows(spark, parts))
