"""Resumable writes, per-fleet exports and streaming ingestion, in fresh folders."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from catchgrid.plans import jobs, queries
from catchgrid.plans.pipeline import Pipeline
from catchgrid.schemas import INPUT_SCHEMAS, INPUT_TABLES
from catchgrid.sources.snapshot import input_health_check, scan_snapshot
from catchgrid.streaming import ingest
from support import rows_of_spark, same_rows


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="catchgrid-test-")


def test_scan_refuses_wrong_and_missing_columns(spark, small_root, folder):
    shutil.copytree(small_root, f"{folder}/snapshot")
    assert scan_snapshot(spark, f"{folder}/snapshot").count() == len(INPUT_TABLES)
    path = f"{folder}/snapshot/taxon.parquet"
    taxon = pq.read_table(path)
    Path(path).chmod(0o644)
    pq.write_table(taxon.set_column(taxon.column_names.index("tl"), "tl", taxon["common_name"]), path)
    with pytest.raises(ValueError, match="tl is string, not double"):
        scan_snapshot(spark, f"{folder}/snapshot")
    pq.write_table(taxon.drop_columns(["tl"]), path)
    with pytest.raises(ValueError, match="tl is missing"):
        scan_snapshot(spark, f"{folder}/snapshot")


@pytest.mark.parametrize("parts", [None, 3])
def test_streams_find_single_files_and_folders(spark, small_root, folder, parts):
    """A table may be one file or, as Spark writes it, a folder of part files."""
    source = f"{small_root}/gridded_catch.parquet"
    if parts:
        spark.read.parquet(source).repartition(parts).write.parquet(f"{folder}/gridded_catch.parquet")
        source = f"{folder}/gridded_catch.parquet"
    streamed = ingest.gridded_feed_stream_ingest(spark, f"{source}*", small_root, f"{folder}/out", f"{folder}/checkpoint")
    assert streamed.count() == Pipeline.open(spark, small_root).gridded_catch_records.count() > 0


def test_health_check_reports_missing_tables(spark, small_root, folder):
    for name in INPUT_TABLES[:3]:
        shutil.copy(f"{small_root}/{name}.parquet", f"{folder}/{name}.parquet")
    status = {r["table_name"]: (r["status"], r["message"]) for r in input_health_check(spark, folder).collect()}
    assert len(status) == len(INPUT_TABLES)
    assert all(status[n] == ("OK", None) for n in INPUT_TABLES[:3])
    assert all(status[n][0] == "FAILED" and status[n][1] for n in INPUT_TABLES[3:])


def test_fleet_exports_resume_without_duplicates(spark, small_root, folder):
    p = Pipeline.open(spark, small_root)
    allocation = p.catch_allocation
    fleets = [r[0] for r in allocation.select("original_fishing_entity_id").distinct().limit(3).collect()]
    first = jobs.export_entity_allocations(
        allocation.filter(F.col("original_fishing_entity_id").isin(fleets)), folder)
    assert {r[0] for r in first.collect()} == set(fleets)
    second = jobs.export_entity_allocations(allocation, folder)
    written = {r[0]: r[2] for r in second.collect()}
    assert all(not written[f] for f in fleets) and any(written.values())
    stored = jobs.stored_allocations(spark, folder)
    assert stored.count() == allocation.count()
    assert stored.exceptAll(allocation.select(*stored.columns)).count() == 0
    folders = {p.name for p in Path(folder, "allocations").glob("attempt-*/original_fishing_entity_id=*")}
    assert len(folders) == allocation.select("original_fishing_entity_id").distinct().count()


def test_allocate_job_reads_the_stored_setup_and_finished_fleets(spark, small_root, folder, monkeypatch):
    """A rerun builds no derived table and allocates no fleet again; its rows equal a direct allocation."""
    first = jobs.allocate_all_entities(spark, small_root, folder)
    want = Pipeline.open(spark, small_root).catch_allocation
    assert first.count() == want.count() > 0
    assert same_rows(rows_of_spark(first), rows_of_spark(want.select(*first.columns))) == ([], [])
    finished = {r[0] for r in first.select("original_fishing_entity_id").distinct().collect()}
    assert finished < {r[0] for r in Pipeline.open(spark, small_root).roster_fleets.collect()}  # some have no rows
    monkeypatch.setattr(Pipeline, "allocation", lambda *_, **__: 1 / 0)
    assert jobs.allocate_all_entities(spark, small_root, folder).count() == first.count()
    assert not any(r.built for r in jobs.setup_derived_tables(spark, small_root, f"{folder}/derived").collect())


def test_a_release_resumes_and_is_never_rewritten(spark, small_root, folder, monkeypatch):
    """A run stopped after setup ends like an unbroken one, and a finished version ignores later feeds."""
    shutil.copytree(small_root, f"{folder}/snapshot")
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "export_support_tables", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.versioned_release_run(spark, f"{folder}/snapshot", f"{folder}/out", "v1")
    first = sorted(jobs.versioned_release_run(spark, f"{folder}/snapshot", f"{folder}/out", "v1").collect())

    p = Pipeline.open(spark, small_root)
    allocated = {r[0]: (r[1], r[2]) for r in p.catch_allocation.groupBy("original_fishing_entity_id").agg(
        F.count_distinct("universal_data_id"), F.count("*")).collect()}
    assert allocated and first == sorted(
        (r.fishing_entity_id, r.n_records, *allocated.get(r.fishing_entity_id, (0, 0))) for r in p.entity_roster.collect())

    files = {x: x.stat().st_mtime_ns for x in Path(folder, "out").rglob("*")}
    feed = f"{folder}/snapshot/reconstructed_catch.parquet"
    Path(feed).chmod(0o644)
    pq.write_table(pq.read_table(feed).slice(0, 10), feed)
    assert sorted(jobs.versioned_release_run(spark, f"{folder}/snapshot", f"{folder}/out", "v1").collect()) == first
    assert {x: x.stat().st_mtime_ns for x in Path(folder, "out").rglob("*")} == files


def test_areas_pass_through_csv(spark, folder):
    """Nulls survive; a stored value of another type fails the read."""
    schema = INPUT_SCHEMAS["simple_area_source"]
    rows = [(1, 7, 27.5, 1, None, 0, 1), (None,) * 7]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/simple_area_source.parquet")
    areas = jobs.simple_areas_from_csv(spark, folder, folder)
    assert areas.schema == schema and {tuple(r) for r in areas.collect()} == set(rows)
    part = next(p for p in Path(folder, "area_view").glob("attempt-*/part-*") if "27.5" in p.read_text())
    part.with_name("part-added.csv").write_text("1,seven,27.0,1,0,0,1\n")
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        jobs.simple_areas_from_csv(spark, folder, folder).collect()


def test_streamed_feed_equals_the_batch_records(spark, small_root, folder):
    table = pq.read_table(f"{small_root}/reconstructed_catch.parquet")
    arrivals = Path(folder, "arrivals")
    arrivals.mkdir()
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    out, ckpt = f"{folder}/records", f"{folder}/checkpoint"
    for i in range(2):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), arrivals / f"part-{i}.parquet")
    ingest.catch_feed_stream_ingest(spark, str(arrivals), small_root, out, ckpt)
    # Restart on the same checkpoint: nothing is repeated, the new file is added.
    ingest.catch_feed_stream_ingest(spark, str(arrivals), small_root, out, ckpt)
    pq.write_table(table.slice(cuts[2], cuts[3] - cuts[2]), arrivals / "part-2.parquet")
    streamed = ingest.catch_feed_stream_ingest(spark, str(arrivals), small_root, out, ckpt)
    batch = Pipeline.open(spark, small_root).main_catch_records
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
