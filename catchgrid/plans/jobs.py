"""The batch jobs: setup (derived tables), allocate (per-fleet results) and database loading.

Every job writes under an output root with the resumable protocol of
``catchgrid.sinks.tables``: a stopped run can be started again and only writes
what is missing, and nothing already stored is rewritten or deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchgrid.operators.allocate import allocation_result
from catchgrid.plans.pipeline import Pipeline
from catchgrid.rules import Repairs
from catchgrid.sinks.buckets import write_bucketed
from catchgrid.sinks.tables import (
    commit_record, path_exists, read_committed, write_committed, write_once,
)
from catchgrid.sources.snapshot import Snapshot, input_health_check, read_table

# Derived tables in build order: (name, pipeline stages it replaces, partition columns).
DERIVED_TABLES = (
    ("catch_records", ("catch_records", "shared_catch_records"), ("area_type",)),
    ("simple_areas", ("simple_areas",), ()),
    ("simple_area_cells", ("simple_area_cells",), ()),
    ("hybrid_areas", ("hybrid_areas",), ()),
    ("hybrid_area_members", ("hybrid_area_members", "shared_hybrid_area_members"), ()),
    ("resolved_records", ("resolved_records", "shared_resolved_records"),
     ("allocation_area_type_id", "data_layer_id")),
    ("depth_eligible_records", ("depth_eligible_records",), ()),
    ("depth_band_areas", ("depth_band_areas",), ("local_depth_adjustment_row_id",)),
    ("depth_coverage", ("depth_coverage",), ()),
    ("depth_areas", ("depth_areas",), ()),
    ("adjusted_records", ("adjusted_records",), ("allocation_area_type_id", "data_layer_id")),
    ("depth_area_cells", ("depth_area_cells",), ()),
    ("generic_area_cells", ("generic_area_cells",), ("allocation_area_type_id", "data_layer_id")),
    ("unique_areas", ("unique_areas",), ()),
    ("unique_area_cells", ("unique_area_cells",), ()),
)

# Areas share their cells, so columns of these tables repeat long stretches; pages that hold several of them pack best.
CELL_TABLES = ("generic_area_cells", "unique_area_cells")
LONG_PAGES = {"parquet.page.row.count.limit": "500000", "parquet.page.size": str(4 << 20)}

# Derived tables that are joined again and again: (name, bucket columns, number of buckets).
BUCKETED_TABLES = (
    ("simple_area_cells", ("allocation_simple_area_id",), 75),
    ("hybrid_area_members", ("contains_simple_area_id",), 75),
    ("depth_coverage", ("allocation_simple_area_id", "taxon_key"), 50),
    ("depth_areas", ("allocation_simple_area_id", "taxon_key"), 50),
    ("depth_eligible_records", ("universal_data_id", "taxon_key"), 25),
    ("adjusted_records", ("unique_area_id", "original_fishing_entity_id"), 10),
    ("unique_area_cells", ("unique_area_id", "cell_id"), 10),
)

SUPPORT_TABLES = ("area_cell_assignment", "simple_areas", "ocean_cell", "adjusted_records")
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}
AREA_VIEW_OPTIONS = {"header": "false", "mode": "FAILFAST"}
ALLOCATION_FILE_COLUMNS = ("universal_data_id", "allocation_simple_id", "cell_id", "allocated_catch")


def _join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def _check_inputs(spark: SparkSession, snapshot_root: str, output_root: str) -> None:
    """Store the health of the input tables; stop if one of them cannot be read."""
    health = input_health_check(spark, snapshot_root)
    write_once(lambda: health, _join(output_root, "_input_health"), spark, fmt="json")
    failed = [r["table_name"] for r in health.filter(F.col("status") == "FAILED").collect()]
    if failed:
        raise RuntimeError(f"input tables cannot be read: {', '.join(failed)}")


def setup_derived_tables(spark: SparkSession, snapshot_root: str, output_root: str,
                         repairs: Repairs = Repairs()) -> DataFrame:
    """Check the inputs, then build and store the fifteen derived tables in order.

    A table already complete under ``output_root`` is read instead of rebuilt, and
    later tables are built from the stored copies, so a rerun after a stop writes
    only what is missing and stores the same rows.
    """
    _check_inputs(spark, snapshot_root, output_root)
    return _store_derived(Pipeline.open(spark, snapshot_root, repairs), output_root)


def _store_derived(pipeline: Pipeline, output_root: str) -> DataFrame:
    spark, report = pipeline.spark, []
    for name, stages, partition_by in DERIVED_TABLES:
        root = _join(output_root, name)
        record, built = write_once(lambda: getattr(pipeline, stages[0]), root, spark, partition_by=partition_by,
                                   options=LONG_PAGES if name in CELL_TABLES else None)
        stored = read_committed(spark, root)
        for stage in stages:
            pipeline.__dict__[stage] = stored
        report.append((name, record["row_count"], built))
    return spark.createDataFrame(report, "table_name STRING, row_count LONG, built BOOLEAN")


def bucketed_derived_tables(pipeline: Pipeline, output_root: str) -> DataFrame:
    """Store the derived tables that are joined most in buckets by their join keys, and report how even they are.

    Read them with ``sinks.buckets.read_bucketed``. A complete table is left as it is. Returns (table_name,
    bucket_columns, n_buckets, row_count, largest_key_rows, largest_bucket_rows).
    """
    report = []
    for name, keys, buckets in BUCKETED_TABLES:
        root = _join(output_root, name)
        record = commit_record(pipeline.spark, root)
        if record is None:
            # Cells of used areas are made anew from far fewer stored rows each time they are read.
            expanded = name == "unique_area_cells"
            rows = getattr(pipeline, name)
            record = write_bucketed(rows if expanded else pipeline.stored(rows), root, keys, buckets, shuffle=not expanded)
        report.append((name, list(keys), buckets, record["row_count"], record["largest_key_rows"], record["largest_bucket_rows"]))
    return pipeline.spark.createDataFrame(report, "table_name STRING, bucket_columns ARRAY<STRING>, n_buckets INT, "
                                                  "row_count LONG, largest_key_rows LONG, largest_bucket_rows LONG")


def open_derived(spark: SparkSession, snapshot_root: str, derived_root: str, repairs: Repairs = Repairs()) -> Pipeline:
    """A pipeline whose derived tables are those that a finished setup stored under ``derived_root``."""
    pipeline = Pipeline.open(spark, snapshot_root, repairs)
    for name, stages, _ in DERIVED_TABLES:
        stored = read_committed(spark, _join(derived_root, name))
        for stage in stages:
            pipeline.__dict__[stage] = stored
    return pipeline


def export_support_tables(pipeline: Pipeline, output_root: str) -> DataFrame:
    """CSV dumps (header, double-quote quoting) of the allocation support tables."""
    spark = pipeline.spark
    sources = {
        "area_cell_assignment": lambda: pipeline.snapshot.area_cell_assignment,
        "simple_areas": lambda: pipeline.simple_areas,
        "ocean_cell": lambda: pipeline.snapshot.ocean_cell,
        "adjusted_records": lambda: pipeline.adjusted_records,
    }
    rows = []
    for name in SUPPORT_TABLES:
        record, written = write_once(sources[name], _join(output_root, "support", name), spark,
                                     fmt="csv", options=CSV_OPTIONS)
        rows.append((name, record["row_count"], not written))
    return spark.createDataFrame(rows, "table_name STRING, row_count LONG, skipped BOOLEAN")


def _finished_fleets(spark: SparkSession, root: str) -> DataFrame | None:
    finished = _join(root, "_finished")
    if not path_exists(spark, finished):
        return None
    return spark.read.schema("original_fishing_entity_id INT, n_rows LONG, attempt STRING").parquet(finished)


def export_entity_allocations(allocation: DataFrame, output_root: str, fleets: DataFrame | None = None) -> DataFrame:
    """Store each fleet's allocation rows as CSV in its own folder, skipping finished fleets.

    All unfinished fleets are written by one job, partitioned by fleet (folder
    ``original_fishing_entity_id=<id>``); after the job commits, the fleets and their
    stored row counts are appended to the list of finished fleets. With ``fleets``, the
    whole roster that ``allocation`` was made for, fleets without rows are listed as well.

    Returns the finished fleets that have rows.
    """
    spark = allocation.sparkSession
    root = _join(output_root, "allocations")
    finished = _finished_fleets(spark, root)
    todo = allocation if finished is None else allocation.join(
        finished.select("original_fishing_entity_id"), "original_fishing_entity_id", "left_anti")
    attempt = f"attempt-{uuid.uuid4().hex}"
    target = _join(root, attempt)
    todo.select(*ALLOCATION_FILE_COLUMNS, "original_fishing_entity_id").write.mode("errorifexists").options(
        **CSV_OPTIONS).partitionBy("original_fishing_entity_id").csv(target)
    if path_exists(spark, _join(target, "_SUCCESS")):
        stored = _read_allocation_folder(spark, target)
        counts = stored.groupBy("original_fishing_entity_id").agg(F.count(F.lit(1)).alias("n_rows"))
        if fleets is not None:
            counts = fleets.select("original_fishing_entity_id").distinct().join(
                counts, "original_fishing_entity_id", "left").fillna(0, ["n_rows"])
        counts.withColumn("attempt", F.lit(attempt)).coalesce(1).write.mode("append").parquet(
            _join(root, "_finished"))
    done = _finished_fleets(spark, root)
    if done is None:
        return spark.createDataFrame([], "original_fishing_entity_id INT, n_rows LONG, written BOOLEAN")
    return done.filter(F.col("n_rows") > 0).select(F.col("original_fishing_entity_id").cast("int"), "n_rows",
                       (F.col("attempt") == attempt).alias("written"))


def _read_allocation_folder(spark: SparkSession, folder: str) -> DataFrame:
    schema = ("universal_data_id LONG, allocation_simple_id INT, cell_id INT, allocated_catch DOUBLE, "
              "original_fishing_entity_id INT")
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(folder)


def stored_allocations(spark: SparkSession, output_root: str) -> DataFrame:
    """Every finished fleet's stored rows, read from the attempt that finished it."""
    root = _join(output_root, "allocations")
    finished = _finished_fleets(spark, root)
    if finished is None:
        return spark.createDataFrame([], "universal_data_id LONG, allocation_simple_id INT, cell_id INT, "
                                         "allocated_catch DOUBLE, original_fishing_entity_id INT")
    attempts = [r["attempt"] for r in finished.select("attempt").distinct().collect()]
    parts = []
    for attempt in attempts:
        rows = _read_allocation_folder(spark, _join(root, attempt))
        fleets = finished.filter(F.col("attempt") == attempt).select("original_fishing_entity_id")
        parts.append(rows.join(fleets, "original_fishing_entity_id", "left_semi"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*ALLOCATION_FILE_COLUMNS, "original_fishing_entity_id")


def allocate_all_entities(spark: SparkSession, snapshot_root: str, output_root: str,
                          repairs: Repairs = Repairs(), derived_root: str | None = None) -> DataFrame:
    """The allocate job: support tables first, then the allocation of every roster fleet without one.

    Reads the derived tables that setup stored under ``derived_root`` (by default beside the
    allocations); those that are missing are built first. Fleets whose folders are complete are
    not computed again. Returns the stored allocation rows over all fleets, read back from the folders.
    """
    derived_root = derived_root or _join(output_root, "derived")
    setup_derived_tables(spark, snapshot_root, derived_root, repairs)
    return _allocate_from_stored(open_derived(spark, snapshot_root, derived_root, repairs), output_root)


def _allocate_from_stored(pipeline: Pipeline, output_root: str) -> DataFrame:
    spark = pipeline.spark
    export_support_tables(pipeline, output_root)
    finished, fleets = _finished_fleets(spark, _join(output_root, "allocations")), pipeline.roster_fleets
    if finished is not None:
        fleets = fleets.join(finished, "original_fishing_entity_id", "left_anti")
    if fleets.limit(1).count():
        export_entity_allocations(allocation_result(pipeline.allocation(fleets=fleets)), output_root, fleets)
    return stored_allocations(spark, output_root)


def simple_areas_from_csv(spark: SparkSession, snapshot_root: str, output_root: str) -> DataFrame:
    """The candidate areas by way of a headerless CSV file under ``output_root``, with declared types.

    An empty field is null; a value that does not fit the type of its column fails the job that reads it.
    """
    view = _join(output_root, "area_view")
    write_once(lambda: read_table(spark, snapshot_root, "simple_area_source"), view, spark, fmt="csv",
               options=AREA_VIEW_OPTIONS)
    return read_committed(spark, view, AREA_VIEW_OPTIONS)


def versioned_release_run(spark: SparkSession, snapshot_root: str, output_root: str, version: str) -> DataFrame:
    """A whole release: area view, derived tables, support tables and every fleet's allocation.

    All output lies under ``<output_root>/<version>``. The allocation reads the derived tables stored there, not
    the catch feeds. A stopped run goes on where it stopped. A finished one is only read again, whatever has
    become of the feeds.

    Returns (fishing_entity_id, n_records, n_allocated, n_rows) for each fleet of the roster: its records, those
    of them with an allocation, and the stored allocation rows.
    """
    if not re.fullmatch(r"\w[\w.-]*", version):
        raise ValueError(f"a version is a plain folder name, not {version!r}")
    root = _join(output_root, version)
    report, derived = _join(root, "report"), _join(root, "derived")
    if commit_record(spark, report) is None:
        _check_inputs(spark, snapshot_root, root)
        snapshot = Snapshot.read(spark, snapshot_root)
        areas = simple_areas_from_csv(spark, snapshot_root, root)
        _store_derived(Pipeline(Snapshot(spark, snapshot.tables | {"simple_area_source": areas})), derived)
        pipeline = open_derived(spark, snapshot_root, derived)
        allocated = _allocate_from_stored(pipeline, root).groupBy("original_fishing_entity_id").agg(
            F.count_distinct("universal_data_id").alias("n_allocated"), F.count(F.lit(1)).alias("n_rows"))
        fleets = pipeline.entity_roster.join(
            allocated, F.col("fishing_entity_id") == F.col("original_fishing_entity_id"), "left")
        write_committed(fleets.select("fishing_entity_id", "n_records", *(
            F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_allocated", "n_rows"))), report)
    return read_committed(spark, report)


def load_results_to_database(pipeline: Pipeline, output_root: str, url: str,
                             properties: Mapping[str, str] | None = None, load: str | None = None) -> DataFrame:
    """Append the support tables and every stored fleet result to database tables, once.

    ``load`` names the load, by default after the output folder; a load that is in the database's ledger
    appends nothing again. The simple-area table is stored with its activity flag named ``is_active``.
    """
    from catchgrid.sources.jdbc import load_results

    spark = pipeline.spark
    tables = {
        "allocation_simple_area": pipeline.simple_areas.withColumnRenamed("active", "is_active"),
        "simple_area_cell_assignment_raw": pipeline.snapshot.area_cell_assignment,
        "cell": pipeline.snapshot.ocean_cell,
        "allocation_data": pipeline.adjusted_records,
        "allocation_result": stored_allocations(spark, output_root),
    }
    return load_results(spark, url, tables, load or output_root.rstrip("/").split("/")[-1], properties)


def committed(spark: SparkSession, output_root: str, name: str) -> dict | None:
    return commit_record(spark, _join(output_root, name))


__all__ = [
    "DERIVED_TABLES", "SUPPORT_TABLES", "allocate_all_entities", "export_entity_allocations",
    "export_support_tables", "load_results_to_database", "open_derived", "setup_derived_tables",
    "stored_allocations", "versioned_release_run", "write_committed",
]
