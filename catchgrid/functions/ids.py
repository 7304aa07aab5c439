"""Id assignment that scales: no single-partition window over large data.

* ``record_ids`` gives each catch row a content-based id. A row whose source id is
  unique gets ``2 * id + feed``; exact copies of a row get ids from a separate range
  (above 2**62), numbered in (feed, id) order. Only the source ids are shuffled to
  find copies; copies are collapsed with a map-side combined count and re-expanded
  in bounded chunks, so even a copy group holding a third of all rows is spread over
  many tasks. Ids depend only on the data, never on how files are split.
* ``sequential_ids`` numbers rows 1..N in a sort order (optionally by a weight, giving
  each row a block of ids). Rows are range-partitioned and sorted, the partitions are
  stored (their bounds are sampled, so they must not be recomputed), and each
  partition adds the total of the partitions before it.

Rows are stored as Parquet: later stages read only the columns they need, and their size is
known when a join is planned, so a small table is broadcast and the large one stays in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchgrid.session import run_folder

COPY_BASE = 1 << 62
FEED_SPAN = 1 << 61
COPY_CHUNK = 1 << 16


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the run's shared folder and read back."""
    path = run_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in cols]


def sequential_ids(df: DataFrame, order_cols: Sequence[str | Column], name: str,
                   weight: str | None = None, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number the rows in ascending ``order_cols`` (nulls last); ties in any order.

    Without ``weight`` rows get ``start, start+1, ...``. With ``weight`` each row gets
    the first id of a block of ``weight`` ids. The result is read back from the shared
    folder, so it is computed once and survives lost executors.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order(order_cols)
    ranged = stored(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    if weight is None:
        local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33)
        sizes = ranged.groupBy("_part").agg((F.max(local) + 1).alias("_size"))
    else:
        before_in_part = Window.partitionBy("_part").orderBy("_pos").rowsBetween(
            Window.unboundedPreceding, -1)
        ranged = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(before_in_part), F.lit(0)))
        local = F.col("_local")
        sizes = ranged.groupBy("_part").agg(F.sum(weight).alias("_size"))
    # One size per range partition (a bound fixed by ``partitions``), summed on the
    # driver into each partition's first id, as RDD.zipWithIndex does. The offsets
    # are then a constant of the plan, so later reads of the ids cost no extra job.
    counts = {row["_part"]: row["_size"] for row in sizes.collect()}
    offsets, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(part, 0) or 0
    if not offsets:
        offsets = [0]
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1)
    value = offset + local + F.lit(start)
    return ranged.withColumn(name, value.cast("long")).drop("_part", "_pos", "_local")


def with_ids(df: DataFrame, keys: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """``df`` with the other columns of ``keys``, numbered distinct keys; nulls match nulls."""
    cond = [df[c].eqNullSafe(keys[c]) for c in key_cols]
    return df.join(keys, cond, "inner").select(
        *[df[c] for c in df.columns], *[keys[c] for c in keys.columns if c not in key_cols])


def _explode_copies(variants: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """One row per copy, ``index_col`` = 0..count-1; every group is expanded chunk by chunk."""
    chunks = variants.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                       F.floor((F.col(count_col) - 1) / COPY_CHUNK).cast("long"))))
    return chunks.repartition(*variants.columns, "_chunk").withColumn(
        index_col,
        F.explode(F.sequence(F.col("_chunk") * COPY_CHUNK,
                             F.least(F.col(count_col), (F.col("_chunk") + 1) * COPY_CHUNK) - 1)),
    ).drop("_chunk")


def repeated_ids(source_ids: DataFrame) -> DataFrame:
    """Source ids held by more than one row; only the id column is read and shuffled."""
    counts = source_ids.groupBy(source_ids.columns[0]).agg(F.count(F.lit(1)).alias("_copies"))
    return counts.filter(F.col("_copies") > 1).select(source_ids.columns[0])


def record_ids(rows: DataFrame, source_id: str, feed: int, cols: Sequence[str], name: str,
               repeated: DataFrame | None = None) -> DataFrame:
    """Add a content-based, distinct id to every row of one feed (copies included).

    ``source_id`` is the feed's own row id; ``cols`` are the columns of the output rows.
    ``repeated`` lists the ids held by several source rows (found from the raw feed's id
    column when given, else from ``rows``); only rows with such an id are grouped.

    ``rows`` is computed once: it is stored with a mark on repeated ids, and the result reads from there.
    """
    if repeated is None:
        repeated = repeated_ids(rows.select(source_id))
    known = stored(repeated.toDF(source_id)).withColumn("_repeated", F.lit(True))
    guard = F.when(
        (F.col(source_id) < 0) | (F.col(source_id) >= FEED_SPAN // 2),
        F.raise_error(F.lit("source id outside the record id range")),
    )
    marked = stored(rows.select(source_id, *cols).join(known, source_id, "left").withColumn(
        "_repeated", F.coalesce("_repeated", F.lit(False))))
    single = marked.where(~F.col("_repeated")).withColumn(
        name, guard.otherwise(F.col(source_id) * 2 + F.lit(feed)).cast("long"))

    variants = marked.where("_repeated").groupBy(source_id, *cols).agg(F.count(F.lit(1)).alias("_n"))
    numbered = sequential_ids(variants, [source_id, *cols], "_first", weight="_n", start=0)
    expanded = _explode_copies(numbered, "_n", "_k")
    multi = expanded.withColumn(
        name, (F.lit(COPY_BASE + feed * FEED_SPAN) + F.col("_first") + F.col("_k")).cast("long"))
    out_cols = [name, source_id, *cols]
    return single.select(*out_cols).unionByName(stored(multi.select(*out_cols)))
