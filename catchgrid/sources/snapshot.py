"""Typed reads of the database snapshot, plus its smoke test.

Every input table is read with its declared schema, so a file whose columns
cannot be read as the declared types fails the job instead of being coerced.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchgrid.schemas import INPUT_SCHEMAS, INPUT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one snapshot table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(root, name))


@dataclass
class Snapshot:
    """The twelve input tables of one snapshot, as typed DataFrames."""

    spark: SparkSession
    tables: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Snapshot":
        return cls(spark, {name: read_table(spark, root, name) for name in INPUT_TABLES})

    @classmethod
    def previous_release(cls, spark: SparkSession, root: str) -> "Snapshot":
        """The snapshot as of the data release before: its own main catch feed, all other tables as they are."""
        archived = spark.read.schema(INPUT_SCHEMAS["reconstructed_catch"]).parquet(
            table_path(root, "previous_reconstructed_catch"))
        return cls(spark, cls.read(spark, root).tables | {"reconstructed_catch": archived})

    def __getattr__(self, name: str) -> DataFrame:
        tables = self.__dict__.get("tables", {})
        if name in tables:
            return tables[name]
        raise AttributeError(name)

    def public(self, name: str) -> DataFrame:
        return self.tables[name]

    def register(self) -> None:
        """Register every table as a temporary view under its own name."""
        for name in self.tables:
            self.public(name).createOrReplaceTempView(name)


def check_columns(spark: SparkSession, root: str, name: str) -> None:
    """Fail if a stored table lacks a declared column or holds it with another type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema}
    wrong = [f"{f.name} is {stored[f.name].simpleString() if f.name in stored else 'missing'}, "
             f"not {f.dataType.simpleString()}"
             for f in INPUT_SCHEMAS[name] if stored.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"{name}: {'; '.join(wrong)}")


def scan_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Check, read and register every input table; one row per table with its row count.

    The counts are distributed aggregates, stacked into one small result.
    """
    for name in INPUT_TABLES:
        check_columns(spark, root, name)
    snapshot = Snapshot.read(spark, root)
    snapshot.register()
    parts = [
        snapshot.public(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("long").alias("row_count"),
            F.lit(len(INPUT_SCHEMAS[name].fields)).cast("int").alias("n_columns"),
        )
        for name in INPUT_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def input_health_check(spark: SparkSession, root: str) -> DataFrame:
    """Probe each input table for one row; report OK, EMPTY or FAILED without stopping.

    Each probe decodes every column of at most one row, so the check costs the same at
    any data size while still catching files that do not match the declared types.
    """
    rows = []
    for name in INPUT_TABLES:
        try:
            probe = read_table(spark, root, name).limit(1).collect()
            rows.append((name, "OK" if probe else "EMPTY", None))
        except Exception as exc:  # a missing or unreadable table becomes a status row
            rows.append((name, "FAILED", str(exc).strip() or type(exc).__name__))
    return spark.createDataFrame(rows, "table_name STRING, status STRING, message STRING")
