"""Bounded Arrow batches, byte-level words and shared storage for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchgrid.session import run_folder

# Text handed to one call of a batch function; a longer single text comes alone.
SLICE_BYTES = 4 << 20

# A-Z lower-cased; everything but digits, letters and non-ASCII bytes becomes a space.
PLAIN_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null reads as an empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def text_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(size) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


def attach(docs: DataFrame, inputs: list[Column], results: T.StructType,
           function: Callable[..., list[pa.Array]], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add columns that ``function`` computes from batches of the ``inputs``.

    The first input is a text, which bounds the size of the batches. Other columns pass through
    untouched; a result replaces an input column of the same name, whatever its case.
    """
    replaced = {n.lower() for n in (*results.names, *drop)}
    kept = [c for c in docs.columns if c.lower() not in replaced]
    row = F.struct(F.lit(True), *(F.col(f"`{c}`") for c in kept))
    packed = docs.select(row.alias("row"), *(c.alias(f"input{i}") for i, c in enumerate(inputs)))
    schema = T.StructType([T.StructField("row", packed.schema["row"].dataType), *results.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                made = function(*part.columns[1:])
                yield pa.RecordBatch.from_arrays([part.column(0), *made], names=schema.names)

    out = packed.mapInArrow(run, schema)
    fields = [F.col("row").getField(f.name).alias(c) for f, c in zip(schema["row"].dataType.fields[1:], kept)]
    return out.select(*fields, *results.names)


def row_key(identity: str, text: str) -> Column:
    """A 64-bit key of a document; rows with the same id and text share it."""
    return F.xxhash64(F.col(f"`{identity}`"), F.col(f"`{text}`"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the run's shared folder and read it back.

    Cuts the lineage: executors lost later do not cause the table to be computed again.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
