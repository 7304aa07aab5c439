"""Removal of lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchgrid.llm.batches import attach, raw_texts, row_key, stored, text_slices

KEPT = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()),
                     T.StructField("n_dropped", T.LongType())])


def line_hash(line: bytes, least: int) -> bytes | None:
    """A 128-bit hash of a line without outer white space and with A-Z lower-cased; None if it is short."""
    line = line.strip().lower()
    if len(line) < least or len(line) < 4 * least and len(line.decode("utf-8", "replace")) < least:
        return None
    return xxhash.xxh3_128_digest(line)


def _line_rows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """A row for each different long line of each document, with the document's key and id."""
    for batch in batches:
        for part in text_slices(batch, 2):
            found = [{h for line in text.split(b"\n") if len(line) >= least and (h := line_hash(line, least))}
                     for text in raw_texts(part.column(2))]
            rows = pa.array([i for i, hashes in enumerate(found) for _ in hashes], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(rows), part.column(1).take(rows),
                 pa.array([h for hashes in found for h in hashes], pa.binary())], names=["key", "id", "line"])


def drop_shared_lines(docs: DataFrame, identity: str = "doc_id", text: str = "text",
                      least_chars: int = 40, least_documents: int = 5) -> DataFrame:
    """Documents without the lines that at least ``least_documents`` documents hold.

    Lines are compared without outer ASCII white space and with A-Z lower-cased; those of fewer than
    ``least_chars`` characters stay. A shared line stays where it is in the document with the largest id
    that holds it, and goes everywhere else. Returns the columns of ``docs`` with the other lines as
    ``text``, and n_lines (before) and n_dropped.

    A null or empty text is one empty line. Rows with the same id and text count as one document and keep
    or lose the same lines. A null id ranks below every other id.
    """
    key = row_key(identity, text)
    kind = docs.schema[identity].dataType
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("id", kind),
                           T.StructField("line", T.BinaryType())])
    lines = stored(docs.select(key.alias("key"), F.col(f"`{identity}`").alias("id"), F.col(f"`{text}`").alias("text"))
                   .mapInArrow(lambda batches: _line_rows(batches, least_chars), schema), "document-lines")
    # Counted by line and document first, so that a very common line does not gather in one task.
    holders = lines.groupBy("line", "key").agg(F.max("id").alias("id"))
    shared = stored(holders.groupBy("line").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
                    .where(F.col("documents") >= least_documents), "shared-lines")
    gone = (lines.join(shared, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
            .groupBy("key").agg(F.collect_set("line").alias("gone")))
    flat = (docs.select(F.struct("*").alias("doc"), key.alias("key")).join(gone, "key", "left")
            .select("doc.*", F.col("gone").alias("shared lines")))

    def keep(texts: pa.Array, gone: pa.Array) -> list[pa.Array]:
        kept, before, dropped = [], [], []
        for text, hashes in zip(raw_texts(texts), gone.to_pylist()):
            lines = text.split(b"\n")
            hashes = set(hashes or ())
            left = [x for x in lines if line_hash(x, least_chars) not in hashes] if hashes else lines
            kept.append(b"\n".join(left))
            before.append(len(lines))
            dropped.append(len(lines) - len(left))
        return [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]

    return attach(flat, [F.col(f"`{text}`"), F.col("`shared lines`")], KEPT, keep,
                  drop=(text, "shared lines")).withColumnRenamed("text", text)
