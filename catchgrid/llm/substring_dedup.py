"""Removal of word passages that occur more than once in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. Spark deals the hashes out to
buckets, each bucket finds the hashes that occur twice, and the repeated windows of a document merge
into maximal intervals of words to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchgrid.llm.batches import attach, raw_texts, row_key, text_slices

CHUNK_BYTES = 8 << 20   # text whose windows one task hashes and compares at a time
BUCKET_BYTES = 8 << 20  # text whose windows meet in one bucket, on average
PIECE_BYTES = 2 << 20   # text whose bytes are hashed at a time
PHRASE_WINDOWS = 4 << 20  # windows that may go to one bucket because they share a phrase

_SPACE = re.compile(rb"[ \t-\r]")
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spans(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of values[start:stop]."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=total[1:])
    shift = _powers(pow(base, -1, _MASK + 1), len(values) + 1)
    return _mixed((total[stops] - total[starts]) * shift[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the texts in order, and the number of words of each text."""
    blob = b" ".join(texts) + b" "
    hashes, starts, at = [], [], 0
    while at < len(blob):
        space = _SPACE.search(blob, min(at + PIECE_BYTES, len(blob) - 1))
        piece = np.frombuffer(blob, np.uint8, space.end() - at, at)
        edge = np.flatnonzero(np.diff(_IS_SPACE[piece].view(np.int8), prepend=np.int8(1)))
        hashes.append(_spans(piece.astype(np.uint64) + np.uint64(1), edge[::2], edge[1::2], _BYTE_BASE))
        starts.append(edge[::2] + at)
        at = space.end()
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.diff(np.searchsorted(np.concatenate(starts), ends), prepend=0)


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each ``width`` consecutive words."""
    at = np.arange(max(0, len(words) - width + 1))
    return _spans(words, at, at + width, _WORD_BASE)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def _binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each stretch between cuts."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the hashes that occur twice or more, and of the first of each such hash."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    again, first = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    first[order[:-1][same & ~np.concatenate([[False], same[:-1]])]] = True
    return again, first


ROWS = "bucket long, hashes binary, keys binary, starts binary, counts binary"


def _phrases(words: np.ndarray, lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window of one document starts among the words, its document, and its phrase.

    The phrase is the smallest hash of a few words inside the window. Neighbouring windows mostly share it.
    """
    doc = np.repeat(np.arange(len(lengths)), lengths)
    at = np.flatnonzero(doc[:len(doc) - window + 1] == doc[window - 1:]) if len(doc) >= window else np.zeros(0, int)
    if not len(at):
        return at, at, at.astype(np.uint64)
    part = max(1, window // 4)
    return at, doc[at], _least(rolling_hashes(words, part), window - part + 1)[at]


def _phrase_sizes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """(phrase, consecutive windows with it)."""
    for _, texts in _chunks(batches):
        phrase = _phrases(*word_hashes(texts), window)[2]
        run = np.flatnonzero(np.concatenate([[True], phrase[1:] != phrase[:-1]])) if len(phrase) else np.zeros(0, int)
        yield pa.RecordBatch.from_arrays([pa.array(phrase[run].view(np.int64)), pa.array(np.diff(run, append=len(phrase)))],
                                         names=["phrase", "windows"])


def _window_rows(keys: np.ndarray, texts: list[bytes], window: int, buckets: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of (bucket, window hashes, runs of consecutive windows) for some documents.

    A bucket follows from the window's phrase, so that a run of neighbouring windows needs its document and
    position once. Windows with a ``common`` phrase are dealt out by their own hashes instead. A hash that occurs
    twice here is decided here: its places go on as finished runs without hashes, and the hash itself
    goes on once, for the other tasks' sake. So a passage with many copies sends a row or two per task.
    """
    words, lengths = word_hashes(texts)
    at, doc, phrase = _phrases(words, lengths, window)
    if not len(at):
        return
    hashes, place = rolling_hashes(words, window)[at], at - (np.cumsum(lengths) - lengths)[doc]
    bucket = (np.where(np.isin(phrase, common), hashes, phrase) % np.uint64(buckets)).astype(np.int64)
    again, first = _repeated(hashes)

    def rows(chosen: np.ndarray, bucket: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(chosen):
            return
        moved = (np.diff(chosen) != 1) | (np.diff(doc[chosen]) != 0) | (np.diff(bucket) != 0)
        run = np.flatnonzero(np.concatenate([[True], moved]))
        counts = np.diff(run, append=len(chosen)).astype(np.int32)
        cut = np.concatenate([np.flatnonzero(np.diff(bucket[run], prepend=-1)), [len(run)]])
        edges = np.concatenate([run, [len(chosen)]])[cut] if len(hashes) else np.zeros_like(cut)
        yield pa.RecordBatch.from_arrays([
            pa.array(bucket[run][cut[:-1]]), _binary(hashes, edges), _binary(keys[doc[chosen[run]]], cut),
            _binary(place[chosen[run]].astype(np.int32), cut), _binary(counts, cut),
        ], names=["bucket", "hashes", "keys", "starts", "counts"])

    sent = np.flatnonzero(~again | first)
    sent = sent[np.argsort(bucket[sent], kind="stable")]
    yield from rows(sent, bucket[sent], hashes[sent])
    done = np.flatnonzero(again)
    yield from rows(done, np.full(len(done), int(keys[0]) % buckets), hashes[:0])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Keys and texts of documents, some megabytes at a time."""
    keys, texts, size = [], [], 0
    for batch in batches:
        for part in text_slices(batch, 1):
            keys.append(part.column(0).to_numpy())
            texts += raw_texts(part.column(1))
            size += part.nbytes
            if size >= CHUNK_BYTES:
                yield np.concatenate(keys), texts
                keys, texts, size = [], [], 0
    if texts:
        yield np.concatenate(keys), texts


def dealt_windows(texts: DataFrame, window: int) -> DataFrame:
    """The windows of (key, text) rows in buckets of bounded size, in which equal windows meet.

    All phrases are counted first. Those in more than ``PHRASE_WINDOWS`` windows are few, as many at most as that
    number fits into the windows of the corpus; every task knows them and spreads their windows over all buckets.
    """
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES
    sizes = texts.mapInArrow(lambda batches: _phrase_sizes(batches, window), "phrase long, windows long")
    common = sizes.groupBy("phrase").agg(F.sum("windows").alias("windows")).where(F.col("windows") > PHRASE_WINDOWS)
    common = np.array([r.phrase for r in common.collect()], np.int64).view(np.uint64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, part in _chunks(batches):
            yield from _window_rows(keys, part, window, buckets, common)

    return texts.mapInArrow(rows, ROWS)


def _find_repeats(table: pa.Table, window: int) -> pa.Table:
    """The word intervals that the repeated windows of one bucket cover."""
    def values(column: str, kind: type, rows: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(rows[column].to_pylist()), kind)

    open_rows = np.array([len(x) > 0 for x in table["hashes"].to_pylist()], bool)
    done, rows = table.filter(pa.array(~open_rows)), table.filter(pa.array(open_rows))
    keys, starts, stops = (values("keys", np.int64, done), values("starts", np.int32, done),
                           values("starts", np.int32, done) + values("counts", np.int32, done) - 1 + window)
    if rows.num_rows:
        counts = values("counts", np.int32, rows)
        run = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + values("starts", np.int32, rows)[run]
        hit = np.flatnonzero(_repeated(values("hashes", np.uint64, rows))[0])
        if len(hit):
            begins = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(run[hit]) != 0)])
            ends = np.concatenate([begins[1:], [True]])
            keys = np.concatenate([keys, values("keys", np.int64, rows)[run[hit[begins]]]])
            starts = np.concatenate([starts, place[hit[begins]]])
            stops = np.concatenate([stops, place[hit[ends]] + window])
    return pa.table({"key": keys, "start": starts.astype(np.int32), "stop": stops.astype(np.int32)})


KEPT = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                       T.StructField("stop", T.IntegerType())]))),
])


def _without(text: bytes, intervals: list[dict] | None) -> tuple[bytes, int, int, list[dict]]:
    words, merged, kept, at = text.split(), [], [], 0
    for x in sorted(intervals or [], key=lambda x: x["start"]):
        if merged and x["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], x["stop"])
        else:
            merged.append(dict(x))
    for x in merged:
        kept += words[at:x["start"]]
        at = x["stop"]
    kept += words[at:]
    return b" ".join(kept), len(words), len(words) - len(kept), merged


def remove_repeated_passages(docs: DataFrame, identity: str = "doc_id", text: str = "text",
                             window: int = 35) -> DataFrame:
    """Documents without the words that a repeated window of ``window`` words covers.

    A window is repeated if the same words follow each other anywhere else, in the same document too;
    all windows are judged on the input, so no copy of a passage stays. Words are parted by ASCII white
    space. Returns the columns of ``docs`` with ``text`` replaced by the kept words joined by one space,
    and n_words, n_removed and removed, the maximal intervals of removed words.

    A null text has no words. Texts shorter than a window stay whole. Rows with the same text lose it
    entirely if it has a window's length. An empty table gives an empty table.
    """
    key = row_key(identity, text)
    rows = dealt_windows(docs.select(key.alias("key"), F.col(f"`{text}`").alias("text")), window)
    repeats = rows.groupBy("bucket").applyInArrow(
        lambda table: _find_repeats(table, window), "key long, start int, stop int")
    repeats = repeats.groupBy("key").agg(F.collect_set(F.struct("start", "stop")).alias("repeats"))
    joined = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(repeats, "key", "left")

    def keep(texts: pa.Array, intervals: pa.Array) -> list[pa.Array]:
        found = [_without(*x) for x in zip(raw_texts(texts), intervals.to_pylist())]
        kept, words, removed, merged = zip(*found)
        return [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()),
                pa.array(removed, pa.int64()), pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]

    flat = joined.select("doc.*", F.col("repeats").alias("repeated intervals"))
    return attach(flat, [F.col(f"`{text}`"), F.col("`repeated intervals`")], KEPT, keep,
                  drop=(text, "repeated intervals")).withColumnRenamed("text", text)
