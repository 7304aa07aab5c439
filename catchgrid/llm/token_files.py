"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are sorted by id, encoded and packed one after another into sequences of the same length. Each
task writes its documents to one file in Arrow's file format; ids and masks are fixed-size lists, so any
sequence of a memory-mapped file is a view into it, found without reading what stands before.

A file's columns are ``ids`` (unsigned, of 16 bits if all ids of the tokenizer fit and of 32 if not), ``mask`` (true
for ids, false for the padding after the last one; one bit each) and ``documents``: id, first place in the file and
length of each document that begins in the sequence.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchgrid.llm.batches import text_slices

SLICE_BYTES = 8 << 20    # text encoded at a time
BATCH_TOKENS = 1 << 19   # ids in one record batch of a file
MOST_WORDS = 1 << 20     # words whose ids a worker remembers

FILES = "part int, path string, n_documents long, n_tokens long"
_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """Encodes texts with a tokenizer and remembers the ids of each word.

    Byte-level tokenizers never join what stands before a space to what follows, unless white space
    precedes that space. Texts are cut there, and each different piece is encoded once. With any other
    tokenizer a text is one piece.
    """

    def __init__(self, tokenizer: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer), end_id
        self.tokenizer.encode_special_tokens = True
        highest = max(end_id, *self.tokenizer.get_vocab().values())
        self.kind = np.dtype(np.uint16 if highest < 1 << 16 else np.uint32)
        parts = json.loads(tokenizer)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not parts.get("normalizer"))
        self._forget()

    def _forget(self) -> None:
        """Piece 0 is the end of a document."""
        self.known: dict[str, int] = {}
        self.ids, self.stops = np.array([self.end_id], self.kind), np.array([0, 1])

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece; new ones are encoded."""
        new = [x for x in dict.fromkeys(pieces) if x not in self.known]
        if new:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            stops = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            self.known.update(zip(new, range(len(self.stops) - 1, len(self.stops) - 1 + len(new))))
            self.stops = np.concatenate([self.stops, stops + self.stops[-1]])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), self.kind, stops[-1])])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by the end id, and the number of ids of each text."""
        if len(self.known) > MOST_WORDS:
            self._forget()
        texts = pc.fill_null(texts, "")
        if self.by_word:
            split = pc.split_pattern(texts, " ")
            firsts, pieces = split.offsets.to_numpy(), split.flatten().dictionary_encode()
            firsts = firsts - firsts[0]
        else:
            firsts, pieces = np.arange(len(texts) + 1), texts.dictionary_encode()
        words, codes = pieces.dictionary.to_pylist(), pieces.indices.to_numpy()
        numbers = self._numbers([" " + x for x in words])[codes] if self.by_word else np.zeros(len(codes), np.int64)
        # A piece that ends in white space is encoded together with the next one.
        open_end = np.fromiter((not x or x[-1].isspace() for x in words), bool, len(words))[codes] & self.by_word
        open_end[firsts[1:] - 1] = False
        starts = np.flatnonzero(np.concatenate([[True], ~open_end[:-1]]))
        stops = np.append(starts[1:], len(codes))
        is_first = np.isin(starts, firsts[:-1])
        special = np.flatnonzero(is_first | (stops - starts > 1))
        joined = [("" if is_first[i] else " ") + " ".join(words[c] for c in codes[starts[i]:stops[i]]) for i in special]
        numbers = numbers[starts]
        numbers[special] = self._numbers(joined)
        ends = np.append(np.flatnonzero(is_first)[1:], len(numbers))
        numbers = np.insert(numbers, ends, 0)
        ends = ends + np.arange(1, len(ends) + 1)

        lengths = np.diff(self.stops)[numbers]
        places = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(places[-1]) + np.repeat(self.stops[numbers] - places[:-1], lengths)]
        return ids, np.diff(places[ends], prepend=0)


def _encoder(tokenizer: str, end_id: int) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    key = hash((tokenizer, end_id))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer, end_id)
    return _encoders[key]


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path or address, and the path there. Local files are memory-mapped."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(use_mmap=True), path) if "://" not in path else fs.FileSystem.from_uri(path)


class _Writer:
    """One file, written batch by batch under a name of its own and then put in place whole."""

    def __init__(self, path: str, length: int, id_type: pa.DataType, kind: np.dtype):
        self.system, self.path = file_system(path)
        self.length, self.size = length, max(1, BATCH_TOKENS // length) * length
        self.about = pa.struct([("id", id_type), ("start", pa.int64()), ("n_tokens", pa.int64())])
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("documents", pa.list_(self.about))])
        self.system.create_dir(os.path.dirname(self.path), recursive=True)
        self.aside = f"{self.path}.{uuid.uuid4().hex}"
        self.stream = self.system.open_output_stream(self.aside)
        self.file = pa.ipc.new_file(self.stream, self.schema)
        self.waiting, self.names = np.zeros(0, kind), pa.array([], id_type)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.written = self.n_documents = self.n_tokens = 0

    def add(self, names: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self.names = pa.concat_arrays([self.names, names])
        self.starts = np.concatenate([self.starts, self.n_tokens + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.n_documents, self.n_tokens = self.n_documents + len(counts), self.n_tokens + len(ids)
        self.waiting = np.concatenate([self.waiting, ids])
        whole = len(self.waiting) // self.size * self.size
        for at in range(0, whole, self.size):
            self._write(self.waiting[at:at + self.size])
        self.waiting = self.waiting[whole:]

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.length)
        values, mask = np.zeros(rows * self.length, ids.dtype), np.zeros(rows * self.length, bool)
        values[:len(ids)], mask[:len(ids)] = ids, True
        cuts = np.searchsorted(self.starts, self.written + np.arange(rows + 1) * self.length)
        begun = cuts[-1]
        about = pa.StructArray.from_arrays([self.names[:begun], pa.array(self.starts[:begun]), pa.array(self.counts[:begun])],
                                           fields=list(self.about))
        self.file.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(values), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), about)], schema=self.schema))
        self.names, self.starts, self.counts = self.names[begun:], self.starts[begun:], self.counts[begun:]
        self.written += len(ids)

    def close(self) -> None:
        if len(self.waiting):
            self._write(self.waiting)
        self.file.close()
        self.stream.close()
        self.system.move(self.aside, self.path)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, identity: str = "doc_id", text: str = "text",
                      length: int = 2048, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents, in ascending order of ``identity``, to new files under ``folder``.

    ``tokenizer`` is the path of a tokenizer file, read here and sent to the tasks; ``folder`` must be shared by
    all of them. Every document is followed by ``end_id``. Strings of special tokens are ordinary text.

    Returns one row per file, in the order of the documents: part, path, n_documents, n_tokens. It is read from
    ``<folder>/index``, which is complete only if all files are. A task that runs again writes the same file again.

    A null text counts as empty and yields the end id alone. Null ids come first. Rows with the same id are sorted
    by a hash of the text and all stay. An empty table gives no files. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = file.read()
    rows = docs.select(F.col(f"`{identity}`").alias("id"), F.col(f"`{text}`").alias("text"))
    order = ["id", F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = _encoder(model, end_id), None
        part = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/part-{part:06d}.arrow"
        for batch in batches:
            for piece in text_slices(batch, 1, SLICE_BYTES):
                writer = writer or _Writer(path, length, piece.column(0).type, encoder.kind)
                writer.add(piece.column(0), *encoder.encode(piece.column(1)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([path]), pa.array([writer.n_documents]), pa.array([writer.n_tokens])],
                names=["part", "path", "n_documents", "n_tokens"])

    index = f"{folder.rstrip('/')}/index"
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, FILES).write.parquet(index)
    return token_files(docs.sparkSession, folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files that ``write_token_files`` wrote under ``folder``."""
    return spark.read.schema(FILES).parquet(f"{folder.rstrip('/')}/index")


class TokenFile:
    """Random access to the sequences of one file."""

    def __init__(self, path: str):
        system, path = file_system(path)
        self.file = pa.ipc.open_file(system.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size
        self.rows = max(1, BATCH_TOKENS // self.length)  # in every batch but the last
        self._last = (-1, None)

    def batch(self, number: int) -> pa.RecordBatch:
        if self._last[0] != number:
            self._last = (number, self.file.get_batch(number))
        return self._last[1]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence; the ids are a view into the file where it is memory-mapped."""
        batch, row = self.batch(number // self.rows), number % self.rows
        ids, mask = (batch.column(name).values.slice(row * self.length, self.length) for name in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> bytes:
        """``count`` ids from place ``start`` of the file on, as little-endian unsigned 32-bit numbers."""
        size, parts = self.rows * self.length, []
        for number in range(start // size, (start + count - 1) // size + 1):
            values = self.batch(number).column("ids").values.to_numpy()
            parts.append(values[max(0, start - number * size):start + count - number * size].astype("<u4").tobytes())
        return b"".join(parts)

    def documents(self) -> Iterator[pa.StructArray]:
        """Id, start and n_tokens of the file's documents, batch by batch."""
        for number in range(self.file.num_record_batches):
            yield self.batch(number).column("documents").flatten()


def read_documents(files: DataFrame, id_type: T.DataType = T.LongType()) -> DataFrame:
    """(id, start, n_tokens, ids) of each document, read from its file.

    ``files`` are rows of ``write_token_files``. start is the number of ids of all documents before it, padding left
    out; ids are little-endian unsigned 32-bit numbers, the end id included.
    """
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", before.alias("before"))  # one row per file
    schema = T.StructType([T.StructField("id", id_type), T.StructField("start", T.LongType()),
                           T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, before in chain.from_iterable(zip(*map(pa.Array.to_pylist, batch.columns)) for batch in batches):
            file = TokenFile(path)
            for about in file.documents():
                starts, counts = (about.field(i).to_numpy() for i in (1, 2))
                cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(counts) // BATCH_TOKENS)) + 1).tolist(), len(counts)]
                for a, b in pairwise(cuts):
                    ids = [file.tokens(*x) for x in zip(starts[a:b].tolist(), counts[a:b].tolist())]
                    yield pa.RecordBatch.from_arrays([about.field(0)[a:b], pa.array(starts[a:b] + before), pa.array(counts[a:b]),
                                                      pa.array(ids, pa.binary())], names=schema.names)

    return placed.repartition(max(1, files.count())).mapInArrow(read, schema)
