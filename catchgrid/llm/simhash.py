"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchgrid.llm.batches import attach, raw_texts, row_key, stored
from catchgrid.llm.components import connected_components

HASH_SEED = 42
MOST_BITS = 3        # the anchors below are built for links of up to three differing bits
LARGE_GROUP = 64     # fingerprints at one anchor from which links are found by spreading out


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of a text: a bit is set if over half of its shingles' XXH64 hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the column fingerprint, 64 bits as a long; texts without words have 0."""
    return attach(docs, [F.col(f"`{text}`")], T.StructType([T.StructField("fingerprint", T.LongType())]),
                  lambda texts: [pa.array(np.array([fingerprint(t, shingle) for t in raw_texts(texts)],
                                                   np.uint64).view(np.int64))])


# The Hamming code of 31 bits: position i (1 to 31) has the syndrome i; every word is a codeword or one
# bit away from exactly one.
_SYNDROME = np.array([sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1) for k in range(5)], np.uint32)
# For each syndrome, what to flip to reach every codeword within two bits; 0 repeats the nearest one.
_FLIPS = np.array([[(1 << s >> 1)] + ([1 << i >> 1 | 1 << (i ^ s) >> 1 for i in range(1, 32) if i < i ^ s and i ^ s]
                                      if s else [0] * 15) for s in range(32)], np.uint64)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (anchor, index of a fingerprint) for every anchor in reach.

    Two fingerprints that differ in up to three bits differ in at most one bit of their upper or of their
    lower half. The anchors of a half are the codewords of the Hamming code over 31 bits, with either
    value of the last bit. Each half lies within the covering radius of one bit of an anchor, so a half
    that differs in one bit lies within two bits of the same anchor: there the two meet.
    """
    found, index = [], []
    for side, half in enumerate((prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32))):
        word, last = half >> np.uint64(1), half & np.uint64(1)
        syndrome = np.zeros(len(half), np.int64)
        for k, mask in enumerate(_SYNDROME):
            syndrome |= (np.bitwise_count(word.astype(np.uint32) & mask).astype(np.int64) & 1) << k
        near = word[:, None] ^ _FLIPS[syndrome]
        other = near[:, :1] << np.uint64(1) | (last ^ np.uint64(1))[:, None]
        at = np.concatenate([near << np.uint64(1) | last[:, None], other], axis=1) | np.uint64(side << 32)
        once = np.ones(at.shape, bool)
        once[syndrome == 0, 1:16] = False
        found.append(at[once])
        index.append(np.broadcast_to(np.arange(len(half))[:, None], at.shape)[once])
    return np.concatenate(found).view(np.int64), np.concatenate(index)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        at, index = anchors(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(prints[index])], names=["anchor", "fingerprint"])


def _spread(prints: np.ndarray, most: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join what is connected among many fingerprints, one at most for each of them."""
    left, sources, targets = prints, [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            x = queue.pop()
            near = np.bitwise_count(left ^ x) <= most
            if near.any():
                found, left = left[near], left[~near]
                sources.append(np.full(len(found), x))
                targets.append(found)
                queue.extend(found)
    return sources, targets


def _links_at(anchor: np.ndarray, prints: np.ndarray, most: int) -> pa.RecordBatch:
    """Links among fingerprints that share an anchor; the rows of an anchor stand together."""
    edge = np.flatnonzero(np.concatenate([[True], np.diff(anchor) != 0, [True]]))
    size = np.diff(edge)
    sources, targets = [prints[:0]], [prints[:0]]
    for start, stop in zip(edge[:-1][size > LARGE_GROUP], edge[1:][size > LARGE_GROUP]):
        a, b = _spread(prints[start:stop], most)
        sources += a
        targets += b
    few = np.flatnonzero(np.repeat((size > 1) & (size <= LARGE_GROUP), size))
    for step in range(1, LARGE_GROUP):
        few = few[few + step < len(anchor)]
        few = few[anchor[few] == anchor[few + step]]
        if not len(few):
            break
        near = few[np.bitwise_count(prints[few] ^ prints[few + step]) <= most]
        sources.append(prints[near])
        targets.append(prints[near + step])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (sources, targets)],
                                      names=["a", "b"])


def _find_links(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    held = [np.zeros(0, np.int64), np.zeros(0, np.uint64)]
    for batch in batches:
        if batch.num_rows:
            new = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)]
            held = [np.concatenate(x) for x in zip(held, new)]
            cut = np.searchsorted(held[0], held[0][-1])
            if cut:
                yield _links_at(held[0][:cut], held[1][:cut], most)
            held = [x[cut:] for x in held]
    if len(held[0]):
        yield _links_at(*held, most)


def near_duplicate_groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(fingerprint, group): fingerprints that links of up to ``most_bits`` differing bits connect.

    ``prints`` has the column fingerprint; copies count once, so a text with many copies costs no more
    than one. The group is the smallest fingerprint in it, as a signed number.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")
    nodes = prints.select("fingerprint").distinct()
    met = nodes.mapInArrow(_anchor_rows, "anchor long, fingerprint long")
    links = met.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _find_links(batches, most_bits), "a long, b long")
    groups = connected_components(links.distinct())
    return (nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("group")))


def near_duplicates(docs: DataFrame, identity: str = "doc_id", text: str = "text", shingle: int = 3,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """(id, key, fingerprint, component_id, keeper) for each document.

    Words are parted by ASCII white space, A-Z lower-cased; a fingerprint takes all shingles of
    ``shingle`` words, repeats included. component_id is the smallest id among the documents that links
    connect; keeper is the key (``batches.row_key``) of the one document to keep of them, that with the largest id.

    Texts that are null, empty or blank have the fingerprint 0 and are linked like any other. Null ids
    are passed over when the smallest id is chosen; if a component has no other, its component_id is null.
    """
    rows = docs.select(F.col(f"`{identity}`").alias("id"), row_key(identity, text).alias("key"),
                       F.col(f"`{text}`").alias("text"))
    prints = stored(with_fingerprints(rows, "text", shingle).select("id", "key", "fingerprint"), "fingerprints")
    least = prints.groupBy("fingerprint").agg(
        F.min("id").alias("least"), F.max(F.struct("id", "key")).alias("last"))
    groups = stored(near_duplicate_groups(prints, most_bits).join(least, "fingerprint"), "near-duplicate-groups")
    chosen = groups.groupBy("group").agg(F.min("least").alias("component_id"), F.max("last").alias("last"))
    labels = groups.select("fingerprint", "group").join(chosen, "group").select(
        "fingerprint", "component_id", F.col("last.key").alias("keeper"))
    return prints.join(labels, "fingerprint").select("id", "key", "fingerprint", "component_id", "keeper")


def drop_near_duplicates(docs: DataFrame, identity: str = "doc_id", text: str = "text", shingle: int = 3,
                         most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the longest; of equally long ones that with the largest id.

    ``drop_shared_lines`` leaves a shared line in one document alone. Among near-duplicates that document is longer
    than those that lost the line or never had it, so the line stays here too. Of rows with the same id and text, one
    stays. A null id ranks below every other id.
    """
    key = "near-duplicate key"
    keyed = docs.withColumn(key, row_key(identity, text))
    sizes = keyed.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).alias("size")).distinct()
    groups = near_duplicates(docs, identity, text, shingle, most_bits).select("id", "key", F.col("keeper").alias("group"))
    keepers = groups.join(sizes, "key").groupBy("group").agg(F.max(F.struct("size", "id", "key")).alias("best")).select(
        F.col("best.key").alias(key))
    return keyed.join(keepers, key, "left_semi").dropDuplicates([key]).drop(key)
