"""Nearest neighbours by inner product, found by counting collisions on random projections."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 160
COLLISIONS = 0.6     # share of the projections on which a vector must fall into the query's window
FIRST_WIDTH = 0.25   # half the first window, in units of the query's length
GROWTH = 1.3         # of the window from one round to the next
VERIFIED = 0.15      # share of a block's vectors, beside the wanted ones, that end the search when verified
BLOCK = 16_384       # vectors, and queries, that meet in one task


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


class ProjectionIndex:
    """Sorted arrays of the vectors' values on random directions.

    Vectors get one more component that gives all of them the same length, so that the largest inner product
    is the smallest distance.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        self.length = float(np.sqrt(lengths.max()))
        rng = np.random.default_rng(vectors.shape[1])
        self.directions = rng.normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(0, self.length ** 2 - lengths))]) / self.length
        values = (lifted @ self.directions).T
        order = np.argsort(values, axis=1)
        self.values = np.take_along_axis(values, order, axis=1)
        self.places = np.empty(order.shape, np.min_scalar_type(len(vectors)))  # of each vector in the sorted arrays
        np.put_along_axis(self.places, order, np.arange(len(vectors), dtype=self.places.dtype)[None], axis=1)
        self.round = 0

    def windows(self, queries: np.ndarray) -> np.ndarray:
        """Where each query's windows begin and end in the sorted arrays: (round, query, side, projection)."""
        at = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.directions[:-1]
        reach = max(np.abs(self.values[:, [0, -1]]).max(), np.abs(at).max()) * 2
        rounds = 2 + int(np.log(max(reach / FIRST_WIDTH, 1)) / np.log(GROWTH))
        half = FIRST_WIDTH * GROWTH ** np.arange(rounds)[:, None]
        out = np.empty((rounds, len(queries), 2, PROJECTIONS), np.int32)
        for i, values in enumerate(self.values):
            out[:, :, 0, i] = np.searchsorted(values, at[:, i] - half)
            out[:, :, 1, i] = np.searchsorted(values, at[:, i] + half, side="right")
        return out

    def collisions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """On how many projections each vector's place lies in the window from ``low`` to ``high``."""
        kind = self.places.dtype
        low, width = low.astype(kind)[:, None], (high - low).astype(kind)[:, None]
        count = np.zeros(self.places.shape[1], np.uint8)
        for i in range(0, PROJECTIONS, 16):
            # Places before the window wrap round to large numbers.
            inside = self.places[i:i + 16] - low[i:i + 16] < width[i:i + 16]
            count += np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8)
        return count

    def candidates(self, windows: np.ndarray, wanted: int) -> np.ndarray:
        """Vectors that collide with a query often enough, in the narrowest windows that yield plenty of them.

        Wider windows hold all that narrower ones do, so the search may start from the width that the last
        query needed.
        """
        enough = min(len(self.vectors), wanted + VERIFIED * len(self.vectors))

        def found(width: int) -> np.ndarray:
            return np.flatnonzero(self.collisions(*windows[width]) >= COLLISIONS * PROJECTIONS)

        self.round = min(self.round, len(windows) - 1)
        near = found(self.round)
        while len(near) < enough and self.round + 1 < len(windows):
            self.round += 1
            near = found(self.round)
            if len(near) >= enough:
                return near
        while self.round and len(fewer := found(self.round - 1)) >= enough:
            self.round -= 1
            near = fewer
        return near


def _best(ids: np.ndarray, vectors: np.ndarray, near: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of ``near``, the best first, ties by id.

    A matrix product can give equal vectors scores that differ in the last digits. It only chooses the finalists,
    with room for such differences; their products are then added up row by row, in the same order for each.
    """
    if len(near) > k:
        rough = vectors[near] @ query
        near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max()]
    scores = (vectors[near] * query).sum(axis=1)
    best = np.lexsort((ids[near], -scores))[:k]
    return ids[near][best], scores[best]


def _search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    if vectors.num_rows and queries.num_rows:
        ids, index = vectors["id"].to_numpy(), ProjectionIndex(_matrix(vectors["vector"]))
        found = []
        query_ids, queries = queries["id"].to_numpy(), _matrix(queries["vector"])
        for start in range(0, len(queries), 256):
            part = queries[start:start + 256]
            for query_id, query, windows in zip(query_ids[start:], part, index.windows(part).swapaxes(0, 1)):
                near = index.candidates(windows, k + 1)
                best, scores = _best(ids, index.vectors, near[ids[near] != query_id], query, k)
                found.append((np.full(len(best), query_id), best, scores))
        out = [np.concatenate(x) for x in zip(*found)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), out)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, identity: str = "vec_id", vector: str = "embedding",
                       k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors found with the largest inner products.

    All queries meet all vectors, a block of either at a time. In a block the vectors lie in one sorted array
    for each random projection. A window around the query's value widens on all of them until enough vectors
    have fallen into most of the windows; those are compared exactly, in double precision.

    Vectors that are null, zero or hold null or non-finite components take no part, nor does a row with a null
    id. A query isn't its own neighbour; ties go to the smaller id. Vectors only meet those of their length.
    Of query rows that share an id, the one with the smallest vector counts. Repeated rows of ``vectors`` are all listed.
    """
    def valid(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(f"`{identity}`").cast("long").alias("id"),
                         F.col(f"`{vector}`").cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))

    vectors, queries = valid(vectors), valid(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    sizes = [1 + df.count() // BLOCK for df in (vectors, queries)]

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select("id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other))

    block = ["length", "vectors", "queries"]
    found = (dealt(vectors, "vectors", sizes[0], "queries", sizes[1]).groupBy(block)
             .cogroup(dealt(queries, "queries", sizes[1], "vectors", sizes[0]).groupBy(block))
             .applyInArrow(lambda a, b: _search(a, b, k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
