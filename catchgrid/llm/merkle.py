"""A Merkle manifest of a dataset: a digest of every row, of every group and of the whole, with proofs.

Rows are hashed to leaves. In each group, ``fanout`` consecutive nodes share a parent until one node is left; the
groups' top nodes are joined to a root in the same way. One aggregation per level spreads each parent's children into
columns, one for each slot: all of them together hash to the parent, and those beside a node's own are its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchgrid.functions.ids import sequential_ids
from catchgrid.llm.batches import stored

NODE = ("tree", "place")
PATH = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the values: each as its length in bytes, a colon and its text, or - if null."""
    def part(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def path_digest(path: str | Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""), 256)


def folded(leaf: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The level above: a column for each slot's digest, and the digest of all."""
    slot = F.col("place") % fanout
    slots = [F.max(F.when(slot == i, F.col("digest"))).alias(f"slot{i}") for i in range(fanout)]
    level = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / fanout).alias("place")).agg(
        F.ceil(F.first("size") / fanout).alias("size"), *slots)
    return level.withColumn("digest", F.sha2(F.concat_ws("", *(f"slot{i}" for i in range(fanout))), 256))


def _with_path(nodes: DataFrame, parents: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with their siblings from their own level up; a top node has none."""
    above = parents.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("path").alias("_path"),
                           *(f"slot{i}" for i in range(fanout)))
    nodes = nodes.withColumnsRenamed({f"slot{i}": f"own{i}" for i in range(fanout)})
    joined = nodes.join(above, (nodes["tree"] == above["_tree"])
                        & (F.floor(nodes["place"] / fanout) == above["_place"]), "left")
    slot = F.col("place") % fanout
    siblings = F.struct(F.concat_ws("", *(F.when(slot > i, F.col(f"slot{i}")) for i in range(fanout))).alias("before"),
                        F.concat_ws("", *(F.when(slot < i, F.col(f"slot{i}")) for i in range(fanout))).alias("after"))
    path = F.when(F.col("_path").isNotNull(), F.concat(F.array(siblings), "_path")).otherwise(F.array().cast(PATH))
    found = joined.withColumn("path", path).drop("_tree", "_place", "_path", *(f"slot{i}" for i in range(fanout)))
    return found.withColumnsRenamed({f"own{i}": f"slot{i}" for i in range(fanout)})


@dataclass
class Trees:
    """Trees over numbered leaves: the level above the leaves with its paths, and each tree's top."""

    parents: DataFrame
    tops: DataFrame
    fanout: int

    @classmethod
    def grow(cls, leaves: DataFrame, fanout: int) -> Trees:
        """``leaves`` have tree, place (from 0), size (leaves of the tree) and digest."""
        most = leaves.agg(F.max("size")).first()[0] or 0
        levels, tops = [], leaves.where("size = 1").select("tree", "digest")
        while most > 1 or not levels:
            levels.append(stored(_parents(levels[-1] if levels else leaves, fanout), "manifest-level"))
            tops = tops.unionByName(levels[-1].where("size = 1").select("tree", "digest"))
            most = -(-most // fanout)
        above = levels.pop().withColumn("path", F.array().cast(PATH))
        while levels:
            above = _with_path(levels.pop(), above, fanout)
        return cls(stored(above, "manifest-paths"), tops, fanout)

    def paths(self, leaves: DataFrame) -> DataFrame:
        return _with_path(leaves, self.parents, self.fanout)


@dataclass
class Manifest:
    """The digests of a dataset. ``leaves`` has id, tree, place and digest; ``groups`` has a row per group."""

    leaves: DataFrame
    groups: DataFrame
    trees: Trees
    identity: str
    columns: tuple[str, ...]

    def proofs(self, leaves: DataFrame | None = None) -> DataFrame:
        """(id, leaf, subroot, root, path) of every row.

        path lists, from the leaf's level up to the root, the siblings before and after the node on the way.
        """
        leaves = self.leaves if leaves is None else leaves
        tops = self.groups.select("tree", "subroot", "root", F.col("path").alias("upper"))
        return self.trees.paths(leaves).join(tops, "tree").withColumn("path", F.concat("path", "upper")).drop(
            "tree", "place", "size", "upper").withColumnRenamed("digest", "leaf")

    def check(self, docs: DataFrame) -> DataFrame:
        """``proofs`` with folded_root, the root that the row of the same id in ``docs`` leads to, and verified.

        A row that is gone has a null folded_root and isn't verified; rows that are new have no result. Where several
        rows of ``docs`` share an id, the one that equals the original counts, if there is one.
        """
        given = docs.select(F.col(f"`{self.identity}`").alias("_id"), row_digest(self.columns).alias("_leaf"))
        given = stored(given, "manifest-check")
        same = given.distinct().withColumn("_same", F.lit(True))
        other = given.groupBy("_id").agg(F.min("_leaf").alias("_other"))
        found = self.leaves.join(same, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_leaf")), "left").drop(
            "_id", "_leaf")
        found = found.join(other, F.col("id").eqNullSafe(F.col("_id")), "left").drop("_id").withColumn(
            "_given", F.when(F.col("_same"), F.col("digest")).otherwise(F.col("_other"))).drop("_same", "_other")
        checked = self.proofs(found).withColumn("folded_root", folded("_given", "path")).drop("_given")
        return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def merkle_manifest(docs: DataFrame, columns: Sequence[str], identity: str = "doc_id", group: str = "lang",
                    fanout: int = 8) -> Manifest:
    """The manifest of ``docs`` over ``columns``, with a subtree for each value of ``group``.

    Leaves stand in ascending order of ``identity``, nulls last; groups in ascending order, the null group first.
    Rows with the same id are sorted by digest and all stay. A group of one row has its leaf as its top, and the only
    group's top is the root. An empty table has no leaves and no root. Other columns are ignored.
    """
    if fanout < 2:
        raise ValueError("a parent needs two slots or more")
    rows = stored(docs.select(F.col(f"`{identity}`").alias("id"), F.col(f"`{group}`").alias("group"),
                              row_digest(columns).alias("digest")), "manifest-leaves")
    numbered = sequential_ids(rows, ["group", "id", "digest"], "number", start=0)
    groups = stored(numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size")), "manifest-groups")
    sizes = groups.withColumnRenamed("group", "_group")
    leaves = stored(numbered.join(sizes, numbered["group"].eqNullSafe(sizes["_group"])).select(
        "id", "tree", (F.col("number") - F.col("tree")).alias("place"), "size", "digest"), "manifest-leaves")
    trees = Trees.grow(leaves, fanout)

    tops = sequential_ids(groups.select("group", "tree").join(trees.tops, "tree").withColumnRenamed("tree", "subtree"),
                          [F.col("group").asc_nulls_first()], "number", start=0)
    tops = tops.select(F.lit(0).cast("long").alias("tree"), F.col("number").alias("place"), F.lit(groups.count()).alias("size"),
                       "digest", "group", "subtree")
    upper = Trees.grow(tops, fanout)
    named = upper.paths(tops).join(upper.tops.select("tree", F.col("digest").alias("root")), "tree").select(
        "group", F.col("subtree").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return Manifest(leaves, stored(named, "manifest-groups"), trees, identity, tuple(columns))
