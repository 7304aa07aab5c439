"""Mixing document sources to target weights by dependent rounding of copy counts."""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchgrid.llm.batches import row_key, stored

GROUP = 64  # documents, or what groups leave over, that are rounded together


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, documents, source_size, target): how much each source gives to the mix.

    Sources in code-point order, null last, take the ``weights`` in turn. ``share`` times the total size is
    dealt out by weight; no source gives more than ``most`` times its size, and what is over goes to the
    others by weight. So each target is the smaller of that limit and one level times the weight.
    """
    if not 0 <= share <= most:
        raise ValueError("share must lie between 0 and most")
    sources = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                        (turn % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * float(most)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    full = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (sources.withColumn("limit", limit)
              .withColumn("left", float(share) * F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("limit").over(full), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", F.col("left") / F.col("open")))
    reached = F.when(F.col("limit") / F.col("weight") >= F.col("level"), F.struct(F.col("limit") / F.col("weight"), "level"))
    level = F.coalesce(F.min(reached).over(everything)["level"], F.lit(float("inf")))
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).select(
        "source", "documents", "source_size", "target")


def _draw(seed: int, *keys: Column) -> Column:
    """A number from 0 to 1 that looks random and depends on the seed and the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def _paired(done: Column, a: Column, b: Column, seed: int) -> Column:
    """Move copies between two documents until one has a whole number; the other goes on."""
    def settle(x: Column) -> Column:
        first = F.when(x.up, a["size"] * (1 - a.chance) <= b["size"] * b.chance).otherwise(
            a["size"] * a.chance <= b["size"] * (1 - b.chance))
        moved = F.when(x.up, x.more).otherwise(-x.less)
        copies = F.when(first == x.up, 1.0).otherwise(0.0)
        chance = F.when(first, b.chance - moved / b["size"]).otherwise(a.chance + moved / a.size)
        return F.struct(
            F.concat(done, F.array(F.when(first, a).otherwise(b).withField("chance", copies))).alias("done"),
            F.when(first, b).otherwise(a).withField("chance", F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance))).alias("open"))

    more = F.least(a["size"] * (1 - a.chance), b["size"] * b.chance)
    less = F.least(a["size"] * a.chance, b["size"] * (1 - b.chance))
    up = _draw(seed, a.key, b.key) * (more + less) < less
    return F.transform(F.array(F.struct(more.alias("more"), less.alias("less"), up.alias("up"))), settle)[0]


def copy_counts(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2,
                seed: int = 0) -> DataFrame:
    """How often each document goes into the mix, so that every source meets its target.

    ``sizes`` has the columns id, source and size (a long, not negative). Each document of a source starts
    with the same fractional number of copies. Two documents at a time exchange copies, at random but with
    their total size unchanged, until one has a whole number; what stays open in a group meets what other
    groups left, and so on up a tree. Large documents are settled first, so that a small one is left over.
    So a source misses its target by less than one document, and each document keeps its expected number of
    copies. The draws depend on ids and sizes alone: reruns agree.

    Returns id, source, size, source_size, target, copies and taken (size times copies), a row for each
    input row. Documents of size 0 have no copies. Null ids and repeated rows are documents like others.
    """
    sizes = stored(sizes.select("id", "source", "size"), "document-sizes")
    alike = sizes.groupBy("id", "source", "size").agg(F.count("*").alias("n"))
    targets = source_targets(sizes, weights, share, most)
    rows = (alike.withColumn("number", F.explode(F.sequence(F.lit(1), "n"))).drop("n")
            .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("expected", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
            .withColumn("key", F.xxhash64("id", "source", "size", "number"))
            .withColumn("groups", F.ceil(F.col("documents") / GROUP))
            .withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "key"), "groups")))
    document = F.struct("size", "id", "key", (F.col("expected") - F.floor("expected")).alias("chance"),
                        F.floor("expected").alias("base"), "source_size", "target")
    rows = rows.select("source", "group", document.alias("x"))
    parts, left = [rows.where("x.chance = 0").select("source", "x")], rows.where("x.chance > 0")
    groups = math.ceil((targets.agg(F.max("documents")).first()[0] or 0) / GROUP)
    while True:
        folded = F.aggregate(
            F.expr("slice(xs, 2, size(xs))"), F.struct(F.slice("xs", 1, 0).alias("done"), F.col("xs")[0].alias("open")),
            lambda so_far, x: _paired(so_far["done"], so_far["open"], x, seed))
        level = stored(left.groupBy("source", "group").agg(F.sort_array(F.collect_list("x"), asc=False).alias("xs"))
                       .select("source", "group", folded.alias("folded")), "mixture-level")
        parts.append(level.select("source", F.explode("folded.done").alias("x")))
        left = level.select("source", F.floor(F.col("group") / GROUP).alias("group"), F.col("folded.open").alias("x"))
        if groups <= 1:
            break
        groups = math.ceil(groups / GROUP)
    last = F.when(_draw(seed, F.col("x.key")) < F.col("x.chance"), 1.0).otherwise(0.0)
    parts.append(left.select("source", F.col("x").withField("chance", last).alias("x")))
    copies = (F.col("x.base") + F.col("x.chance")).cast("long")
    return functools.reduce(DataFrame.union, parts).select(
        "x.id", "source", "x.size", "x.source_size", "x.target", copies.alias("copies"),
        (copies * F.col("x.size")).alias("taken"))


def mix_documents(docs: DataFrame, identity: str = "doc_id", text: str = "text", source: str = "source",
                  weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2, seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs`` and copies, how often to take each.

    The size of a document is its number of words. Documents with no copies are left out. Rows with the
    same id and text come out as one row with their copies added up.
    """
    key = row_key(identity, text)
    sizes = docs.select(key.alias("id"), F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size"))
    counts = (copy_counts(sizes, weights, share, most, seed).groupBy(F.col("id").alias("mix key"))
              .agg(F.sum("copies").alias("copies")).where("copies > 0"))
    others = [c for c in docs.columns if c.lower() != "copies"]
    return (docs.select(*(F.col(f"`{c}`") for c in others)).withColumn("mix key", key).join(counts, "mix key")
            .dropDuplicates(["mix key"]).drop("mix key"))
