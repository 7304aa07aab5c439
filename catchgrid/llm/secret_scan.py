"""Secrets in texts: known forms by pattern, other random strings by character statistics."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchgrid.llm.batches import stored

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
ORDINARY = "[A-Za-z0-9+/_=-]{8,}"
LEAST_VALUE = 8      # characters of an assigned value
LEAST_RATIO = 12.0   # log-likelihood ratio from which a string counts as random


def running(values: Column, combine: Callable[[Column, Column], Column], neutral: int = 0) -> Column:
    """Each value of an array combined with all before it: a running sum, maximum or minimum.

    Every step combines values twice as far apart as the last one, so that long arrays take few passes.
    """
    count = F.greatest(F.size(values), F.lit(1))

    def step(so_far: Column, power: Column) -> Column:
        reach = F.least(F.pow(F.lit(2), power).cast("int"), F.size(so_far))
        earlier = F.slice(F.concat(F.array_repeat(F.lit(neutral), reach), so_far), F.lit(1), F.size(so_far))
        return F.zip_with(so_far, earlier, combine)

    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(count)).cast("int")), values, step)


def bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often the function uses it."""
    return F.element_at(F.transform(F.array(value), function), 1)


def match_spans(text: Column, pattern: str, rank: int, kind: str, group: int = 0, least: int = 0) -> Column:
    """(start, rank, kind, stop, value) for each leftmost non-overlapping match, in characters.

    The texts between the matches give their places. ``value`` is a group of the match; matches with a
    shorter one than ``least`` are left out, but still end where they end.
    """
    parts = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def placed(parts: Column) -> Column:
        stops = running(F.transform(parts, lambda x: x["gap"] + F.coalesce(x["all"], F.lit(0))), lambda a, b: a + b)
        spans = F.zip_with(parts, stops, lambda x, stop: F.struct(
            (stop - x["all"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop"),
            x["value"].alias("value")))
        return F.filter(spans, lambda x: F.length(x["value"]) >= least)

    nothing = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,stop:int,value:string>>)")
    return F.when(text.rlike(pattern), bound(parts, placed)).otherwise(nothing)


def apart(others: Column, known: Column, rank: int) -> Column:
    """The spans of ``others``, all of one ``rank``, that overlap none of ``known``, whose ranks are lower.

    In the order of all spans, a span is free if all known ones before it have ended and the next one after it
    starts no earlier than it ends.
    """
    far = 2 ** 31 - 1

    def free(spans: Column) -> Column:
        def is_known(x: Column) -> Column:
            return x["rank"] < rank

        ended = running(F.transform(spans, lambda x: F.when(is_known(x), x["stop"]).otherwise(0)),
                        lambda a, b: F.greatest(a, b))
        begun = F.reverse(running(F.transform(F.reverse(spans), lambda x: F.when(is_known(x), x["start"]).otherwise(far)),
                                  lambda a, b: F.least(a, b), far))
        around = F.arrays_zip(spans.alias("span"), ended.alias("ended"), begun.alias("begun"))
        return F.transform(F.filter(around, lambda x: ~is_known(x["span"]) & (x["ended"] <= x["span"]["start"])
                                    & (x["begun"] >= x["span"]["stop"])), lambda x: x["span"])

    return F.when((F.size(others) > 0) & (F.size(known) > 0), bound(F.sort_array(F.concat(known, others)), free)).otherwise(others)


def character_pairs(value: Column) -> Column:
    """A code for each two neighbouring characters: 128 times the first one's code plus the second one's."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    following = F.greatest(F.size(codes) - 1, F.lit(0))
    return F.zip_with(F.slice(codes, 1, following), F.slice(codes, 2, following), lambda a, b: a * 128 + b)


def pair_counts(strings: DataFrame) -> DataFrame:
    """How often each character follows each other one in the column value; codes from 0 to 127."""
    pairs = strings.select(F.explode(character_pairs(F.col("value"))).alias("pair"))
    return pairs.where("pair between 0 and 16383").groupBy("pair").count()


def character_model(strings: DataFrame, less: int = 0) -> list[float]:
    """Log-probabilities of the next character after each one: a first-order Markov chain.

    Rare pairs lean on how common the second character is at all. Each pair counts ``less`` times less than it
    occurs: with 1, a string that the model has learnt from does not vouch for itself.
    """
    counts = {r.pair: r["count"] - less for r in pair_counts(strings).collect()}
    after = [sum(counts.get(a * 128 + b, 0) for b in range(128)) for a in range(128)]
    single = [sum(counts.get(a * 128 + b, 0) for a in range(128)) + 0.5 for b in range(128)]
    total = sum(single)
    return [math.log((counts.get(p, 0) + 4 * single[p % 128] / total) / (after[p // 128] + 4)) for p in range(128 * 128)]


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """How much likelier a string is as a random one than as an ordinary one, as a logarithm."""
    table = F.from_json(F.lit(json.dumps([round(x, 4) for x in ratios])), F.lit("array<double>"))
    return F.aggregate(character_pairs(value), F.lit(0.0), lambda total, pair: total + F.element_at(table, pair + 1))


def ordinary_strings(docs: DataFrame, text: str) -> DataFrame:
    """Different strings of a candidate's characters, eight or more, of all documents, without known secrets."""
    rest = F.col(f"`{text}`")
    for known in (ASSIGN, ACCESS, HEX):
        rest = F.regexp_replace(rest, known, " ")
    return docs.select(F.explode(F.regexp_extract_all(rest, F.lit(ORDINARY), F.lit(0))).alias("value")).distinct()


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``docs`` without the text, and secrets: (start, rank, kind, stop, value) in order.

    The kinds assign (a named secret with a value of eight characters or more), access (access keys) and hex
    (32 or more hexadecimal digits) follow from their patterns. They are also the labelled samples of random
    strings: against the other strings of the same documents, they train two character Markov models. Other
    strings of 20 or more characters are of the kind random if the first model makes them far
    likelier than the second, unless they overlap a secret of a known form.

    Places count characters from 0, the end excluded. Null and empty texts have no secrets. The models learn
    from all known secrets and from the other strings of all texts.
    """
    others = [c for c in docs.columns if c != text and c.lower() != "secrets"]
    content = F.col("text")
    rows = docs.select(F.struct(F.lit(True), *(F.col(f"`{c}`") for c in others)).alias("row"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    found = stored(rows.select(
        "row", F.concat(match_spans(content, ASSIGN, 0, "assign", 2, LEAST_VALUE), match_spans(content, ACCESS, 1, "access"),
                        match_spans(content, HEX, 2, "hex")).alias("known"),
        match_spans(content, CANDIDATE, 3, "random").alias("other")), "secret-candidates")
    known = found.select(F.explode("known.value").alias("value")).distinct()
    random, ordinary = character_model(known), character_model(ordinary_strings(docs, text), less=1)
    ratios = [a - b for a, b in zip(random, ordinary)]
    added = F.filter(apart(F.col("other"), F.col("known"), 3), lambda x: likelihood_ratio(x["value"], ratios) >= LEAST_RATIO)
    fields = found.schema["row"].dataType.names[1:]
    return found.select(*(F.col("row").getField(f).alias(c) for f, c in zip(fields, others)),
                        F.sort_array(F.concat("known", added)).alias("secrets"))
