"""License notices in texts, found by votes of word pairs for the place of a template."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchgrid.llm.batches import attach, raw_texts, row_key, stored
from catchgrid.llm.decontaminate import plain_words
from catchgrid.llm.substring_dedup import rolling_hashes, word_hashes

GRAM = 2          # words hashed together
MOST_DRIFT = 3    # words inserted or left out between diagonals that are merged
LEAST_SHARE = 0.7 # of a notice's word pairs that must be there, and of its words after all changes are taken off

# Names of licenses and their labels; all their words must stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening words of common license notices, found with small changes too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you may not use this file except in compliance with the license": "apache",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution": "cc-by",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}


def gram_hashes(words: list[bytes]) -> np.ndarray:
    """A hash for each two neighbouring words."""
    return rolling_hashes(word_hashes([b" ".join(words)])[0], GRAM).view(np.int64)


def aligned(words: list[bytes], notice: list[bytes], least: float = LEAST_SHARE) -> list[tuple[int, int, float]]:
    """(start, stop, share) of the places where ``notice`` stands in ``words`` with few changes.

    A word that was added, left out or replaced is a change; ``share`` is 1 less the changes per word of the
    notice. Of places that overlap, the one with the fewest changes counts.
    """
    ends, before = [], [(i, 0) for i in range(len(notice) + 1)]  # (changes, start) for each part of the notice
    for at, word in enumerate(words, 1):
        now = [(0, at)]
        for i, expected in enumerate(notice):
            now.append(min((before[i][0] + (word != expected), before[i][1]), (before[i + 1][0] + 1, before[i + 1][1]),
                           (now[i][0] + 1, now[i][1])))
        ends.append((*now[-1], at))
        before = now
    taken, places = bytearray(len(words)), []
    for changes, start, stop in sorted(e for e in ends if 1 - e[0] / len(notice) >= least):
        if start < stop and not any(taken[start:stop]):
            taken[start:stop] = b"\1" * (stop - start)
            places.append((start, stop, 1 - changes / len(notice)))
    return sorted(places)


def license_votes(docs: DataFrame, templates: list[str], identity: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, template, grams, diagonal, places): where each text shares word pairs with a template.

    All pairs of neighbouring words of all texts meet the pairs of the templates in a join. Each match votes
    for a diagonal: the place in the document where the template would begin. ``key`` is ``batches.row_key``,
    template a position in ``templates``, grams its number of pairs and places those found.
    """
    hashes = [gram_hashes(t.encode().split()) for t in templates]
    known = docs.sparkSession.createDataFrame([(int(h), number, place, len(found)) for number, found in enumerate(hashes)
                                               for place, h in enumerate(found)], "gram long, template int, place int, grams int")

    def hashed(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([gram_hashes(plain_words(t)) for t in raw_texts(texts)], pa.list_(pa.int64()))]

    keyed = docs.select(row_key(identity, text).alias("key"), F.col(f"`{text}`").alias("text"))
    grams = attach(keyed, [F.col("text")], T.StructType([T.StructField("grams", T.ArrayType(T.LongType()))]), hashed,
                   drop=("text",)).select("key", F.posexplode("grams").alias("at", "gram"))
    return (grams.join(F.broadcast(known), "gram").groupBy("key", "template", "grams", (F.col("at") - F.col("place")).alias("diagonal"))
            .agg(F.collect_set("place").alias("places")))


def scan_licenses(docs: DataFrame, identity: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``docs`` without the text, with n_words and licenses: (start, stop, label, exact, share) in order.

    A phrase needs all its votes on one diagonal. For a notice, neighbouring diagonals count together, as words
    may have been added or left out. Where enough of its word pairs stand, the words themselves are aligned with
    the notice: it is found if few of them were changed, and start and stop are its true ends.

    Words are stretches of letters, digits and non-ASCII characters, A-Z lower-cased, counted from 0. Null and
    empty texts have no words and no licenses; rows with the same id and text have the same ones.
    """
    templates, labels = [*phrases, *notices], [*phrases.values(), *notices.values()]
    votes = stored(license_votes(docs, templates, identity, text), "license-votes")
    exact, place = F.col("template") < len(phrases), F.struct("template", F.col("diagonal").alias("first"), F.col("diagonal").alias("last"))
    whole = votes.where(exact & (F.size("places") == F.col("grams"))).select("key", place.alias("place"))
    line = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > MOST_DRIFT, F.lit(True))
    found = F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("grams")
    near = (votes.where(~exact).withColumn("run", F.sum(apart.cast("int")).over(line)).groupBy("key", "template", "grams", "run")
            .agg(F.min("diagonal").alias("first"), F.max("diagonal").alias("last"), found.alias("found"))
            .where(F.col("found") >= LEAST_SHARE).select("key", F.struct("template", "first", "last").alias("place")))
    places = whole.union(near).groupBy(F.col("key").alias("license key")).agg(F.sort_array(F.collect_list("place")).alias("license places"))
    kind = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()),
                                     T.StructField("label", T.StringType()), T.StructField("exact", T.BooleanType()),
                                     T.StructField("share", T.DoubleType())]))
    split = [t.encode().split() for t in templates]

    def verified(words: list[bytes], places: list[dict]) -> list[dict]:
        out, parts = [], []
        for number, first, last in (x.values() for x in places):
            size = len(split[number])
            if number < len(phrases):
                out.append((first, first + size, labels[number], True, 1.0))
            elif parts and parts[-1][0] == number and first - size <= parts[-1][2]:
                parts[-1][2] = last + 2 * size
            else:
                parts.append([number, max(0, first - size), last + 2 * size])
        for number, begin, end in parts:
            out += [(begin + start, begin + stop, labels[number], False, share)
                    for start, stop, share in aligned(words[begin:end], split[number])]
        return [dict(zip(("start", "stop", "label", "exact", "share"), x)) for x in sorted(out)]

    def read(texts: pa.Array, places: pa.Array) -> list[pa.Array]:
        counts, licenses = [], []
        for raw, around in zip(raw_texts(texts), places.to_pylist()):
            words = plain_words(raw)
            counts.append(len(words))
            licenses.append(verified(words, around or []))
        return [pa.array(counts, pa.int64()), pa.array(licenses, pa.list_(pa.struct([
            ("start", pa.int32()), ("stop", pa.int32()), ("label", pa.string()), ("exact", pa.bool_()), ("share", pa.float64())])))]

    joined = docs.withColumn("license key", row_key(identity, text)).join(places, "license key", "left")
    return attach(joined, [F.col(f"`{text}`"), F.col("license places")],
                  T.StructType([T.StructField("n_words", T.LongType()), T.StructField("licenses", kind)]), read,
                  drop=(text, "license key", "license places"))
