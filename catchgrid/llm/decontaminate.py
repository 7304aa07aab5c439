"""Passages of benchmark items in documents, found with a suffix automaton of the items."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchgrid.llm.batches import PLAIN_WORDS, attach, raw_texts, stored

BLOCK_BYTES = 1 << 20  # benchmark text in one automaton; a larger benchmark takes several, one after another
_WORD = re.compile(rb"[^ ]+")


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN_WORDS).split()


@dataclass
class ItemAutomaton:
    """A generalised suffix automaton over the words of all items.

    A state stands for passages that end at the same places of the items; ``length`` is that of the
    longest, ``link`` leads to the next shorter ones. ``alert`` is the shortest match that counts in a state.
    """

    window: int
    steps: list[dict] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    alert: list[float] = field(default_factory=list)
    windows: dict[int, set] = field(default_factory=dict)
    whole: dict[int, tuple[int, set]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[list, list[bytes]]], window: int) -> ItemAutomaton:
        """The automaton of (ids, words): a text and the ids of the items that consist of it."""
        made = cls(window)
        for _, words in items:
            last = 0
            for word in words:
                last = made._extend(last, word)
        for ids, words in items:
            made._mark(ids, words)
        order = sorted(range(len(made.link)), key=made.length.__getitem__)
        made.alert = [float("inf")] * len(order)
        for state in order[1:]:
            made.alert[state] = min(made.alert[made.link[state]], made.whole.get(state, (float("inf"),))[0],
                                    window if made.length[state] >= window else float("inf"))
        return made

    def _add(self, length: int, steps: dict, link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, source: int, word: bytes) -> int:
        """The state for the passage that ``word`` makes of the longest one in ``source``."""
        old = self.steps[source][word]
        if self.length[old] == self.length[source] + 1:
            return old
        new = self._add(self.length[source] + 1, dict(self.steps[old]), self.link[old])
        self.link[old] = new
        while source >= 0 and self.steps[source].get(word) == old:
            self.steps[source][word] = new
            source = self.link[source]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _mark(self, ids: list, words: list[bytes]) -> None:
        state = 0
        for n, word in enumerate(words, 1):
            state = self.steps[state][word]
            if n >= self.window:
                self.windows.setdefault(self._window_state(state), set()).update(ids)
        if 0 < len(words) < self.window:
            self.whole.setdefault(state, (len(words), set()))[1].update(ids)

    def matches(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Merged intervals of words inside items' windows, and the items whose windows occur."""
        steps, link, length, alert = self.steps, self.link, self.length, self.alert
        spans, items, state, n = [], set(), 0, 0
        for at, word in enumerate(words):
            to = steps[state].get(word)
            while to is None and state:
                state = link[state]
                n = length[state]
                to = steps[state].get(word)
            if to is None:
                continue
            state, n = to, n + 1
            if n >= alert[state]:
                self._record(state, n, at + 1, spans, items)
        return spans, items

    def _record(self, state: int, n: int, stop: int, spans: list[list[int]], items: set) -> None:
        covered = 0
        if n >= self.window:
            covered = n
            items |= self.windows[self._window_state(state)]
        while state > 0:
            if state in self.whole and self.whole[state][0] <= n:
                covered = max(covered, self.whole[state][0])
                items |= self.whole[state][1]
            state = self.link[state]
        start = stop - covered
        while spans and spans[-1][1] >= start:
            start = min(start, spans.pop()[0])
        spans.append([start, stop])


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())]))


def _search(automaton: Broadcast) -> Callable[..., list[pa.Array]]:
    """A function of texts and what is known of them: number of words, passages and items."""
    def search(texts: pa.Array, passages: pa.Array, items: pa.Array) -> list[pa.Array]:
        counts, all_spans, all_items = [], [], []
        for raw, before, known in zip(raw_texts(texts), passages.to_pylist(), items.to_pylist()):
            found = plain_words(raw)
            spans, named = automaton.value.matches(found)
            merged = []
            for start, stop in sorted([*map(tuple, spans), *((x["start"], x["stop"]) for x in before or ())]):
                if merged and start <= merged[-1]["stop"]:
                    merged[-1]["stop"] = max(stop, merged[-1]["stop"])
                else:
                    merged.append({"start": start, "stop": stop})
            counts.append(len(found))
            all_spans.append(merged)
            all_items.append(sorted({*named, *(known or ())} - {None}))
        return [pa.array(counts, pa.int64()), pa.array(all_spans, passages.type), pa.array(all_items, items.type)]
    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with n_words, passages and items: the words inside benchmark windows and whose they are.

    Words are stretches of letters, digits and non-ASCII characters, A-Z lower-cased. Each ``window``
    consecutive words of an item are a window; a shorter item is one window. ``passages`` holds maximal
    intervals of words; ``items`` the different ids of items with windows in the document.

    Equal item texts are searched for once. A large benchmark is cut into blocks. Each block's automaton is
    built, sent out and given up before the next one; what it finds is stored, which is little beside the texts.

    Null texts have no words and items without words are passed over. Items with a null id mark passages
    but are not listed; items that share an id are listed once.
    """
    kind = T.ArrayType(benchmark.schema[item].dataType)
    result = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("passages", SPANS),
                           T.StructField("items", kind)])
    texts = stored(benchmark.where(F.col(f"`{item_text}`").isNotNull()).groupBy(F.col(f"`{item_text}`").alias("text")).agg(
        F.collect_set(F.col(f"`{item}`")).alias("ids")), "benchmark-texts")
    blocks = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES

    def automaton(block: int) -> Broadcast:
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        return docs.sparkSession.sparkContext.broadcast(
            ItemAutomaton.of([(r.ids, plain_words(r.text.encode())) for r in rows], window))

    nothing = {"passages": F.lit(None).cast(SPANS), "items": F.lit(None).cast(kind)}
    digest, earlier = F.md5(F.col(f"`{text}`")), []
    for block in range(blocks - 1):
        sent = automaton(block)
        found = attach(docs.select(digest.alias("digest"), F.col(f"`{text}`").alias("text")).withColumns(nothing),
                       [F.col("text"), F.col("passages"), F.col("items")], result, _search(sent), drop=("text",))
        earlier.append(stored(found.where(F.size("passages") > 0).select("digest", "passages", "items"), "benchmark-passages"))
        sent.destroy()
    known = docs.withColumns(nothing)
    if earlier:
        found = reduce(DataFrame.union, earlier).groupBy(F.col("digest").alias("text digest")).agg(
            F.array_distinct(F.flatten(F.collect_set("passages"))).alias("found passages"),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias("found items"))
        known = docs.withColumn("text digest", digest).join(found, "text digest", "left").withColumns(
            {"passages": F.col("found passages"), "items": F.col("found items")})
    return attach(known, [F.col(f"`{text}`"), F.col("passages"), F.col("items")], result, _search(automaton(blocks - 1)),
                  drop=("text digest", "found passages", "found items"))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 10,
                              most_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, and without documents that consist largely of them.

    Cuts each passage that ``benchmark_passages`` finds out of the text and leaves the rest as it stands.
    A document with more than ``most_coverage`` of its words in such passages is dropped.
    """
    others = [c for c in docs.columns if c != text]
    row = F.struct(F.lit(True), *(F.col(f"`{c}`") for c in others))
    found = benchmark_passages(docs.select(row.alias("row"), F.col(f"`{text}`").alias("text")), benchmark, window=window)
    covered = F.aggregate("passages", F.lit(0), lambda n, x: n + x["stop"] - x["start"])

    def cut(texts: pa.Array, passages: pa.Array) -> list[pa.Array]:
        out = []
        for given, raw, spans in zip(texts, raw_texts(texts), passages.to_pylist()):
            if not spans:
                out.append(raw if given.is_valid else None)
                continue
            places, kept, at = [m.span() for m in _WORD.finditer(raw.translate(PLAIN_WORDS))], [], 0
            for x in spans:
                kept.append(raw[at:places[x["start"]][0]])
                at = places[x["stop"] - 1][1]
            out.append(b"".join([*kept, raw[at:]]))
        return [pa.array(out, pa.binary()).cast(pa.string())]

    left = attach(found.where(covered <= most_coverage * F.col("n_words")), [F.col("text"), F.col("passages")],
                  T.StructType([T.StructField("text", T.StringType())]), cut)
    fields = dict(zip(others, left.schema["row"].dataType.names[1:]))
    return left.select(*(F.col("text").alias(c) if c == text else F.col("row").getField(fields[c]).alias(c)
                         for c in docs.columns))
