"""Runs of periodic words in texts, such as a phrase repeated over and over.

A run with smallest period p holds a Lyndon word of length p, its root. Suffixes are grouped as in the first phase
of Baier's suffix sorter; the length of a suffix's last group context is that of the longest Lyndon word starting
there. Under the order of words and its reverse these include a root of every run. Each is then extended to both
sides as far as the period holds, by comparing blocks whose lengths are powers of two.

Python works through those stretches of a text alone whose words could belong to a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchgrid.llm.batches import attach

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = T.StructType([
    T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
    T.StructField("n_removed", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([T.StructField(f.name, T.LongType()) for f in _RUN]))),
])


def lyndon_lengths(values: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place of ``values``.

    Groups are taken from the highest down. Every member is done then, and the nearest place before it that is not
    done takes its context over. Places that take over more members rise above the rest of their own group.
    """
    n = len(values)
    order = np.argsort(values, kind="stable")
    cuts = np.flatnonzero(np.diff(values[order])) + 1
    members = [x.tolist() for x in np.split(order, cuts)]
    context = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    above[-1] = -1
    group = np.zeros(n, np.int64)
    group[order[cuts]] = 1
    group[order] = np.cumsum(group[order])
    group = group.tolist()
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    found = [0] * n

    top = len(members) - 1
    while top >= 0:
        size, taken = context[top], []
        last, count = -1, 0
        for i in members[top]:
            if group[i] != top:
                continue
            found[i] = size
            before, behind = left[i], right[i]
            if behind < n:
                left[behind] = before
            if before >= 0:
                right[before] = behind
                if before == last:
                    count += 1
                else:
                    if count:
                        taken.append((group[last], count, last))
                    last, count = before, 1
        if count:
            taken.append((group[last], count, last))
        taken.sort()
        under = key = None
        for old, count, i in taken:
            if key != (old, count):
                if key is None or key[0] != old:
                    under = old
                key, new, over = (old, count), len(members), above[under]
                members.append([])
                context.append(context[old] + count * size)
                below.append(under)
                above.append(over)
                above[under] = new
                if over >= 0:
                    below[over] = new
                under = new
            members[new].append(i)
            group[i] = new
        members[top] = []
        top = below[top]
    return np.array(found, np.int64)


def _block_names(values: np.ndarray, longest: int) -> list[np.ndarray]:
    """Numbers for the blocks of 1, 2, 4, ... values at each place; equal blocks have equal numbers."""
    names = [np.unique(values, return_inverse=True)[1].astype(np.int32)]
    while 1 << len(names) <= longest:
        half, last = 1 << len(names) - 1, names[-1].astype(np.int64)
        pairs = last[:-half] * (last.max() + 1) + last[half:]
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    return names


def _extended(names: list[np.ndarray], start: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches around [start, start + period) in which values ``period`` apart are the same."""
    n, first, last = len(names[0]), start.copy(), start + period
    for level in range(len(names) - 1, -1, -1):
        name, size = names[level], 1 << level
        ahead = np.flatnonzero(last + size <= n)
        last[ahead[name[last[ahead]] == name[last[ahead] - period[ahead]]]] += size
        behind = np.flatnonzero(first >= size)
        first[behind[name[first[behind] - size] == name[first[behind] + period[behind] - size]]] -= size
    return first, last


def find_runs(values: np.ndarray, least_periods: int = 2, least_length: int = 2) -> np.ndarray:
    """Rows of (start, stop, period), one for each run of ``values``, sorted by start and period."""
    if not len(values):
        return np.zeros((0, 3), np.int64)
    starts, periods = np.arange(len(values)), []
    for order in (values, values.max() - values):
        periods.append(lyndon_lengths(order))
    roots = np.unique(np.stack([np.tile(starts, 2), np.concatenate(periods)], 1), axis=0)
    start, stop = roots[:, 0], roots.sum(1)
    padded = np.append(values, -1)  # the places before the first value and after the last one
    near = (padded[stop] == values[start]) | (padded[start - 1] == values[stop - 1])
    roots = roots[near]
    if not len(roots):
        return np.zeros((0, 3), np.int64)
    first, last = _extended(_block_names(values, len(values)), roots[:, 0], roots[:, 1])
    long = last - first >= np.maximum(least_periods * roots[:, 1], least_length)
    return np.unique(np.stack([first, roots[:, 1], last], 1)[long], axis=0)[:, [0, 2, 1]]


def _candidates(words: np.ndarray, text: np.ndarray, least_periods: int, least_length: int) -> np.ndarray:
    """Marks of the words that a run might hold.

    Every three words of a run with k periods occur k - 1 times in their text or more. Triples are told apart by a
    hash; equal hashes of different triples only mark too many words.
    """
    if least_periods < 3 or least_length <= least_periods:
        return np.ones(len(words), bool)
    marks, size = np.zeros(len(words), bool), max(0, len(words) - 2)
    w, base = words.astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
    triples = ((w[:size] * base + w[1:size + 1]) * base + w[2:]) * base + text[:size].astype(np.uint64)
    triples = triples ^ (triples >> np.uint64(29))
    within = np.flatnonzero(text[:size] == text[2:])
    ordered = within[np.argsort(triples[within], kind="stable")]
    edges = np.flatnonzero(np.diff(triples[ordered], prepend=~triples[ordered[:1]]))
    counts = np.diff(edges, append=len(ordered))
    frequent = ordered[np.repeat(counts >= least_periods - 1, counts)]
    for i in range(3):
        marks[frequent + i] = True
    return marks


def runs_of_texts(words: np.ndarray, text: np.ndarray, least_periods: int, least_length: int) -> np.ndarray:
    """Rows of (start, stop, period) among the words of many texts; ``text`` numbers each word's text."""
    at = np.flatnonzero(_candidates(words, text, least_periods, least_length))
    if not len(at):
        return np.zeros((0, 3), np.int64)
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(text[at]) != 0)]))
    sizes = np.diff(edges, append=len(at))
    at, sizes = at[np.repeat(sizes >= least_length, sizes)], sizes[sizes >= least_length]
    ends = np.cumsum(sizes)
    # Stretches are searched together, a value of its own between them.
    values = np.insert(np.unique(words[at], return_inverse=True)[1] + len(ends), ends, np.arange(len(ends)))
    places = np.insert(at, ends, -1)
    runs = find_runs(values, least_periods, least_length)
    return np.stack([places[runs[:, 0]], places[runs[:, 1] - 1] + 1, runs[:, 2]], 1)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, parted by ASCII white space, and the number of words of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, ends = split.flatten(), split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
    real = pc.greater(pc.binary_length(words), 0)
    total = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    return words.filter(real), np.diff(total[ends], prepend=0)


def collapse_runs(docs: DataFrame, text: str = "text", least_periods: int = 4, least_length: int = 6) -> DataFrame:
    """``docs`` with each periodic run of words cut to its first period.

    A run is a stretch of words in which words ``period`` apart are the same, the smallest such period, and which no
    neighbouring word extends. Runs count from ``least_periods`` periods and ``least_length`` words on. A word is
    removed if any run holds it after that run's first period. Words are parted by ASCII white space.

    Replaces ``text`` by the words kept, joined by one space, and adds n_words, n_removed and runs, an array of
    (start, length, period) sorted by start and period. A null or blank text has no words and becomes empty. Every row
    is taken by itself, so repeated rows have equal results; an empty table gives an empty table. Columns of the same
    names are replaced, all others stay.
    """
    if least_periods < 2:
        raise ValueError("a run has two periods or more")

    def collapse(texts: pa.Array) -> list[pa.Array]:
        words, counts = _split(texts)
        number = np.repeat(np.arange(len(counts)), counts)
        first = np.cumsum(counts) - counts
        runs = runs_of_texts(words.dictionary_encode().indices.to_numpy(), number, least_periods, least_length)
        start, stop, period = runs.T
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, start + period, 1)
        np.add.at(cover, stop, -1)
        keep = np.cumsum(cover)[:-1] == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[np.append(first, len(words))]
        lists = pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), words.filter(pa.array(keep)))
        cuts = np.searchsorted(start, np.append(first, len(words)))
        about = pa.StructArray.from_arrays([pa.array(x) for x in (start - first[number[start]], stop - start, period)], fields=list(_RUN))
        return [pc.binary_join(lists, " "), pa.array(counts), pa.array(counts - np.diff(kept)),
                pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), about)]

    return attach(docs, [F.col(f"`{text}`")], RUNS, collapse, drop=(text,)).withColumnRenamed("text", text)
