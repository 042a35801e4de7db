"""Periodic runs of words, by an enhanced suffix array.

A run is a stretch of words that repeats itself with a period: the same phrase
over and over.  Suffixes of each text's words are sorted by prefix doubling.
In the longest-common-prefix array every entry parts two neighbouring groups of
suffixes that agree in exactly ``depth`` words.  A square (a phrase twice in a
row) whose repetition then breaks off starts at a suffix of one group while the
suffix ``depth`` words on is in the other; the inverse suffix array tells so at
once.  Only suffixes of the smaller group are asked.  Each run ends in one such
square; rotating the square to the left, word by word in doubling steps, gives
the whole run.  No suffix tree is built.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourtally.llm.wordarrays import SpanHasher, mix, split_words, text_slices

LEAST_WORDS, LEAST_REPEATS = 6, 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _sorted_suffixes(keys: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... items; the last are the inverse suffix array.

    ``end`` is where each suffix ends.  Texts share no keys, so suffixes of
    different texts never agree.  Every array has one more entry, -1.
    """
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    rank = np.append((np.cumsum(counts) - counts)[inverse], -1)
    levels, open_, size = [rank], np.flatnonzero(counts[inverse] > 1), 1
    while len(open_):
        follower = open_ + size
        then = np.where(follower < end[open_], rank[np.minimum(follower, len(keys))], -1)
        order = np.lexsort((then, rank[open_]))
        open_, then = open_[order], then[order]
        place, own = np.arange(len(open_)), rank[open_]
        group = np.append(True, own[1:] != own[:-1])
        part = group | np.append(True, then[1:] != then[:-1])
        rank = rank.copy()
        rank[open_] = own + np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        levels.append(rank)
        open_ = open_[~(part & np.append(part[1:], True))]
        size *= 2
    return levels


def _agreement(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many items the suffixes at ``a`` and ``b`` have in common at their start."""
    common = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        common += (levels[k][a + common] == levels[k][b + common]).astype(np.int64) << k
    return common


def _groups(depths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each entry above 0, the places (first, at, last) of the two groups that it parts.

    The suffixes from ``first`` to before ``at`` and those from ``at`` to before
    ``last`` agree in at least as many items, and across ``at`` in exactly as many.
    """
    values = depths.tolist()
    firsts, lasts, stack = [0] * len(values), [len(values)] * len(values), [0]
    for at in range(1, len(values)):
        value = values[at]
        while values[stack[-1]] > value:
            lasts[stack.pop()] = at
        firsts[at] = stack[-1]
        stack.append(at)
    at = np.flatnonzero(depths > 0)
    return np.array(firsts)[at], at, np.array(lasts)[at]


def runs(keys: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``keys`` are the items of several texts end to end, ``first`` and ``end``
    the bounds of each item's text.
    """
    n = len(keys)
    if not n:
        return np.zeros((0, 3), np.int64)
    levels = _sorted_suffixes(keys, end)
    rank = levels[-1]
    suffix = np.empty(n, np.int64)
    suffix[rank[:n]] = np.arange(n)
    depths = np.full(n, -1)
    depths[1:] = 0
    same = np.flatnonzero(levels[0][suffix[1:]] == levels[0][suffix[:-1]]) + 1
    depths[same] = _agreement(levels, suffix[same - 1], suffix[same])

    low, at, high = _groups(depths)
    left = at - low <= high - at  # the smaller group
    begin, size = np.where(left, low, at), np.where(left, at - low, high - at)
    other, other_end = np.where(left, at, low), np.where(left, high, at)
    entry = np.repeat(np.arange(len(at)), size)
    asked = suffix[begin[entry] + np.arange(len(entry)) - np.repeat(np.cumsum(size) - size, size)]
    depth = depths[at][entry]
    found = []
    for step in (depth, -depth):
        partner = asked + step
        place = rank[np.where((partner >= 0) & (partner < n), partner, n)]
        hit = (place >= other[entry]) & (place < other_end[entry])
        found.append(np.stack([np.minimum(asked, partner), depth], axis=1)[hit])
    start, period = np.concatenate(found).T
    stop = start + 2 * period
    for k in range(len(levels) - 1, -1, -1):  # rotate to the left
        before = start - (1 << k)
        inside = before >= first[start]
        same = levels[k][np.where(inside, before, n)] == levels[k][np.where(inside, before + period, n)]
        start = np.where(inside & same, before, start)
    long = stop - start >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    start, stop, period = start[long], stop[long], period[long]
    order = np.lexsort((period, stop, start))  # of several periods of a run, the smallest counts
    start, stop, period = start[order], stop[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (stop[1:] != stop[:-1]))[:len(start)]
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    return np.stack([start, stop - start, period], axis=1)[order]


def collapsed(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) of ``docs``, with ``runs`` and ``collapsed``.

    ``runs`` lists start (word number, from 0), length and smallest period of
    every stretch of at least LEAST_WORDS words that holds its period
    LEAST_REPEATS times and that no neighbouring word extends.  ``collapsed``
    is the text's words, joined by single spaces, without those that lie in a
    run after its first period.  Words are divided by ASCII white space and
    compared exactly.  A null or empty text has no runs and an empty
    ``collapsed``.  Each row is treated alone, so repeated rows get equal
    results.  Input columns named like the two new ones are replaced.  A text
    is held whole, at about 300 bytes for each of its words.
    """
    others = [c for c in (docs.columns if keep is None else keep) if c not in ("runs", "collapsed")]

    def search(batches):
        for batch in batches:
            for top, bottom, data, offsets in text_slices(batch.column(len(others))):
                words = split_words(data, offsets)
                keys = mix(SpanHasher(data, fold_case=False)(words.start, words.end) + words.row.astype(np.uint64))
                bounds = np.searchsorted(words.row, np.arange(bottom - top + 1))
                found = runs(keys, bounds[words.row], bounds[words.row + 1])
                row = words.row[found[:, 0]]
                run_bounds = np.searchsorted(row, np.arange(bottom - top + 1))
                marks = np.zeros(len(keys) + 1, np.int64)
                np.add.at(marks, found[:, 0] + found[:, 2], 1)
                np.add.at(marks, found[:, 0] + found[:, 1], -1)
                dropped = np.cumsum(marks) > 0
                texts = []
                for i, (a, b) in enumerate(zip(run_bounds[:-1].tolist(), run_bounds[1:].tolist())):
                    left = data[offsets[i]:offsets[i + 1]].tobytes().split()
                    if a < b:
                        left = [w for w, gone in zip(left, dropped[bounds[i]:bounds[i + 1]].tolist()) if not gone]
                    texts.append(b" ".join(left))
                fields = [found[:, 0] - bounds[row], found[:, 1], found[:, 2]]
                part = batch.slice(top, bottom - top)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.ListArray.from_arrays(
                        pa.array(run_bounds.astype(np.int32)),
                        pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])),
                     pa.array(texts, pa.binary()).cast(pa.string())], [*others, "runs", "collapsed"])

    schema = docs.select(*others, F.lit(None).cast(RUNS).alias("runs"), F.lit(None).cast("string").alias("collapsed")).schema
    return docs.select(*others, F.col(text)).mapInArrow(search, schema)


def strongest(found: Column) -> Column:
    """Of an array of runs, the one that repeats its period most often; ties go to the first, then to the shorter period."""
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    first = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
    order = lambda a, b: F.when(more(a, b) != 0, F.sign(-more(a, b))).otherwise(F.sign(first(a, b))).cast("int")
    return F.get(F.array_sort(found, order), F.lit(0))
