"""Find and collapse periodic runs of words.

Words are numbered and compressed again and again: equal neighbours become one
block, then certain pairs of neighbours become one symbol, until few symbols are
left. Equal stretches get equal symbols at every level, wherever they stand. How
far two places agree is read off this grammar in a few steps per level.

A run of four or more periods q holds a place i on the grid 0, 3q, 6q, ... where
words i and i + q agree. Only those places are extended, in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

LEAST_PERIODS = 4
LEAST_WORDS = 6
# Words compressed together, unless one text alone has more.
SLICE_WORDS = 250_000
_FEW = 16


class Level(NamedTuple):
    """Symbols of one level; parent names each one's symbol a level up, first the place where each of those begins."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool

    def left_in_parent(self, at: np.ndarray) -> np.ndarray:
        return self.first[self.parent[at] + 1] - at

    def begins(self, at: np.ndarray) -> np.ndarray:
        return self.first[self.parent[at]] == at

    def mirrored(self) -> Level:
        last = self.first[-1]
        return Level(self.symbols[::-1], (len(self.first) - 2 - self.parent)[::-1], (last - self.first)[::-1], self.blocks)


class Grammar:
    """A sequence whose first and last symbols occur nowhere else, compressed level by level."""

    def __init__(self, levels: list[Level], top: np.ndarray):
        self.levels, self.top = levels, top

    @classmethod
    def of(cls, symbols: np.ndarray) -> Grammar:
        levels, names, rng = [], int(symbols.max()) + 1, np.random.default_rng(11)
        while len(symbols) > _FEW:
            for blocks in (True, False):
                if blocks:
                    begins = np.append(True, symbols[1:] != symbols[:-1])
                else:
                    # A pair joins a symbol of one half of the alphabet with a following one of the other half.
                    half = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(rng.integers(2**62) * 2 + 1) >> np.uint64(63) == 0
                    begins = np.append(True, ~(half[:-1] & ~half[1:]))
                first = np.flatnonzero(begins)
                if len(first) == len(symbols):
                    continue
                size = np.diff(first, append=len(symbols))
                joined = size > 1
                second = size if blocks else symbols[np.minimum(first + 1, len(symbols) - 1)]
                pairs = symbols[first[joined]].astype(np.int64) * (int(second.max()) + 1) + second[joined]
                kinds, which = np.unique(pairs, return_inverse=True)
                levels.append(Level(symbols, np.cumsum(begins, dtype=np.int32) - np.int32(1),
                                    np.append(first, len(symbols)).astype(np.int32), blocks))
                symbols = symbols[first]
                symbols[joined] = which + names
                names += len(kinds)
        return cls(levels, symbols)

    def mirrored(self) -> Grammar:
        return Grammar([level.mirrored() for level in self.levels], self.top[::-1])

    def common_length(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from each i on equal those from j on; i and j differ."""
        x, y = i.copy(), j.copy()
        height = np.full(len(i), len(self.levels))  # the level on which x and y count
        live = np.arange(len(i))
        for n, level in enumerate(self.levels):
            # Go up where both places begin a symbol of the next level; pass at most two symbols to get there.
            a, b = x[live], y[live]
            for _ in range(1 if level.blocks else 2):
                same = level.symbols[a] == level.symbols[b]
                both = level.begins(a) & level.begins(b)
                if level.blocks:
                    left, other = level.left_in_parent(a), level.left_in_parent(b)
                    step = np.where(same & ~both, np.minimum(left, other), 0)
                    same &= both | (left == other)
                else:
                    step = (same & ~both).astype(np.int64)
                a, b = a + step, b + step
                ended = live[~same]
                x[ended], y[ended], height[ended] = a[~same], b[~same], n
                live, a, b = live[same], a[same], b[same]
            x[live], y[live] = level.parent[a], level.parent[b]
            if not len(live):
                break
        while len(live):
            live = live[self.top[x[live]] == self.top[y[live]]]
            x[live] += 1
            y[live] += 1
        for n in range(int(height.max(initial=0)) - 1, -1, -1):
            # Go down from unequal symbols; their parts may still begin alike.
            level, down = self.levels[n], np.flatnonzero(height > n)
            a, b = level.first[x[down]], level.first[y[down]]
            step = np.where(level.symbols[a] == level.symbols[b],
                            np.minimum(level.left_in_parent(a), level.left_in_parent(b)) if level.blocks else 1, 0)
            x[down], y[down] = a + step, b + step
        return x - i


def find_runs(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    The first and last symbols occur nowhere else. `longest` bounds the length of a run.
    """
    size, found = len(symbols), [np.empty((0, 3), np.int64)]
    forward = Grammar.of(symbols)
    backward = forward.mirrored()
    known_end, known_period = np.zeros(size, np.int64), np.ones(size, np.int64)
    low = 1
    while low <= longest // LEAST_PERIODS:
        places, periods = [], []
        for q in range(low, min(2 * low, longest // LEAST_PERIODS + 1)):
            grid = symbols[: size - q : 3 * q]
            at = np.flatnonzero(grid == symbols[q :: 3 * q][: len(grid)]) * (3 * q)
            # Inside a known run, a multiple of its period gives the same run again.
            at = at[(q % known_period[at] != 0) | (at + q >= known_end[at])]
            places.append(at)
            periods.append(np.full(len(at), q))
        at, q = np.concatenate(places), np.concatenate(periods)
        start = at - backward.common_length(size - at, size - at - q)
        end = at + q + forward.common_length(at, at + q)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        runs = np.unique(np.column_stack([start, end, q])[long], axis=0)
        runs = runs[np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[: len(runs)]]
        for s, e, p in runs.tolist():
            known_end[s:e], known_period[s:e] = e, p
        found.append(runs)
        low *= 2
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The smallest period of a stretch is the one that counts.
    runs = runs[np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[: len(runs)]]
    runs = np.column_stack([runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]])
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse_slice(ids: list, texts: list[list[bytes]]) -> pd.DataFrame:
    numbers = {word: k for k, word in enumerate(set(chain.from_iterable(texts)))}
    sizes = np.array([len(words) for words in texts], np.int64)
    begins = np.cumsum(sizes + 1) - sizes  # one mark of its own stands before each text and after the last
    symbols = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    marks = np.append(begins - 1, len(symbols) - 1)
    inside = np.ones(len(symbols), bool)
    inside[marks] = False
    symbols[inside] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    symbols[marks] = len(numbers) + np.arange(len(marks))
    runs = find_runs(symbols, int(sizes.max()))
    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(edges)[:-1] == 0
    cuts = np.searchsorted(runs[:, 0], np.append(begins, len(symbols)))
    out = []
    for k, (doc_id, words) in enumerate(zip(ids, texts)):
        own = runs[cuts[k] : cuts[k + 1]]
        if len(own):
            words = [words[w] for w in np.flatnonzero(kept[begins[k] : begins[k] + sizes[k]]).tolist()]
        out.append((doc_id, own[:, 0] - begins[k], own[:, 1], own[:, 2], b" ".join(words).decode()))
    return pd.DataFrame(out, columns=["doc_id", "starts", "lengths", "periods", "text"])


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(rows["doc_id"].astype("Int64").astype(object), rows["text"]):
            # Splitting bytes knows the ASCII white space only.
            ids.append(None if doc_id is pd.NA else doc_id)
            texts.append((text or "").encode().split())
            size += len(texts[-1])
            if size >= SLICE_WORDS:
                yield _collapse_slice(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield _collapse_slice(ids, texts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, text): the periodic runs of every text, and the text with one period left of each.

    A run is a longest stretch of words that repeats with its smallest period four
    times or more, over six words at least. `runs` holds (start, length, period) in
    words, by start and period. Words of `text` are joined by one space. A null or
    empty text has no runs and gives an empty text. Rows that share a doc_id are
    treated one by one; other columns are left out. Memory grows with the longest text.
    """
    found = docs.select("doc_id", "text").mapInPandas(
        _collapse, "doc_id long, starts array<long>, lengths array<long>, periods array<long>, text string")
    return found.select("doc_id", F.arrays_zip(
        F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period")).alias("runs"), "text")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most often, and digests of all runs and of the collapsed text."""
    most = F.get(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length")))), 0)
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
                                      F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                                      F.sha2("text", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
