"""Find documents that hold benchmark passages, with a few edits or none.

A passage of m bytes within k edits of a text shares at least m + 1 - q - k*q
q-grams with it, all within k neighbouring diagonals. Shared q-grams are
counted in overlapping bands of diagonals; only regions that reach the bound are
aligned, inside the band. Case and the width of white space play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

Q = 12
PASSAGE_BYTES = 100
EDIT_SHARE = 0.05
SLICE_BYTES = 8 << 20
HITS = 2 << 20
ALIGNED = 4096


def _codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position, from its first and last eight bytes."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    eights = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64).ravel()
    return eights[: 8 - Q] * np.uint64(0xD6E8FEB86659FD93) ^ eights[Q - 8 :]


def _folded(text: str) -> str:
    """Lower case, with one space for each stretch of white space and none at the ends."""
    return " ".join(text.lower().split())


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


def banded_distances(windows: np.ndarray, text: np.ndarray, places: np.ndarray, band: int) -> np.ndarray:
    """For each row of `windows`, the fewest edits that turn it into a part of text starting near its place."""
    offsets = np.arange(-band, band + 1, dtype=np.int32)
    far = np.int32(windows.shape[1] + band)
    at = places[:, None] + offsets
    row = np.where(at >= 0, np.int32(0), far)
    for column in windows.T:
        inside = (at >= 0) & (at < len(text))
        differs = text.take(at, mode="clip") != column[:, None]
        step = np.where(inside, row + differs, far)
        step[:, :-1] = np.minimum(step[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(step - offsets, axis=1) + offsets
        at += 1
    return row.min(axis=1)


class PassageIndex:
    """q-grams of a bounded set of passages."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        texts = [_folded(t) for _, t in items]
        self.items = [np.frombuffer(t.encode(), np.uint8) for t in texts]
        self.short = [(i, re.compile(rf"(?<!\w){re.escape(t)}(?!\w)")) for i, t in zip(self.ids, texts)
                      if t and len(t.encode()) < Q]
        codes = [_codes(x) for x in self.items]
        self.codes = np.concatenate([np.zeros(0, np.uint64), *codes])
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        self.offset = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(c)) for c in codes]])
        order = np.argsort(self.codes, kind="stable")
        self.codes, self.item, self.offset = self.codes[order], self.item[order], self.offset[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[_slot(self.codes)] = True

    def bounds(self, item: int) -> tuple[int, int, int]:
        m = min(len(self.items[item]), PASSAGE_BYTES)
        k = min(int(m * EDIT_SHARE), max(0, (m - Q) // Q))  # edits must leave a q-gram whole
        return m, k, m + 1 - Q - k * Q

    def matches(self, text: str) -> set[int]:
        """Ids of the passages in a text. Long texts are searched stretch by stretch, so that about HITS shared q-grams are held at once."""
        low_text = _folded(text)
        found = {i for i, words in self.short if words.search(low_text)}
        data = np.frombuffer(low_text.encode(), np.uint8)
        codes = _codes(data)
        at = np.flatnonzero(self.seen[_slot(codes)])
        low = np.searchsorted(self.codes, codes[at], "left")
        n = np.searchsorted(self.codes, codes[at], "right") - low
        at, low, n = at[n > 0], low[n > 0], n[n > 0]
        total = np.cumsum(n)
        start = 0
        while start < len(at):
            end = max(start + 1, int(np.searchsorted(total, total[start] - n[start] + HITS, "right")))
            # A region that begins in this stretch is seen whole.
            stop = int(np.searchsorted(at, at[end - 1] + 2 * PASSAGE_BYTES, "right"))
            self._search(data, at[start:stop], low[start:stop], n[start:stop], found)
            start = end
        return found

    def _search(self, data: np.ndarray, at: np.ndarray, low: np.ndarray, n: np.ndarray, found: set[int]) -> None:
        """Add to `found` the passages that share q-grams at the places `at`: entries low to low + n of the index."""
        place = np.repeat(at, n)
        entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = self.item[entry]
        order = np.argsort(item, kind="stable")
        edges = np.flatnonzero(np.r_[True, np.diff(item[order]) > 0, True])
        for a, b in zip(edges[:-1], edges[1:]):
            i = item[order[a]]
            m, k, least = self.bounds(i)
            if b - a < least or least < 1 or self.ids[i] in found:
                continue
            own = order[a:b]
            if self._aligned(data, place[own], self.offset[entry[own]], self.items[i], m, k, least):
                found.add(self.ids[i])

    @staticmethod
    def _aligned(data, place, offset, passage, m, k, least) -> bool:
        diagonal, width = place - offset, 2 * (k + 1)
        parts = np.lib.stride_tricks.sliding_window_view(passage, m)
        for shift in (0, k + 1):
            band = (diagonal + shift) // width
            order = np.lexsort((place, band))
            b, p, o = band[order], place[order], offset[order]
            last = np.arange(least - 1, len(p))
            first = last - least + 1
            near = (b[first] == b[last]) & (p[last] - p[first] <= m + k - Q)
            first, last = first[near], last[near]
            # Parts of the passage that can hold these q-grams; each is aligned once in a band.
            low = np.clip(o[last] + Q - m - width, 0, len(parts) - 1)
            high = np.clip(o[first] + width, low, len(parts) - 1)
            regions = np.unique(np.stack([b[first], low, high], axis=1), axis=0)
            for some in np.split(regions, range(ALIGNED, len(regions), ALIGNED)):
                n = some[:, 2] - some[:, 1] + 1
                start = np.repeat(some[:, 1] - np.cumsum(n) + n, n) + np.arange(n.sum())
                tried = np.unique(np.stack([np.repeat(some[:, 0], n), start], axis=1), axis=0)
                for own in np.split(tried, range(ALIGNED, len(tried), ALIGNED)):
                    centre = own[:, 0] * width - shift + k
                    if (banded_distances(parts[own[:, 1]], data, own[:, 1] + centre, width) <= k).any():
                        return True
        return False


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_ids): a row for each input row, with the benchmark items found in its text.

    Null and empty texts match nothing. Items under Q bytes are found as exact
    whole words. A benchmark over SLICE_BYTES is taken in slices of that size, each in
    a pass of its own, so what executors hold of it stays bounded.
    """
    items = benchmark.select("item_id", "text").filter("text is not null and item_id is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // SLICE_BYTES + 1
    found = docs.select("doc_id", "text").withColumn("item_ids", F.array().cast("array<bigint>"))
    for k in range(slices):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        held = docs.sparkSession.sparkContext.broadcast([(int(r.item_id), r.text) for r in part.collect()])

        def search(batches: Iterator[pd.DataFrame], held=held) -> Iterator[pd.DataFrame]:
            index = PassageIndex(held.value)
            for rows in batches:
                hits = [index.matches(t) if t else set() for t in rows["text"]]
                rows["item_ids"] = [sorted({*old, *new}) for old, new in zip(rows["item_ids"], hits)]
                yield rows

        found = found.mapInPandas(search, found.schema)
    return found.select("doc_id", "item_ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items it leaks."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = benchmark_matches(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.withColumn("contaminated", F.size("item_ids") > 0)
