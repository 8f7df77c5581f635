"""Remove passages of 50 bytes or more that an earlier document already holds.

Every 50-byte window is filed under the least hash of the 19-grams in it, its key.
Windows next to each other mostly share their key and make one piece of text;
equal windows have the same key. Pieces are told apart by a hash first: one that an
earlier document holds as a whole goes, and one whose key has no other piece stays.
Only the rest travel as text, the first of each kind. Their windows meet in buckets by
key and are put in order by deep-shallow sorting: by their first bytes all at once,
then each group with a long common prefix by a blind trie. Keys with more than
CROWD such pieces are compared window by window instead, over all tasks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roadwatch.llm.tables import written_copy

WINDOW = 50
GRAM = 19
SHALLOW = 16
BUCKET_BYTES = 4 << 20
CROWD = 50_000
_FACTOR = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    h, size = _BYTE[data], 1
    for step in (1, 2, 4, 8, 3):
        h = h[:-step] * np.uint64(_FACTOR) + (h[step:] ^ (h[step:] >> np.uint64(29)))
        size += step
    return h ^ (h >> np.uint64(32))


def runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(key, mark, first, last) of each run of windows that share their key; last is excluded, equal text has the same mark."""
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 4
    least = grams = _gram_hashes(np.frombuffer(data, np.uint8))
    for step in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-step], least[step:])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:], len(least)]
    # The grams from first to last as a polynomial: a difference of sums, shifted back to the start.
    sums = np.r_[np.uint64(0), np.cumsum(grams * np.cumprod(np.full(len(grams), _FACTOR, np.uint64)))]
    back = np.cumprod(np.full(len(grams), pow(_FACTOR, -1, 1 << 64), np.uint64))
    mark = (sums[last + WINDOW - GRAM] - sums[first]) * back[first] + (last - first).astype(np.uint64)
    return least[first].view(np.int64), mark.view(np.int64), first, last


def blind_trie_groups(strings: list[bytes]) -> list[list[int]]:
    """Strings of one length in order, equal ones together, comparing branching bytes first."""
    root: list = [[0]]
    for i, s in enumerate(strings[1:], 1):
        node = root
        while len(node) == 2:
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        other = strings[node[0][0]]
        if s == other:
            node[0].append(i)
            continue
        depth = next(k for k, (a, b) in enumerate(zip(s, other)) if a != b)
        node = root
        while len(node) == 2 and node[0] < depth:
            node = node[1][s[node[0]]]
        if len(node) == 2 and node[0] == depth:
            node[1][s[depth]] = [[i]]
        else:
            old = list(node)
            node[:] = [depth, {other[depth]: old, s[depth]: [[i]]}]
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if len(node) == 1:
            out.append(node[0])
        else:
            stack.extend(node[1][b] for b in sorted(node[1], reverse=True))
    return out


def equal_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(window, group) of all windows that equal another one, by deep-shallow sorting.

    Windows are numbered through all texts; a group's windows follow each other.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    counts = lengths - WINDOW + 1
    at = np.arange(counts.sum()) + np.repeat((WINDOW - 1) * np.arange(len(texts)), counts)
    eights = np.lib.stride_tricks.sliding_window_view(data, 8)

    def word(windows: np.ndarray, depth: int) -> np.ndarray:
        return eights[at[windows] + depth].view(">u8").ravel().astype(np.uint64)

    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in range(0, SHALLOW, 8):  # a multikey sort, eight bytes at a time, of groups still tied
        own = word(order, depth)
        by = np.lexsort((own, group))
        order, group, own = order[by], group[by], own[by]
        group = np.cumsum(np.r_[True, (group[1:] != group[:-1]) | (own[1:] != own[:-1])]) - 1
        tied = np.bincount(group)[group] > 1
        order, group = order[tied], group[tied]
        if not len(order):
            return order, group
    differs = np.zeros(len(order), bool)
    for depth in (*range(SHALLOW, WINDOW - 8, 8), WINDOW - 8):
        own = word(order, depth)
        differs[1:] |= (own[1:] != own[:-1]) & (group[1:] == group[:-1])
    mixed = np.bincount(group, differs)[group] > 0
    windows, groups, n = [order[~mixed]], [group[~mixed]], len(at)
    order, group = order[mixed], group[mixed]
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1], True]) if len(order) else []
    raw = data.tobytes()
    for a, b in zip(edges[:-1], edges[1:]):
        for equal in blind_trie_groups([raw[k : k + WINDOW] for k in at[order[a:b]].tolist()]):
            if len(equal) > 1:
                windows.append(order[a:b][equal])
                groups.append(np.full(len(equal), n))
                n += 1
    return np.concatenate(windows), np.concatenate(groups)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, key, mark, start, n) for each piece of n windows."""
    for rows in batches:
        for k in range(0, len(rows), 200):
            part = rows.slice(k, 200)
            own = [runs(t.encode()) for t in part["text"].to_pylist()]
            ids = np.repeat(np.asarray(part["doc_id"], np.int64), [len(x[0]) for x in own])
            key, mark, first, last = (np.concatenate(x) for x in zip(*own))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, key, mark, first, last - first)], ["doc_id", "key", "mark", "start", "n"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, key, crowded, start, piece) for the places that come with each text."""
    for rows in batches:
        for k in range(0, len(rows), 200):
            part = rows.slice(k, 200)
            places = part["places"].flatten()
            start, n = places.field("start"), places.field("n")
            counts = [len(x) for x in part["places"]]
            data = [t.encode() for t in part["text"].to_pylist()]
            texts = [data[i][a : a + m - 1 + WINDOW] for i, a, m in zip(np.repeat(range(len(data)), counts).tolist(), start.to_pylist(), n.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.asarray(part["doc_id"], np.int64), counts)), places.field("key"), places.field("crowded"), start,
                 pa.array(texts, pa.binary())], ["doc_id", "key", "crowded", "start", "piece"])


def _earlier(rows: pd.DataFrame) -> pd.DataFrame:
    """(doc_id, low, high): the runs of windows that a smaller doc_id holds too."""
    texts, ids, start = rows["piece"].tolist(), rows["doc_id"].to_numpy(), rows["start"].to_numpy()
    counts = np.array([len(t) for t in texts]) - WINDOW + 1
    text = np.repeat(np.arange(len(texts)), counts)
    gone = np.zeros(len(text), bool)
    window, group = equal_windows(texts)
    if len(window):
        edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        least = np.minimum.reduceat(ids[text[window]], edges)
        gone[window] = np.repeat(least, np.diff(np.r_[edges, len(window)])) < ids[text[window]]
    new = np.r_[True, text[1:] != text[:-1]]
    low = np.flatnonzero(gone & (new | ~np.r_[False, gone[:-1]]))
    high = np.flatnonzero(gone & (np.r_[new[1:], True] | ~np.r_[gone[1:], False]))
    own, before = text[low], np.cumsum(counts) - counts
    shift = start[own] - before[own]
    return pd.DataFrame({"doc_id": ids[own], "low": low + shift, "high": high + shift + WINDOW})


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        kept, removed, spans = [], [], []
        for text, lows, highs in zip(rows["text"].to_pylist(), rows["lows"], rows["highs"]):
            data = (text or "").encode()
            if not lows.is_valid:
                kept.append(data)
                removed.append(0)
                spans.append(0)
                continue
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, lows.values.to_numpy(), 1)
            np.add.at(change, highs.values.to_numpy(), -1)
            gone = np.cumsum(change)[:-1] > 0
            kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.r_[False, gone[:-1]]).sum()))
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"])


def strip_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, kept, n_removed, n_spans) for every row; kept holds the bytes that stay.

    A null text counts as empty. Rows that share a doc_id don't remove each
    other's text, and rows without one keep theirs. A cut may leave part of a
    character, so kept is binary.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = texts.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WINDOW))
    key, kind = Window.partitionBy("key"), Window.partitionBy("key", "mark")
    met = named.mapInArrow(_runs, "doc_id long, key long, mark long, start long, n long").withColumns({
        "earliest": F.min("doc_id").over(key), "latest": F.max("doc_id").over(key),
        "mixed": F.min("mark").over(key) < F.max("mark").over(key)}).filter("earliest < latest")
    met = met.withColumn("copy", F.min("doc_id").over(kind) < F.col("doc_id")).filter("copy or mixed").withColumn(
        "crowded", F.count_if(~F.col("copy")).over(key) > CROWD)
    # Each step is written down, which frees the shuffled rows before the next one starts.
    found = written_copy(met.select("doc_id", "start", "n", "copy", F.when(~F.col("copy"), F.col("key")).alias("key"), "crowded"))
    places = found.filter("not copy").groupBy("doc_id").agg(F.collect_list(F.struct("key", "crowded", "start", "n")).alias("places"))
    pieces = written_copy(named.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _pieces, "doc_id long, key long, crowded boolean, start long, piece binary"))
    size = pieces.agg(F.sum(F.octet_length("piece"))).first()[0] or 0
    compared = pieces.filter("not crowded").groupBy(F.pmod(F.xxhash64("key"), F.lit(size // BUCKET_BYTES + 1))).applyInPandas(
        _earlier, "doc_id long, low long, high long")
    single = pieces.filter("crowded").select("doc_id", "start", "piece", F.explode(F.expr(
        f"sequence(0, octet_length(piece) - {WINDOW})")).alias("k")).select(
        "doc_id", (F.col("start") + F.col("k")).alias("low"), F.expr(f"substring(piece, k + 1, {WINDOW})").alias("window"))
    single = single.withColumn("first", F.min("doc_id").over(Window.partitionBy("window"))).filter("first < doc_id").select(
        "doc_id", "low", (F.col("low") + WINDOW).alias("high"))
    copies = found.filter("copy").select("doc_id", F.col("start").alias("low"), (F.col("start") + F.col("n") - 1 + WINDOW).alias("high"))
    cuts = written_copy(copies.union(compared).union(single).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("cuts")))
    return texts.join(cuts, "doc_id", "left").select(
        "doc_id", "text", F.col("cuts.low").alias("lows"), F.col("cuts.high").alias("highs")).mapInArrow(
        _strip, "doc_id long, kept binary, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed, and a digest of the rest."""
    kept = strip_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
                       "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
