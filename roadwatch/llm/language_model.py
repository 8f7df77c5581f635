"""Score whole documents with a gated recurrent language model.

A word's probability is that of its class, given everything before it in the
document, times that of the word within its class. The recurrent network, its state
carried from the first word to the last, predicts the class and, within it, each
frequent word or "another word"; counts tell the other words apart. A word's class
follows from its spelling, so words never seen in training have one too.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadwatch.llm.tables import written_copy

CLASSES, SHORT, HIDDEN = 64, 40, 24
END = CLASSES - 1
SLOTS = 32  # of a class: one for each frequent word, and the first for all others
FREQUENT = 20  # occurrences that make a word frequent
STREAMS, STEPS, UPDATES, RATE, ROUNDS = 256, 16, 64, 0.01, 2
PARTS = 16
ROWS_SENT = 50_000
SIDE_BY_SIDE = 1024  # documents scored at once


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(y: np.ndarray, wanted: np.ndarray, weight: np.ndarray | None) -> np.ndarray:
    """log probability of the wanted row in each column of `y`; with `weight`, leaves the weighted errors in `y`."""
    at = wanted.astype(np.intp) * y.shape[1] + np.arange(y.shape[1])
    y -= y.max(axis=0)
    chosen = y.ravel()[at]
    np.exp(y, out=y)
    total = y.sum(axis=0)
    if weight is not None:
        y *= weight / total
        y.ravel()[at] -= weight
    return chosen - np.log(total)


class ClassModel:
    """A gated recurrent unit over words given as slot * CLASSES + class; all weights lie in one vector.

    `slots` tells how many slots of each class are in use.
    """

    SHAPES = [(CLASSES, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (3 * HIDDEN,), (HIDDEN, CLASSES), (CLASSES,),
              (CLASSES, HIDDEN, SLOTS), (CLASSES, SLOTS)]

    def __init__(self, weights: np.ndarray | None = None, slots: np.ndarray | None = None):
        size = sum(math.prod(s) for s in self.SHAPES)
        own = np.random.default_rng(5).normal(0, 0.1, size) if weights is None else np.array(weights)
        self.flat = own.astype(np.float32)
        self.parts = self._split(self.flat)
        self.slots = np.ones(CLASSES, int) if slots is None else slots

    def _split(self, flat: np.ndarray) -> list[np.ndarray]:
        out, at = [], 0
        for shape in self.SHAPES:
            out.append(flat[at : at + math.prod(shape)].reshape(shape))
            at += math.prod(shape)
        return out

    def gates(self) -> tuple[np.ndarray, np.ndarray]:
        """What a word and what the state add to each of the three gates."""
        embed, inner, bias = self.parts[:3]
        return tuple(np.ascontiguousarray(m.reshape(len(m), 3, HIDDEN).swapaxes(0, 1)) for m in (embed + bias, inner))

    @staticmethod
    def step(h: np.ndarray, kinds: np.ndarray, gates: tuple[np.ndarray, np.ndarray]):
        x, u = gates[0].take(kinds, axis=1), h @ gates[1]
        z, r = _sigmoid(x[:2] + u[:2])
        n = np.tanh(x[2] + r * u[2])
        return n + z * (h - n), (h, z, r, n, u[2])

    def log_words(self, h: np.ndarray, words: np.ndarray, weight: np.ndarray | None = None,
                  grads: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """log probability of each word after its state; with `grads`, adds to them and gives the states' errors.

        Words are put in order of their class, so that those of one class lie side by side.
        """
        order = np.argsort((words % CLASSES).astype(np.uint8), kind="stable")
        slot, kind = np.divmod(words[order], CLASSES)
        h, weight = h[order], None if grads is None else weight[order]
        _, _, _, out, out_bias, within, within_bias = self.parts
        met, first, sizes = np.unique(kind, return_index=True, return_counts=True)
        spans = [(k, slice(a, a + n)) for k, a, n in zip(met, first, sizes)]
        classes = out.T @ h.T
        classes += out_bias[:, None]
        slots = np.empty((SLOTS, len(h)), np.float32)
        for k, own in spans:
            np.matmul(within[k].T, h[own].T, out=slots[:, own])
        used = np.arange(SLOTS) < self.slots[met, None]
        slots += np.repeat(np.where(used, within_bias[met], np.float32(-np.inf)).T, sizes, axis=1)
        total, back = np.empty(len(h), np.float32), np.empty_like(h)
        total[order] = _softmax(classes, kind, weight) + _softmax(slots, slot, weight)
        if grads is not None:
            _, _, _, d_out, d_out_bias, d_within, d_within_bias = grads
            d_out += (classes @ h).T
            d_out_bias += classes.sum(axis=1)
            d_within_bias[met] += np.add.reduceat(slots, first, axis=1).T
            errors = classes.T @ out.T
            for k, own in spans:
                d_within[k] += (slots[:, own] @ h[own]).T
                errors[own] += slots[:, own].T @ within[k].T
            back[order] = errors
        return total, back

    def train(self, words: np.ndarray) -> None:
        """One pass in windows of STEPS: errors run back within a window, the state runs on to the document's end."""
        streams = int(np.clip(len(words) // (UPDATES * STEPS), 1, STREAMS))
        length = -(-len(words) // streams)
        wanted = np.full(streams * length, END, np.uint16)
        wanted[: len(words)] = words
        given = np.r_[END, wanted[:-1]] % CLASSES
        real = (np.arange(streams * length) < len(words)) / np.float32(streams * STEPS)
        wanted, given, real = (np.ascontiguousarray(x.reshape(streams, length).T) for x in (wanted, given, real.astype(np.float32)))
        h, mean, square = np.zeros((streams, HIDDEN), np.float32), np.zeros_like(self.flat), np.zeros_like(self.flat)
        for turn, a in enumerate(range(0, length, STEPS), 1):
            grad = np.zeros_like(self.flat)
            grads = self._split(grad)
            window = slice(a, a + STEPS)
            kinds, gates = given[window], self.gates()
            past, states = [], np.empty((*kinds.shape, HIDDEN), np.float32)
            inside = (kinds != END)[:, :, None].astype(np.float32)  # a new document starts afresh
            for t, on in enumerate(inside):
                h, kept = self.step(h * on, kinds[t], gates)
                past.append(kept)
                states[t] = h
            errors = self.log_words(states.reshape(-1, HIDDEN), wanted[window].ravel(), real[window].ravel(), grads)[1].reshape(states.shape)
            back, inward = np.zeros_like(h), gates[1].swapaxes(1, 2)
            changes, inner = np.empty((2, 3, *states.shape), np.float32)
            for k in reversed(range(len(past))):
                before, z, r, n, u = past[k]
                back += errors[k]
                dz, dr, dn = changes[:, k]
                keep = back * z
                np.multiply(back - keep, 1 - n * n, out=dn)
                np.multiply(keep * (1 - z), before - n, out=dz)
                inner[2, k] = dn * r
                np.multiply(inner[2, k] * (1 - r), u, out=dr)
                inner[:2, k] = changes[:2, k]
                back = (keep + (inner[:, k] @ inward).sum(axis=0)) * inside[k]
            befores = np.concatenate([kept[0] for kept in past])
            grads[1].reshape(HIDDEN, 3, HIDDEN)[:] = (befores.T @ inner.reshape(3, -1, HIDDEN)).swapaxes(0, 1)
            order = np.argsort(kinds.ravel().astype(np.uint8), kind="stable")
            met, first = np.unique(kinds.ravel()[order], return_index=True)
            by_kind = np.add.reduceat(changes.reshape(3, -1, HIDDEN).take(order, axis=1), first, axis=1)
            grads[0].reshape(CLASSES, 3, HIDDEN)[met] = by_kind.swapaxes(0, 1)
            grads[2][:] = grads[0].sum(axis=0)
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad * grad - square)
            self.flat -= RATE * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-7)

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each document's words; documents of like length run side by side."""
        order = np.argsort([-len(d) for d in documents], kind="stable")
        out = np.empty(len(documents))
        for k in range(0, len(order), SIDE_BY_SIDE):
            own = order[k : k + SIDE_BY_SIDE]
            out[own] = self._scores([documents[i] for i in own])
        return out / math.log(10)

    def _scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """Natural logarithms; the longest document comes first."""
        lengths = np.array([len(d) for d in documents])
        total, gates = np.zeros(len(documents)), self.gates()
        h, last = np.zeros((len(documents), HIDDEN), np.float32), np.full(len(documents), END)
        starts, joined = np.cumsum(lengths) - lengths, np.concatenate(documents)
        states, words, waiting = [], [], 0
        for t, n in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0]), "left")):
            h, _ = self.step(h[:n], last[:n] % CLASSES, gates)
            last = joined[starts[:n] + t]
            states.append(h), words.append(last)
            waiting += n
            if waiting >= STREAMS * STEPS or t == lengths[0] - 1:
                found, at = self.log_words(np.concatenate(states), np.concatenate(words))[0], 0
                for w in words:
                    total[: len(w)] += found[at : at + len(w)]
                    at += len(w)
                states, words, waiting = [], [], 0
        return total


def _crc_steps() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_CRC = _crc_steps()
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_AT_ONCE = 1 << 17  # bytes hashed together, so that they stay in the processor's cache


def _crc32(columns: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of many short byte strings, given as a column for each place."""
    crc = np.full(len(lengths), 0xFFFFFFFF, np.uint32)
    for k, column in enumerate(columns):
        crc = np.where(k < lengths, _CRC[(crc ^ column) & 255] ^ crc >> 8, crc)
    return ~crc


def _word_classes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Short words, mostly the common ones, by the whole word; others by how they end."""
    lengths = ends - starts
    short = np.minimum(lengths, 4)
    at = np.where(lengths <= 4, starts, ends - 2)
    whole = _crc32([data[np.minimum(at + k, len(data) - 1)] for k in range(4)], np.where(lengths <= 4, short, 2))
    return np.where(lengths <= 4, whole % SHORT, SHORT + whole % (END - SHORT)).astype(np.int64)


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of the texts and, END, for the end of each text; and how many each text has.

    Equal words have equal numbers, whatever their case in A-Z; a number's lowest six bits are the word's class.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = data + ((data - np.uint8(65) < 26) * np.uint8(32))
    inside = (data != 32) & (data - np.uint8(9) > 4)
    first = np.r_[True, ~inside[:-1]][: len(data)]
    first[offsets[offsets < len(data)]] = True
    last = np.r_[first[1:] | ~inside[1:], True][: len(data)]
    starts, ends = np.flatnonzero(first & inside), np.flatnonzero(last & inside) + 1
    ids = np.empty(len(starts), np.int64)
    cuts = np.unique(np.r_[np.searchsorted(starts, np.arange(0, len(data), _AT_ONCE)), len(starts)])
    longest = max((ends[b - 1] - starts[a] for a, b in zip(cuts, cuts[1:])), default=0)
    powers, inverse = (np.cumprod(np.full(longest + 1, x, np.uint64)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    for a, b in zip(cuts, cuts[1:]):
        own = slice(starts[a], ends[b - 1])
        sums = np.zeros(own.stop - own.start + 1, np.uint64)
        np.cumsum(_BYTES[data[own]] * powers[: len(sums) - 1], out=sums[1:])
        at = starts[a:b] - own.start
        hashed = (sums[ends[a:b] - own.start] - sums[at]) * inverse[at]
        hashed ^= hashed >> np.uint64(32)
        ids[a:b] = (hashed << np.uint64(6)).view(np.int64) | _word_classes(data[own], at, ends[a:b] - own.start)
    before = np.searchsorted(starts, offsets)
    return np.insert(ids, before[1:], END), np.diff(before) + 1


class Frequent:
    """Frequent words, their slots within their classes, the slots in use in each class, and the words' counts by number."""

    def __init__(self, words: list[tuple[int, int]]):
        """`words` holds (id, count), the most frequent first."""
        slots, self.used, self.seen = {}, np.ones(CLASSES, int), np.zeros(SLOTS * CLASSES, int)
        for word, n in words:
            kind = word % CLASSES
            if self.used[kind] < SLOTS:
                slots[word] = self.used[kind]
                self.seen[slots[word] * CLASSES + kind] = n
                self.used[kind] += 1
        self.ids = np.array(sorted([*slots, END]), np.int64)
        self.slots = np.array([slots.get(i, 0) for i in self.ids.tolist()], np.int64)

    def numbers(self, ids: np.ndarray) -> np.ndarray:
        """slot * CLASSES + class of each word and end."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return (np.where(self.ids[at] == ids, self.slots[at], 0) * CLASSES + ids % CLASSES).astype(np.uint16)


def _average(rows: pd.DataFrame) -> pd.DataFrame:
    n = rows["n"].sum()
    whole = sum(np.frombuffer(w, np.float32) * (k / max(n, 1)) for w, k in zip(rows["w"], rows["n"]))
    return pd.DataFrame({"part": rows["part"].iloc[:1], "w": [whole.astype(np.float32).tobytes()], "n": [n]})


def _learn(texts: DataFrame, frequent: Frequent) -> np.ndarray:
    """Weights averaged over tasks that each train on their part of all documents, ROUNDS times."""
    weights = ClassModel().flat
    for _ in range(ROUNDS):

        def train(batches: Iterator[pa.RecordBatch], start=weights) -> Iterator[pa.RecordBatch]:
            model, seen = ClassModel(start, frequent.used), 0
            for rows in batches:
                if len(rows):
                    own = frequent.numbers(word_ids(rows["text"])[0])
                    model.train(own)
                    seen += len(own)
            parts = [x.tobytes() for x in np.array_split(model.flat, PARTS)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(PARTS), pa.int32()), "w": parts, "n": [seen] * PARTS})

        schema = "part int, w binary, n long"
        rows = texts.mapInArrow(train, schema).groupBy("part").applyInPandas(_average, schema).collect()
        if not rows or not rows[0].n:
            break
        weights = np.concatenate([np.frombuffer(r.w, np.float32) for r in sorted(rows, key=lambda r: r.part)])
    return weights


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        words, n = np.unique(word_ids(rows["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words, "n": n})


def likelihoods(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all documents, learned from those that aren't held out.

    Both counts and recurrent weights cover every training document. A null or
    empty text is just its end. Rows that share a doc_id count as one document.
    `base_score` is the score under single-word counts alone.
    """
    texts = docs.select("doc_id", "text")
    learned = texts.filter(~held_out).select("text")
    counts = written_copy(learned.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("c")))
    kind = F.pmod("word", F.lit(CLASSES))
    top = counts.filter((F.col("c") >= FREQUENT) & (F.col("word") != END)).orderBy(F.desc("c"), "word").limit(CLASSES * SLOTS)
    frequent = Frequent([(r.word, r.c) for r in top.collect()])
    model = _learn(learned, frequent)
    # The network tells frequent words and ends apart; counts do so for the rest.
    named = docs.sparkSession.createDataFrame([(i,) for i in frequent.ids.tolist()], "word long")
    rest = counts.join(F.broadcast(named), "word", "left_anti")
    sizes = {r.kind: r.c + r.v for r in rest.groupBy(kind.alias("kind")).agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect()}
    total, different, ends = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == END, F.col("c"))), F.lit(0))).first()
    seen = frequent.seen.copy()
    seen[END] = ends

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, its frequent words and end, and one for each other word in it."""
        own = ClassModel(model, frequent.used)
        for rows in batches:
            if not len(rows):
                continue
            words, lengths = word_ids(rows["text"])
            numbers, starts = frequent.numbers(words), np.cumsum(lengths) - lengths
            local = (numbers >= CLASSES) | (numbers == END)
            ids = rows["doc_id"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids, "word": np.full(len(ids), END), "n": np.add.reduceat(local.astype(int), starts),
                "n_known": np.add.reduceat((seen > 0).astype(int)[numbers], starts),
                "log_counts": np.add.reduceat(np.log10(seen + 1)[numbers], starts),
                "state_score": own.scores(np.split(numbers, starts[1:]))})
            others = words[~local]
            none = np.zeros(len(others))
            found = pa.RecordBatch.from_pydict({
                "doc_id": np.repeat(ids, lengths)[~local], "word": others, "n": np.ones(len(others), int), "n_known": none.astype(int),
                "log_counts": none, "state_score": none})
            yield from (found.slice(k, ROWS_SENT) for k in range(0, len(found), ROWS_SENT))

    norms = F.array(*[F.lit(math.log10(sizes.get(k, 0) + 1)) for k in range(CLASSES)])
    n, log_count = F.col("n"), F.log10(F.coalesce("c", F.lit(0)) + 1)
    scored = texts.mapInArrow(score, "doc_id long, word long, n long, n_known long, log_counts double, state_score double")
    return scored.join(rest, "word", "left").groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"), F.sum(F.col("n_known") + F.when(F.col("c") > 0, n).otherwise(0)).alias("n_known"),
        F.sum(F.col("log_counts") + n * (log_count - math.log10(total + different + 1))).alias("base_score"),
        F.sum(F.col("state_score") + F.when(F.col("word") == END, 0.0).otherwise(
            n * (log_count - F.get(norms, kind.cast("int"))))).alias("score")).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability; a seventh of the ids is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return likelihoods(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out)
