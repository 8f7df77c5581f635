"""Periodic runs against a plain search for every period."""

import random
import re

import numpy as np

from roadwatch.llm import runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        k = 0
        while k + q < len(words):
            start = k
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            if k + q - start >= max(6, 4 * q):
                found.setdefault((start, k + q - start), q)
            k += k == start
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng, n):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 5, 50]))) for _ in range(n)]
    if n > 8 and rng.random() < 0.5:
        period, start = rng.randint(1, n // 4), rng.randrange(n // 2)
        for i in range(start, rng.randint(start, n)):
            words[i] = words[start + (i - start) % period]
    return words


def test_runs_of_any_sequence():
    rng = random.Random(1)
    for _ in range(1500):
        words = made_up_words(rng, rng.randrange(150))
        symbols = np.array([1000, *map(int, words), 1001])
        assert [(s - 1, n, q) for s, n, q in runs.find_runs(symbols, len(words)).tolist()] == plain_runs(words)


def test_common_lengths():
    rng = np.random.default_rng(2)
    symbols = np.concatenate([[7], np.tile(rng.integers(0, 2, 37), 9), rng.integers(0, 2, 300), [8]])
    i, j = rng.integers(0, len(symbols), (2, 2000))
    i, j = i[i != j], j[i != j]
    plain = [next(k for k in range(len(symbols)) if symbols[a + k] != symbols[b + k]) for a, b in zip(i, j)]
    assert runs.Grammar.of(symbols).common_length(i, j).tolist() == plain


def test_texts_keep_one_period(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a\u00a0b a\u00a0b", "one " * 200_000 + "end", "la la la la la", "la la\nla la\tla la"]
    texts += [" ".join(made_up_words(rng, rng.randrange(200))) for _ in range(200)]
    rows = [(i // 2 if i < 4 else i, t, "clash", 3) for i, t in enumerate(texts)] + [(None, "x " * 7, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, starts string, period int")
    got = sorted((r.doc_id is None, r.doc_id, [tuple(x) for x in r.runs], r.text) for r in runs.collapse_runs(table).collect())
    wanted = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = [(0, 200_000, 1)] if len(words) > 200_000 else plain_runs(words)
        gone = {k for s, n, q in found for k in range(s + q, s + n)}
        wanted.append((doc_id is None, doc_id, found, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert got == sorted(wanted)
    assert runs.run_digests(table.limit(0)).count() == 0


def test_most_repeated_run(spark):
    table = spark.createDataFrame([(1, "a b " * 4 + "x " * 9 + "y " * 9 + "end"), (2, "nothing")], "doc_id long, text string")
    first, second = sorted(runs.run_digests(table).collect())
    assert first[1:6] == (3, 8, 9, 1, 9000) and second[1:6] == (0, None, None, None, None)
