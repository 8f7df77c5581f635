import random

import numpy as np
import pytest

from roadwatch.llm import similar


def _texts():
    """Families of edited copies, a passage that many texts share, very short and very long texts; all made up for the test."""
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    passage, out = words(40), [None, "", " \t", "One", "one", "one two", "same"] + ["x " * 30_000, "x " * 20_000]
    for n in (12, 30, 90, 200, 400):
        base = words(n)
        for edits in (0, 0, 1, 2, 3, 5, 8, 13):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(n)] = f"w{rng.randrange(3000)}"
            out.append(" ".join(copy + (passage if edits % 2 else [])))
    long = words(30_000)
    return out + [" ".join(long), " ".join(long[:-500]).upper(), " ".join(long[9_000:])]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, size, percent):
    texts = _texts()
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    least = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and least[i] != least[j]:
                low, high = sorted((least[i], least[j]))
                least = [low if c == high else c for c in least]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs, size, percent).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert 10 < len(set(least)) < len(texts) - 10


def test_connected_sets_match_all_pairs():
    rng = np.random.default_rng(3)
    base = [rng.integers(0, 400, n) for n in (20, 60, 60, 150)]
    sets = [np.unique(np.r_[b[rng.integers(0, 12) :], rng.integers(0, 400, rng.integers(0, 6))]) for b in base for _ in range(15)]
    known = [i if i % 7 else 0 for i in range(len(sets))]
    least = list(known)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 80 * (len(a) + len(b) - shared) and least[i] != least[j]:
                low, high = sorted((least[i], least[j]))
                least = [low if c == high else c for c in least]
    assert similar.connected_sets(sets, known, 80) == [least.index(c) for c in least]
    assert 3 < len(set(least)) < len(sets) - 10


def test_texts_meet_by_merging_at_any_size(spark):
    texts = spark.createDataFrame([(1, "a b c d"), (2, "A B C D")], "doc_id long, text string")
    meetings = spark.createDataFrame([(1, 1, 5), (2, 2, 5)], "doc_id long, known long, meeting long")
    links = similar._links(meetings, texts, 3, 90)
    assert [tuple(r) for r in links.collect()] == [(2, 1)]
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
