"""Benchmark passages in texts, against a search that aligns every passage everywhere. All texts are made up for the tests."""

import random
import time

import numpy as np

from roadwatch.llm.decontamination import PassageIndex, benchmark_matches


def fewest_edits(passage: bytes, text: bytes) -> int:
    """Edits between the passage and the part of the text most like it."""
    data = np.frombuffer(text, np.uint8)
    place = np.arange(len(data) + 1)
    row = np.zeros(len(data) + 1, np.int64)
    for byte in passage:
        step = row + 1
        step[1:] = np.minimum(step[1:], row[:-1] + (data != byte))
        row = np.minimum.accumulate(step - place) + place
    return int(row.min())


def plain_matches(items: list[tuple[int, str]], text: str) -> set[int]:
    index, found = PassageIndex(items), set()
    data = " ".join(text.lower().split()).encode()
    for k, (item_id, item) in enumerate(items):
        passage, (m, edits, _) = " ".join(item.lower().split()).encode(), index.bounds(k)
        if any(fewest_edits(passage[s : s + m], data) <= edits for s in range(len(passage) - m + 1)):
            found.add(item_id)
    return found


def test_same_items_as_a_plain_search():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcde", k=rng.randint(1, 9))) for _ in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(4, 24)))) for i in range(12)]
    hits = 0
    for case in range(30):
        part = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(part))
            part[at : at + rng.randint(0, 1)] = rng.choice(["", "x", " ", "\n\t "])
        text = " ".join([*rng.choices(words, k=20), "".join(part), *rng.choices(words, k=20)])
        expected = plain_matches(items, text)
        assert PassageIndex(items).matches(text) == expected, case
        hits += bool(expected)
    assert 5 < hits < 28


def test_long_monotonous_texts_take_seconds():
    items = [(1, "one" + " " * 200 + "two three four five"), (2, "a" * 60 + "b" * 60), (3, " \n ")]
    index, start = PassageIndex(items), time.perf_counter()
    assert index.matches(" " * 400_000) == set()
    assert index.matches("a" * 20_000) == set()
    assert index.matches("x " * 200_000 + "One two\n\nthree  four five") == {1}
    assert time.perf_counter() - start < 60


def test_short_stretches_lose_nothing(monkeypatch):
    items = [(1, "the quick brown fox jumps over the lazy dog while nobody is looking at the gate")]
    text = "over the lazy dog and " * 30 + items[0][1] + " over the lazy dog" * 30
    monkeypatch.setattr("roadwatch.llm.decontamination.HITS", 5)
    assert PassageIndex(items).matches(text) == {1}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "Say  it\nonce more, with feeling now", None), (2, " " * 500, "x")], "doc_id long, text string, item_ids string")
    items = spark.createDataFrame([(7, "say it once more, with feeling now"), (8, None), (9, " " * 300), (None, "say it")], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.item_ids) for r in benchmark_matches(docs, items).collect())
    assert got == [(0, [7]), (1, []), (1, []), (2, [])]
    assert [r.item_ids for r in benchmark_matches(docs.limit(1), items.limit(0)).collect()] == [[]]
