"""Score toxicity on text restored from disguised spelling.

A disguised word is a lattice of letters: signs stand for letters they resemble,
letters may be spaced out or repeated. The path that a character model of plain
words likes best is the restored word. Words and word beginnings that labelled
toxic documents favour then make the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.llm.tables import written_copy

# Letters that a sign may stand for.
SIGNS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SLICE_ROWS = 500
LEAST_DOCS = 4
LEAST_WEIGHT = 3.0
_SPACED = re.compile(r"(?<!\w)(?:[^\W_][ .\-_*]){2,}[^\W_](?!\w)")
# Tried at the beginning of a token only, so that time grows with its length.
_ODD = re.compile(r"(?<!\S)(?:(?=\S*[^\W\d_])\S*[013457@$!|+]\S*|\S*(\w)\1\1\S*)")
_WORD = re.compile(r"[^\W\d_]+")


def letter_pairs(texts: Iterable[str | None]) -> Counter:
    """How often each two characters follow each other in words; a space stands before and after a word."""
    words: Counter = Counter()
    for text in texts:
        words.update(_WORD.findall((text or "").lower()))
    pairs: Counter = Counter()
    for word, n in words.items():
        for pair in map("".join, zip(f" {word}", f"{word} ")):
            pairs[pair] += n
    return pairs


class Restorer:
    """Viterbi decoding under a character-pair model."""

    def __init__(self, pairs: dict[str, float]):
        self.pairs = pairs
        self.word = lru_cache(100_000)(self._word)

    @classmethod
    def learn(cls, texts: list[str]) -> "Restorer":
        counts = letter_pairs(texts)
        first: Counter = Counter()
        for pair, n in counts.items():
            first[pair[0]] += n
        return cls({p: math.log((n + 0.1) / (first[p[0]] + 10)) for p, n in counts.items()})

    def _word(self, token: str) -> str:
        token = token.strip(".,;:!?\"'()")
        paths: dict = {" ": (0.0, None)}  # by last letter: the best score, and the letters with those before them
        for run in re.finditer(r"(.)\1*", token):
            letters = SIGNS.get(run[1], run[1])
            after: dict = {}
            for last, (score, before) in paths.items():
                for letter in letters:
                    for times in (1, 2) if len(run[0]) > 2 else (len(run[0]),):
                        cost = score + self.pairs.get(last + letter, -9.0) + (times - 1) * self.pairs.get(letter * 2, -9.0)
                        if letter not in after or cost > after[letter][0]:
                            after[letter] = (cost, (letter * times, before))
            paths = after
        _, path = max(((s + self.pairs.get(c + " ", -9.0), c) for c, (s, _) in paths.items()))
        path, restored = paths[path][1], []
        while path:
            restored.append(path[0])
            path = path[1]
        return "".join(reversed(restored))

    def text(self, text: str) -> str:
        text = _SPACED.sub(lambda m: re.sub(r"[ .\-_*]", "", m[0]), text.lower())
        return _ODD.sub(lambda m: self.word(m[0]), text)


def features(text: str | None, restorer: Restorer) -> set[str]:
    """Restored words, and beginnings of four and five letters marked with ^."""
    words = set(_WORD.findall(restorer.text(text or "")))
    return words | {"^" + w[:n] for w in words for n in (4, 5) if len(w) > n}


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of docs, learning from labels (doc_id, toxic).

    Null and empty texts get the score of a text without any telling word. Spelling and
    words are learnt from all labelled documents. Time grows with the length of a
    text. Other columns are left out, repeated rows are scored alike.
    """
    # Merged at any size: what moves then grows with the input, and no task holds all labels.
    chosen = labels.filter("toxic is not null").select("doc_id", "toxic").distinct().hint("merge")
    texts = docs.select("doc_id", "text")
    known = texts.join(chosen, "doc_id")

    def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            pairs = letter_pairs(rows["text"])
            yield pd.DataFrame({"pair": pd.Series(list(pairs), dtype=object), "n": pd.Series(list(pairs.values()), dtype="int64")})

    # Written down, which frees the shuffled texts before the next step starts.
    pairs = written_copy(texts.join(chosen.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").select("text").mapInPandas(
        count_pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    first = F.substring("pair", 1, 1).alias("first")
    # Only pairs with a letter that a sign may stand for can tell two readings of a word apart.
    telling = pairs.select("pair", "n", first).join(pairs.groupBy(first).agg(F.sum("n").alias("whole")), "first").filter(
        F.col("pair").rlike(f"[{''.join(SIGNS.values())}]"))
    restorer_pairs = {r.pair: r.p for r in telling.select("pair", F.log((F.col("n") + 0.1) / (F.col("whole") + 10)).alias("p")).collect()}

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(restorer_pairs)
        for rows in batches:
            for k in range(0, len(rows), SLICE_ROWS):
                part = rows[k : k + SLICE_ROWS]
                found = Counter((word, int(toxic)) for text, toxic in zip(part["text"], part["toxic"]) for word in features(text, restorer))
                yield pd.DataFrame({"word": pd.Series([w for w, _ in found], dtype=object), "toxic": pd.Series([t for _, t in found], dtype="int32"),
                                    "n": pd.Series(list(found.values()), dtype="int64")})

    totals = known.agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).first()
    odds = F.log((F.col("bad") + 0.5) / (totals.bad + 1)) - F.log((F.col("good") + 0.5) / (totals.good + 1))
    lexicon = known.select("text", "toxic").mapInPandas(spell, "word string, toxic int, n long").groupBy("word").agg(
        *[F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(name) for k, name in ((1, "bad"), (0, "good"))])
    lexicon = written_copy(lexicon).filter(F.col("bad") >= LEAST_DOCS).withColumn("weight", odds).filter(F.col("weight") >= LEAST_WEIGHT)
    weights = {r.word: r.weight for r in lexicon.collect()}
    start = math.log((totals.bad + 1) / (totals.good + 1)) - 2

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(restorer_pairs)
        for rows in batches:
            sums = [start + sum(weights.get(w, 0.0) for w in features(t, restorer)) for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": [1 / (1 + math.exp(-min(s, 30.0))) for s in sums]})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and prediction of every document; a fifth of the ids is held out of learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out).select("doc_id", "toxic")
    scores = toxicity_scores(docs, labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
