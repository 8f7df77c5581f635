"""Repair the order of speakers in conversations with the fewest edits.

A whole conversation is nothing, or a system turn or none and then pairs of a user
and an assistant turn. Turns can be kept, given to another speaker, deleted, or
inserted without text; the cheapest edits win.

Each conversation's turns come to one task, the last one first. For every point
of the pattern the task knows what it costs to finish from there, and carries that
over batches. Per turn it stores the best edit for each point, two bytes in all,
next to the turn itself; long conversations go to a file of the task. From the
first turn on, these notes give the edits in order.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

SPACES = " \t\n\v\f\r"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
# Bytes of one conversation held in memory before its turns go to a file.
HELD_BYTES = 16 << 20
OUTPUT_CHARS = 4 << 20

# Points of the pattern: nothing yet, after the system, after a user, after an assistant.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ROLE = ("user", "user", "assistant", "user")
_INSERTS_AT_END = (0, 2, 1, 0)
_EDITS = "DKR"


def _after(point: int) -> int:
    """The point after a turn of the only speaker who may be made up here."""
    return _NEXT[point][_ROLE[point][0]]


@lru_cache(maxsize=None)
def _before(rest: tuple, initial: str, fault: str | None) -> tuple[tuple, int]:
    """From the costs of finishing after a turn, those before it, and the best edits.

    `rest` has (cost, rank) for each point; ranks order equally cheap edits by their
    letters. An edit takes four bits for each point: inserts before the turn, then D, K or R.
    """
    extra = TRUNCATED_COST if fault == "truncated" else 0
    best = []
    for point in range(4):
        ways = []
        for inserts in range(3):
            edits = [("D", DELETE_COST, point)]
            if fault in (None, "truncated"):
                edits.append(("R", REROLE_COST + extra, _after(point)))
                if initial in _NEXT[point]:
                    edits.append(("K", extra, _NEXT[point][initial]))
            ways += [(inserts * INSERT_COST + cost + rest[then][0], "I" * inserts + edit, rest[then][1],
                      inserts * 4 + _EDITS.index(edit)) for edit, cost, then in edits]
            point = _after(point)
        best.append(min(ways))
    least = min(way[0] for way in best)
    ranks = sorted({way[1:3] for way in best})
    return (tuple((way[0] - least, ranks.index(way[1:3])) for way in best),
            sum(way[3] << 4 * point for point, way in enumerate(best)))


class _Conversation:
    """Turns of one conversation, added from the last to the first."""

    def __init__(self):
        self.rest = tuple((n * INSERT_COST, n) for n in _INSERTS_AT_END)
        self.turns, self.starts = SpooledTemporaryFile(max_size=HELD_BYTES), []

    def add(self, turns: list[tuple]) -> None:
        notes = []
        for _, role, _, fault in turns:
            self.rest, note = _before(self.rest, role[:1], fault)
            notes.append(note)
        self.starts.append(self.turns.tell())
        pickle.dump((turns, notes), self.turns)

    def repaired(self) -> Iterator[tuple]:
        """(turn, old_role, fault, edit, role, text) from the first turn on."""
        point = 0
        for start in reversed(self.starts):
            self.turns.seek(start)
            turns, notes = pickle.load(self.turns)
            for (turn, role, text, fault), note in zip(reversed(turns), reversed(notes)):
                inserts, edit = divmod(note >> 4 * point & 15, 4)
                for _ in range(inserts):
                    yield None, None, None, "I", _ROLE[point], ""
                    point = _after(point)
                edit, new = _EDITS[edit], role
                if edit == "R":
                    new, point = _ROLE[point], _after(point)
                elif edit == "K":
                    point = _NEXT[point][role[0]]
                yield turn, role, fault, edit, new, text
        for _ in range(_INSERTS_AT_END[point]):
            yield None, None, None, "I", _ROLE[point], ""
            point = _after(point)
        self.turns.close()


_REPAIRED = ["conv_id", "place", "turn", "old_role", "fault", "edit", "role", "text"]


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out, chars = [], 0

    def finished(conv_id: str | None, talk: _Conversation) -> Iterator[pd.DataFrame]:
        nonlocal out, chars
        for place, row in enumerate(talk.repaired()):
            out.append((conv_id, place, *row))
            chars += len(row[-1]) + 100
            if chars > OUTPUT_CHARS:
                yield pd.DataFrame(out, columns=_REPAIRED, dtype=object)
                out, chars = [], 0

    now, talk = None, None
    for rows in batches:
        turns = []
        for conv_id, *turn in zip(*(rows[c] for c in ("conv_id", "turn", "role", "text", "fault"))):
            if talk is None or conv_id != now:
                if talk:
                    talk.add(turns)
                    yield from finished(now, talk)
                now, talk, turns = conv_id, _Conversation(), []
            turns.append(tuple(turn))
        if turns:
            talk.add(turns)
    if talk:
        yield from finished(now, talk)
    if out:
        yield pd.DataFrame(out, columns=_REPAIRED, dtype=object)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its fault and edit, and inserted turns, in order of `place` within conv_id.

    Columns: conv_id, place, turn, old_role, fault (blank, duplicate, truncated or
    null), edit (K, R, D or I), role and text; deleted turns are listed too. Turns
    follow one another by (turn, role, text), those without a number first. A null
    role or text counts as one space, a null conv_id as a conversation of its own;
    repeated rows are duplicates. An empty table gives an empty one; other columns
    are left out. A conversation may be longer than a task's memory, a turn may not.
    """
    ids, numbers = turns.schema["conv_id"].dataType, turns.schema["turn"].dataType
    read = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(said == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))
    marked = read.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
    ordered = marked.sortWithinPartitions("conv_id", *[F.desc(c) for c in ("turn", "role", "text", "copy")])
    # Ids travel as text: a column of numbers with nulls would lose digits in pandas.
    repaired = ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault").mapInPandas(
        _repair, "conv_id string, place long, turn string, old_role string, fault string, edit string, role string, text string")
    return repaired.withColumn("conv_id", F.col("conv_id").cast(ids)).withColumn("turn", F.col("turn").cast(numbers))


_FAULTS = ("blank", "duplicate", "truncated")
_COSTS = {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}
_SUMMARY = ["conv_id", "gaps", *_FAULTS, "illegal", "cost", "audit", "repaired_sha256"]


class _Summary:
    def __init__(self):
        self.count = dict.fromkeys((*_FAULTS, "illegal", "cost", "turns"), 0)
        self.first = self.last = self.initial = None
        self.audit, self.text, self.kept = [], hashlib.sha256(), 0

    def add(self, turn, old_role, fault, edit, role, text) -> None:
        self.audit.append(edit)
        self.count["cost"] += _COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.text.update(("\n" * (self.kept > 0) + f"{role}:{text}").encode())
            self.kept += 1
        if edit == "I":
            return
        if fault:
            self.count[fault] += 1
        if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
            self.count["illegal"] += 1
        self.initial = old_role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last = turn if self.first is None else self.first, turn
            self.count["turns"] += 1

    def row(self, conv_id: str | None) -> tuple:
        gaps = 0 if self.first is None else int(self.last) - int(self.first) + 1 - self.count["turns"]
        return (conv_id, gaps, *(self.count[c] for c in (*_FAULTS, "illegal", "cost")), "".join(self.audit), self.text.hexdigest())


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    now, summary = None, None
    for rows in batches:
        out = []
        for conv_id, *turn in zip(*(rows[c] for c in ("conv_id", "turn", "old_role", "fault", "edit", "role", "text"))):
            if summary is None or conv_id != now:
                if summary:
                    out.append(summary.row(now))
                now, summary = conv_id, _Summary()
            summary.add(*turn)
        yield pd.DataFrame(out, columns=_SUMMARY)
    if summary:
        yield pd.DataFrame([summary.row(now)], columns=_SUMMARY)


def repair_summaries(turns: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults, speakers out of order, the edits with their cost, and a digest of the repaired text."""
    repaired = repair_conversations(turns)
    # The repaired turns of a conversation stand together and in order already.
    return repaired.withColumn("conv_id", F.col("conv_id").cast("string")).withColumn("turn", F.col("turn").cast("string")).mapInPandas(
        _summarise, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                    "audit string, repaired_sha256 string").withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
