"""Conversation repair against a plain search for the cheapest edits."""

import hashlib
import random
from functools import lru_cache

import pytest

from roadwatch.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, cost int, place string"
SPACES = " \t\n\v\f\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def faults(turns):
    """(role, text, fault) in order; turns are (turn, role, text)."""
    seen, out = set(), []
    for _, role, text in turns:
        said = text.rstrip(SPACES)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(rows):
    """(cost, edits, repaired turns), tried one by one."""

    @lru_cache(maxsize=None)
    def best(i, last, inserts):
        role = "assistant" if last == "u" else "user"
        ways = []
        if i == len(rows) and last in ("", "a"):
            ways.append((0, "", ()))
        if inserts < 2:
            cost, edits, text = best(i, role[0], inserts + 1)
            ways.append((cost + 5, "I" + edits, (role + ":",) + text))
        if i < len(rows):
            old, text, fault = rows[i]
            cost, edits, rest = best(i + 1, last, 0)
            ways.append((cost + 2, "D" + edits, rest))
            if fault in (None, "truncated"):
                for edit, new, price in (("K", old, 0), ("R", role, 1)):
                    if (last, new[:1]) in NEXT:
                        cost, edits, rest = best(i + 1, new[0], 0)
                        ways.append((cost + price + 5 * (fault == "truncated"), edit + edits, (f"{new}:{text}",) + rest))
        return min(ways, default=(10**9, "", ()))

    return best(0, "", 0)


def made_up_conversations():
    """Short conversations made up for the test, with faults of every kind."""
    rng, rows = random.Random(3), []
    for conv in range(300):
        for turn in range(rng.randrange(9)):
            role = rng.choice(["user", "assistant", "system", "tool", None, ("user", "assistant")[turn % 2]])
            text = rng.choice([f"Turn {turn}.", f"turn {turn}", "Yes.", "Yes.", "", None, " \n", "é! ", "\u00a0"])
            rows.append((conv, None if rng.random() < 0.1 else turn * 2 // 3, role, text, 7, "clash"))
    return rows + [(None, 1, "user", "Hi.", 7, None), (None, 2, "assistant", "Hi!", 7, None)]


def test_cheapest_edits_match_a_plain_search(spark):
    talks = {}
    for conv, turn, role, text, *_ in (rows := made_up_conversations()):
        talks.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    got = {r.conv_id: r for r in repair.repair_summaries(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == talks.keys()
    for conv, turns in talks.items():
        turns.sort(key=lambda t: (t[0] is not None, t))
        rows = faults(turns)
        cost, edits, text = cheapest(tuple(rows))
        numbers = {t for t, _, _ in turns if t is not None}
        kinds = [f for _, _, f in rows]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
        assert tuple(got[conv])[1:] == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(text).encode()).hexdigest())


def test_long_conversation_goes_through_a_file(spark):
    n = 30_001
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}. " + "x" * 1000 + ".") for t in range(n)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = repair.repair_summaries(table).collect()[0]
    text = "\n".join(f"{role}:{text}" for _, _, role, text in rows[:-1])
    # The last question has no answer and goes.
    assert (found.cost, found.audit) == (2, "K" * (n - 1) + "D")
    assert found.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repaired_turns_and_empty_table(spark):
    # A conversation made up for the test: two users in a row, nobody answers at the end.
    rows = [(5, 0, "system", "Be brief."), (5, 1, "assistant", "Hello?"), (5, 2, "assistant", "Hi.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = [(r.place, r.turn, r.old_role, r.edit, r.role, r.text) for r in repair.repair_conversations(table).collect()]
    assert got == [(0, 0, "system", "K", "system", "Be brief."), (1, 1, "assistant", "R", "user", "Hello?"), (2, 2, "assistant", "K", "assistant", "Hi.")]
    assert repair.repair_summaries(table.limit(0)).count() == 0


@pytest.mark.parametrize("kinds", ["su", "ua", "a"])
def test_whole_pattern_is_reached(kinds):
    rows = tuple(({"s": "system", "u": "user", "a": "assistant"}[k], f"{i}.", None) for i, k in enumerate(kinds))
    talk = repair._Conversation()
    talk.add([(None, role, text, fault) for role, text, fault in reversed(rows)])
    assert "".join(edit for _, _, _, edit, _, _ in talk.repaired()) == cheapest(rows)[1]
