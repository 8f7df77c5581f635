"""Column expressions that type one raw feed line.

A line is split at every comma (quotes protect nothing) after trailing empty
fields are dropped, and must give exactly eight fields in the order
``time_s, vid, spd, xway, lane, dir, seg, pos``. Numeric fields must be an
optional sign followed by ASCII digits and must fit their type; ``time_s`` is
further bounded by 10^11 in absolute value so that it always converts to a
timestamp. ``vid`` and ``xway`` are kept verbatim, and any non-zero direction
means westbound (1). Everything is a JVM-side expression, so parsing stays in
whole-stage code generation and runs wherever the lines are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reject reasons, in the order the checks are made.
REASON_FIELDS = "fields"
REASON_NUMBER = "number"
REASON_RANGE = "range"

MAX_ABS_TIME_S = 10**11

_NUMBER = r"\A[+-]?[0-9]+\z"
_TRAILING_EMPTY_FIELDS = r",+\z"

# (field, index in the line, Spark type) of every numeric field.
_NUMERIC_FIELDS = (
    ("time_s", 0, "bigint"),
    ("spd", 2, "int"),
    ("lane", 4, "smallint"),
    ("dir", 5, "int"),
    ("seg", 6, "int"),
    ("pos", 7, "int"),
)


def split_fields(value: Column) -> Column:
    """Fields of a line: split at every comma, trailing empty fields dropped."""
    return F.split(F.regexp_replace(value, _TRAILING_EMPTY_FIELDS, ""), ",", -1)


def cast_columns(fields: Column) -> dict[str, Column]:
    """Each numeric field cast to its type; null when it does not fit."""
    return {name: F.get(fields, idx).try_cast(t) for name, idx, t in _NUMERIC_FIELDS}


def reason_column(fields: Column, cast: dict[str, Column]) -> Column:
    """The first failing check of a split line ('fields', 'number', 'range'),
    or null when it parses. ``cast`` holds the :func:`cast_columns` values."""
    n_ok = F.size(fields) == 8
    numbers_ok = F.lit(True)
    for name, idx, _ in _NUMERIC_FIELDS:
        numbers_ok = numbers_ok & F.coalesce(F.get(fields, idx).rlike(_NUMBER), F.lit(False))
    range_ok = F.lit(True)
    for name, _, _ in _NUMERIC_FIELDS:
        range_ok = range_ok & cast[name].isNotNull()
    range_ok = range_ok & cast["time_s"].between(-MAX_ABS_TIME_S, MAX_ABS_TIME_S)
    return (
        F.when(~n_ok, F.lit(REASON_FIELDS))
        .when(~numbers_ok, F.lit(REASON_NUMBER))
        .when(~range_ok, F.lit(REASON_RANGE))
    )


def typed_columns(fields: Column, cast: dict[str, Column], reason: Column) -> dict[str, Column]:
    """The eight report fields of a split line, null when it was rejected."""
    ok = reason.isNull()
    return {
        "time_s": F.when(ok, cast["time_s"]),
        "vid": F.when(ok, F.get(fields, 1)),
        "spd": F.when(ok, cast["spd"]),
        "xway": F.when(ok, F.get(fields, 3)),
        "lane": F.when(ok, cast["lane"]),
        "dir": F.when(ok, F.when(cast["dir"] == 0, F.lit(0)).otherwise(F.lit(1))),
        "seg": F.when(ok, cast["seg"]),
        "pos": F.when(ok, cast["pos"]),
    }
