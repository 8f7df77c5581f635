"""Gap sessions: split each key's reports where the next report comes too late.

A session of a key is a maximal set of its reports in which, ordered by time,
no two neighbours are more than ``gap_s`` seconds apart. Only the set of
distinct report times of a key decides where sessions split, which the plan
exploits to stay safe on skewed keys (one key may hold a large share of all
rows, as vehicle id "0" does in real feeds):

1. Rows are first reduced to one row per key and second, with every measure
   pre-aggregated. This aggregation partially combines on the map side and
   shuffles on (key, second), so a hot key spreads over all tasks.
2. Distinct seconds are cut into fixed event-time buckets; a window per
   (key, bucket) finds the local session starts. A window partition never
   holds more than ``bucket_s`` rows, whatever the data volume.
3. A bucket's first local session may continue the previous non-empty
   bucket's last one. That is resolved by a window per key over local
   sessions -- at most one per bucket plus one per real session start, so
   bounded by the key's time span, not its rows -- and local sessions are
   merged into whole sessions by a final aggregate. Every stage consumes the
   one before it once, so the reports are scanned once.

A measure is given twice: as an aggregate over reports, and as an aggregate
that merges its own partial values (from disjoint sets of seconds) into one.
Measures are kept to fixed-width types so every step is a hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_BUCKET_S = 3600

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Measure:
    """A per-session value: ``first`` aggregates reports, ``again`` merges
    partial values of the measure (referenced by ``name``) and of others, taken
    from disjoint sets of seconds. ``meet`` merges values whose seconds may be shared."""

    name: str
    first_agg: Column
    again_agg: Column
    meet_agg: Column | None = None

    def first(self) -> Column:
        return self.first_agg.alias(self.name)

    def again(self) -> Column:
        return self.again_agg.alias(self.name)

    def meet(self) -> Column:
        return (self.again_agg if self.meet_agg is None else self.meet_agg).alias(self.name)


def simple(name: str, value: Column, merge: str) -> Measure:
    """A measure merged the same way at every level: ``sum``, ``min`` or ``max``
    (``max`` of booleans is a logical or)."""
    return Measure(name, _MERGE[merge](value), _MERGE[merge](F.col(name)))


def extreme_point(time_name: str, pos_name: str, where: Column, earliest: bool) -> list[Measure]:
    """Time and position of the earliest (or latest) report satisfying
    ``where``; on a time tie the lowest (or highest) position."""
    t, p = F.col("time_s"), F.col("pos")
    point = F.when(F.col(time_name).isNotNull(), F.struct(time_name, pos_name))
    if earliest:
        return [
            Measure(time_name, F.min(F.when(where, t)), F.min(time_name)),
            Measure(pos_name, F.min(F.when(where, p)), F.min_by(pos_name, time_name), F.min(point)[pos_name]),
        ]
    return [
        Measure(time_name, F.max(F.when(where, t)), F.max(time_name)),
        Measure(pos_name, F.max(F.when(where, p)), F.max_by(pos_name, time_name), F.max(point)[pos_name]),
    ]


def gap_sessions(
    reports: DataFrame,
    keys: Sequence[str],
    gap_s: int,
    measures: Sequence[Measure] = (),
    time_col: str = "time_s",
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """One row per session: ``keys``, ``start_time``, ``end_time`` and measures.

    Reports exactly ``gap_s`` apart share a session; ``gap_s + 1`` splits it.
    """
    if bucket_s < 1:
        raise ValueError("bucket_s must be positive")
    keys = list(keys)
    kb = keys + ["_b"]

    per_second = reports.groupBy(*keys, F.col(time_col).alias("_t")).agg(*[m.first() for m in measures])
    per_second = per_second.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_s)))

    w = Window.partitionBy(*kb).orderBy("_t")
    prev = F.lag("_t").over(w)
    marked = per_second.withColumn("_prev", prev).withColumn(
        "_ls",
        F.max(
            F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_s), F.col("_t"))
        ).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    local = marked.groupBy(*kb, "_ls").agg(F.max("_t").alias("_last"), *[m.again() for m in measures])

    # One row per local session, ordered per key. A bucket's first local
    # session continues the previous one when the silence is short enough;
    # every other local start is a true start. Session starts then carry
    # forward as a running maximum.
    wk = Window.partitionBy(*keys).orderBy("_b", "_ls")
    first_in_bucket = F.lag("_b").over(wk).isNull() | (F.lag("_b").over(wk) != F.col("_b"))
    prev_last = F.lag("_last").over(wk)
    true_start = ~first_in_bucket | prev_last.isNull() | (F.col("_ls") - prev_last > gap_s)
    starts = local.withColumn("_true", true_start).withColumn(
        "_start",
        F.max(F.when(F.col("_true"), F.col("_ls"))).over(
            wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    sessions = starts.groupBy(*keys, "_start").agg(
        F.max("_last").alias("end_time"), *[m.again() for m in measures]
    )
    return sessions.withColumnRenamed("_start", "start_time")


def second_sessions(reports: DataFrame, keys: Sequence[str], measures: Sequence[Measure], time_col: str = "time_s") -> DataFrame:
    """One session for every key and second with reports, to be joined by :func:`merge_sessions`."""
    t = F.col(time_col)
    return reports.groupBy(*keys, t.alias("start_time")).agg(F.min(t).alias("end_time"), *[m.first() for m in measures])


def merge_sessions(sessions: DataFrame, keys: Sequence[str], gap_s: int, measures: Sequence[Measure]) -> DataFrame:
    """Join sessions of a key that lie at most ``gap_s`` apart or overlap.

    Takes and returns the rows of :func:`gap_sessions`: sessions found in
    different sets of reports become those of all the reports together.
    """
    order = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    reached = F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("start_time") - reached > gap_s), F.col("start_time"))
    marked = sessions.withColumn("_begins", begins)
    marked = marked.withColumn("_start", F.max("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = marked.groupBy(*keys, "_start").agg(F.max("end_time").alias("_end"), *[m.meet() for m in measures])
    return merged.select(*keys, F.col("_start").alias("start_time"), F.col("_end").alias("end_time"), *[m.name for m in measures])
