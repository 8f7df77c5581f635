"""Average speed of a crossing between an entry and an exit report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schema import MPS_TO_KMH, MPS_TO_MPH


def metres_per_second(entry_time: Column, entry_pos: Column, exit_time: Column, exit_pos: Column) -> Column:
    """|exit_pos - entry_pos| / (exit_time - entry_time) as a double; null when
    no time elapsed. Positions are widened to 64 bits before subtracting."""
    elapsed = exit_time - entry_time
    distance = F.abs(exit_pos.cast("bigint") - entry_pos.cast("bigint"))
    return F.when(elapsed > 0, distance.cast("double") / elapsed.cast("double"))


def kmh(mps: Column) -> Column:
    return mps * F.lit(MPS_TO_KMH)


def mph(mps: Column) -> Column:
    return mps * F.lit(MPS_TO_MPH)
