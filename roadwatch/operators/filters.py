"""Row filters of the detectors. All are plain predicates that Catalyst
pushes into the Parquet scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_speed_above(reports: DataFrame, limit: int) -> DataFrame:
    """Reports strictly faster than ``limit``; a null speed never qualifies."""
    return reports.filter(F.col("spd") > F.lit(limit))


def filter_segment_range(reports: DataFrame, lo: int, hi: int) -> DataFrame:
    """Reports whose segment lies in ``lo..hi`` (both included)."""
    return reports.filter(F.col("seg").between(lo, hi))


def filter_segment_set(reports: DataFrame, segments: Iterable[int]) -> DataFrame:
    """Reports whose segment is one of ``segments``."""
    return reports.filter(F.col("seg").isin([int(s) for s in segments]))


def filter_stopped(reports: DataFrame) -> DataFrame:
    """Reports with speed exactly 0; a null speed is not 0."""
    return reports.filter(F.col("spd") == F.lit(0))
