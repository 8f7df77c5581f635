"""Speed radar: one alert for every report faster than the limit.

A single stage: scan, filter, project. The speed predicate reaches the
Parquet scan, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators.filters import filter_segment_set, filter_speed_above
from roadwatch.schema import CORRIDOR_END_SEG, CORRIDOR_START_SEG, SPEED_FINE_COLUMNS, SPEED_LIMIT_MPH
from roadwatch.sources.tables import position_reports

# Oracle text for DuckDB over a view named position_reports.
SPEED_FINES_SQL = """
SELECT time_s, vid, xway, seg, dir, spd
FROM position_reports
WHERE spd > 90
"""

SEGMENT_SET_REPORTS_SQL = """
SELECT time_s, vid, spd, xway, lane, dir, seg, pos
FROM position_reports
WHERE seg IN (52, 56)
"""


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Every report with ``spd > limit``, repeated reports each fined:
    time_s, vid, xway, seg, dir, spd copied from the report."""
    return filter_speed_above(reports, limit).select(*SPEED_FINE_COLUMNS)


def segment_set_reports(
    reports: DataFrame, segments: Iterable[int] = (CORRIDOR_START_SEG, CORRIDOR_END_SEG)
) -> DataFrame:
    """Reports in the given set of segments, all eight columns unchanged."""
    return filter_segment_set(reports, segments).select(
        "time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos"
    )


def speed_fines_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_fines(position_reports(spark, data_dir))


def segment_set_reports_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_set_reports(position_reports(spark, data_dir))
