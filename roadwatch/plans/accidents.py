"""Accident reporter and the stop analyses around it.

Within a trajectory, stopped reports (speed exactly 0) are ordered by
``(time_s, pos, seg)``. Every stopped report with at least three stopped
predecessors forms a frame with the three directly before it; a frame whose
four positions are equal is an accident alert. Moving reports and silences do
not break a run of stopped reports; a stopped report elsewhere does. A run of
``m`` equal-position stopped reports thus gives ``max(0, m - 3)`` alerts.

All of it runs on :mod:`roadwatch.operators.frames`, which orders reports per
(trajectory, time bucket) and stitches buckets together, so a hot trajectory
or a large group of copies never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.filters import filter_stopped
from roadwatch.operators.frames import DEFAULT_BUCKET_S, full_frames_at_one_position, position_runs, report_frames
from roadwatch.schema import ACCIDENT_COLUMNS, STOP_FRAME_REPORTS, TRAJECTORY
from roadwatch.sources.tables import position_reports


def _keep(reports: DataFrame) -> DataFrame:
    return reports.select(*TRAJECTORY, "time_s", "pos", "seg")


def accidents(reports: DataFrame, n: int = STOP_FRAME_REPORTS, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Alerts for every ``n`` successive stopped reports at one position:
    start_time, end_time, vid, xway, seg (of the last report), dir, pos."""
    stopped = _keep(filter_stopped(reports))
    return full_frames_at_one_position(stopped, TRAJECTORY, n, bucket_s).select(*ACCIDENT_COLUMNS)


def stationary_frames_any_speed(
    reports: DataFrame, n: int = STOP_FRAME_REPORTS, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """As :func:`accidents` but over every report whatever its speed, null included."""
    return full_frames_at_one_position(_keep(reports), TRAJECTORY, n, bucket_s).select(*ACCIDENT_COLUMNS)


def stop_count_frames(reports: DataFrame, n: int = STOP_FRAME_REPORTS, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """For every stopped report, the frame of its trajectory's last ``n``
    stopped reports: frame_size, frame_start and whether all share its position."""
    stopped = _keep(filter_stopped(reports))
    return report_frames(stopped, TRAJECTORY, n, bucket_s).select(
        *TRAJECTORY,
        "time_s",
        "pos",
        "seg",
        F.col("frame_size").cast("int").alias("frame_size"),
        "frame_start",
        "frame_same_pos",
    )


def stop_episodes(reports: DataFrame, n: int = STOP_FRAME_REPORTS, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Maximal runs of a trajectory's stopped reports at one position that hold
    at least ``n`` reports, with the number of alerts each gives."""
    runs = position_runs(_keep(filter_stopped(reports)), TRAJECTORY, bucket_s)
    return runs.filter(F.col("n_reports") >= n).select(
        *TRAJECTORY,
        "pos",
        "start_time",
        "end_time",
        "n_reports",
        (F.col("n_reports") - (n - 1)).alias("alerts"),
    )


def accidents_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return accidents(position_reports(spark, data_dir))


def stationary_frames_any_speed_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stationary_frames_any_speed(position_reports(spark, data_dir))


def stop_count_frames_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_count_frames(position_reports(spark, data_dir))


def stop_episodes_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_episodes(position_reports(spark, data_dir))


# Oracle texts for DuckDB over a view named position_reports. Frames are
# checked here by comparing a report's position with its lags 1, 2 and 3.
_STOPPED_LAGS_CTE = """
WITH z AS (
  SELECT vid, xway, dir, time_s, pos, seg,
         lag(pos, 1) OVER w AS p1, lag(pos, 2) OVER w AS p2, lag(pos, 3) OVER w AS p3,
         lag(time_s, 3) OVER w AS t3, lag(time_s, 2) OVER w AS t2, lag(time_s, 1) OVER w AS t1,
         row_number() OVER w AS n
  FROM position_reports WHERE {where}
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, pos, seg)
)
"""

ACCIDENTS_SQL = _STOPPED_LAGS_CTE.format(where="spd = 0") + """
SELECT t3 AS start_time, time_s AS end_time, vid, xway, seg, dir, pos
FROM z WHERE p1 = pos AND p2 = pos AND p3 = pos
"""

STATIONARY_FRAMES_ANY_SPEED_SQL = _STOPPED_LAGS_CTE.format(where="TRUE") + """
SELECT t3 AS start_time, time_s AS end_time, vid, xway, seg, dir, pos
FROM z WHERE p1 = pos AND p2 = pos AND p3 = pos
"""

STOP_COUNT_FRAMES_SQL = _STOPPED_LAGS_CTE.format(where="spd = 0") + """
SELECT vid, xway, dir, time_s, pos, seg,
       CAST(least(n, 4) AS INTEGER) AS frame_size,
       CASE WHEN n >= 4 THEN t3 WHEN n = 3 THEN t2 WHEN n = 2 THEN t1 ELSE time_s END AS frame_start,
       (n < 2 OR p1 = pos) AND (n < 3 OR p2 = pos) AND (n < 4 OR p3 = pos) AS frame_same_pos
FROM z
"""

STOP_EPISODES_SQL = """
WITH z AS (
  SELECT vid, xway, dir, time_s, pos, seg,
         CASE WHEN lag(pos) OVER w IS DISTINCT FROM pos THEN 1 ELSE 0 END AS brk,
         row_number() OVER w AS n
  FROM position_reports WHERE spd = 0
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, pos, seg)
), e AS (
  SELECT *, sum(brk) OVER (PARTITION BY vid, xway, dir ORDER BY n) AS eid FROM z
)
SELECT vid, xway, dir, any_value(pos) AS pos, min(time_s) AS start_time, max(time_s) AS end_time,
       count(*) AS n_reports, count(*) - 3 AS alerts
FROM e GROUP BY vid, xway, dir, eid
HAVING count(*) >= 4
"""
