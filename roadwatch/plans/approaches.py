"""Who drove up to a stopped vehicle from behind while it stood there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.plans.accidents import STOP_EPISODES_SQL, stop_episodes
from roadwatch.session import reliable_copy
from roadwatch.sources.tables import position_reports

REACH_M = 5280
# Stops and reports meet in cells of time and place. A stop uses the finest of these
# spans that cuts it into few cells; each span is eight times as long as the one before.
SHORTEST_SPAN_S = 300
SPANS = [SHORTEST_SPAN_S * 8**k for k in range(12)]


def _span(duration: Column) -> Column:
    span = F.lit(SPANS[-1])
    for s in reversed(SPANS[:-1]):
        span = F.when(duration <= 8 * s, F.lit(s)).otherwise(span)
    return span.cast("bigint")


def accident_approaches(reports: DataFrame, reach_m: int = REACH_M) -> DataFrame:
    """One row per stop and vehicle that came within ``reach_m`` metres behind it
    during the stop: stopped_vid, xway, dir, pos, start_time, vid, first_time,
    last_time and nearest_m.

    A stop is listed in every cell it covers, at most nine spans by two stretches
    of ``reach_m``, and a report in its own, so both meet by equality. A long stop
    spreads over as many tasks as it has cells.
    """
    stops = stop_episodes(reports).withColumn("span", _span(F.col("end_time") - F.col("start_time")))
    stops = reliable_copy(stops)
    spans = [r.span for r in stops.select("span").distinct().collect()]  # twelve at most

    behind = F.when(F.col("dir") == 0, -reach_m).otherwise(reach_m)
    cells = F.array_distinct(F.array(F.floor(F.col("pos") / reach_m), F.floor((F.col("pos") + behind) / reach_m)))
    listed = stops.select(
        F.col("vid").alias("stopped_vid"), "xway", "dir", F.col("pos").alias("stop_pos"), "start_time", "end_time", "span",
        F.explode(cells).alias("cell"),
    ).withColumn("part", F.explode(F.sequence(F.floor(F.col("start_time") / F.col("span")), F.floor(F.col("end_time") / F.col("span")))))
    moving = reports.select("vid", "xway", "dir", "time_s", "pos", F.floor(F.col("pos") / reach_m).alias("cell"),
                            F.explode(F.array([F.lit(s).cast("bigint") for s in spans]).cast("array<bigint>")).alias("span"))
    moving = moving.withColumn("part", F.floor(F.col("time_s") / F.col("span")))

    distance = F.when(F.col("dir") == 0, F.col("stop_pos") - F.col("pos")).otherwise(F.col("pos") - F.col("stop_pos"))
    met = moving.join(listed, ["xway", "dir", "span", "part", "cell"]).withColumn("distance", distance).filter(
        (F.col("vid") != F.col("stopped_vid")) & F.col("distance").between(0, reach_m)
        & F.col("time_s").between(F.col("start_time"), F.col("end_time")))
    return met.groupBy("stopped_vid", "xway", "dir", F.col("stop_pos").alias("pos"), "start_time", "vid").agg(
        F.min("time_s").alias("first_time"), F.max("time_s").alias("last_time"), F.min("distance").alias("nearest_m"))


def accident_approaches_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return accident_approaches(position_reports(spark, data_dir))


# DuckDB text over a view named position_reports.
ACCIDENT_APPROACHES_SQL = f"""
WITH stops AS ({STOP_EPISODES_SQL}), met AS (
  SELECT s.vid AS stopped_vid, s.xway, s.dir, s.pos, s.start_time, r.vid, r.time_s,
         CASE WHEN s.dir = 0 THEN s.pos - r.pos ELSE r.pos - s.pos END AS distance
  FROM stops s JOIN position_reports r
    ON r.xway = s.xway AND r.dir = s.dir AND r.vid <> s.vid AND r.time_s BETWEEN s.start_time AND s.end_time
)
SELECT stopped_vid, xway, dir, pos, start_time, vid, min(time_s) AS first_time, max(time_s) AS last_time,
       min(distance) AS nearest_m
FROM met WHERE distance BETWEEN 0 AND 5280 GROUP BY ALL
"""
