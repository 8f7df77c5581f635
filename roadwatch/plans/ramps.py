"""Origin-destination table: journeys from entry ramps to exit ramps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.schema import TRAJECTORY
from roadwatch.sources.tables import position_reports

ENTRY_LANE = 0
EXIT_LANE = 4


def mixed_trajectories(reports: DataFrame) -> DataFrame:
    """Trajectories seen at two positions in one second: several cars share the id.

    Reports are dealt out by second before they are grouped: most stand alone in
    theirs, and a scan that grouped them first would hold nearly all it reads.
    """
    seconds = reports.select(*TRAJECTORY, "time_s", "pos").repartition(*TRAJECTORY, "time_s").groupBy(*TRAJECTORY, "time_s").agg(F.min("pos").alias("low"), F.max("pos").alias("high"))
    return seconds.filter("low < high").select(*TRAJECTORY).distinct()


def origin_destination(reports: DataFrame) -> DataFrame:
    """Per highway, direction, entry and exit segment: journeys and how long they take.

    A journey is an exit-ramp report whose trajectory's ramp report before it lies on an
    entry ramp. Trajectories of several cars are left out first, so those that
    are put in order have one position a second at most.
    """
    ramps = reports.filter(F.col("lane").isin(ENTRY_LANE, EXIT_LANE)).select(*TRAJECTORY, "time_s", "lane", "pos", "seg").distinct()
    order = Window.partitionBy(*TRAJECTORY).orderBy("time_s", "lane", "pos", "seg")
    before = F.lag(F.struct("lane", "seg", "time_s")).over(order)
    journeys = ramps.join(mixed_trajectories(reports), list(TRAJECTORY), "left_anti").withColumn("entry", before).filter(
        (F.col("lane") == EXIT_LANE) & (F.col("entry.lane") == ENTRY_LANE))
    return journeys.select("xway", "dir", F.col("entry.seg").alias("from_seg"), F.col("seg").alias("to_seg"),
                           (F.col("time_s") - F.col("entry.time_s")).alias("took")).groupBy("xway", "dir", "from_seg", "to_seg").agg(
        F.count(F.lit(1)).alias("journeys"), F.min("took").alias("min_s"), F.median("took").alias("median_s"), F.max("took").alias("max_s"))


def origin_destination_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_destination(position_reports(spark, data_dir))


# DuckDB text over a view named position_reports.
ORIGIN_DESTINATION_SQL = """
WITH mixed AS (SELECT vid, xway, dir FROM position_reports GROUP BY vid, xway, dir, time_s HAVING count(DISTINCT pos) > 1),
r AS (
  SELECT *, lag(lane) OVER w AS from_lane, lag(seg) OVER w AS from_seg, lag(time_s) OVER w AS from_s
  FROM (SELECT DISTINCT vid, xway, dir, time_s, lane, pos, seg FROM position_reports WHERE lane IN (0, 4)) d
  WHERE (vid, xway, dir) NOT IN (SELECT (vid, xway, dir) FROM mixed)
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s, lane, pos, seg)
)
SELECT xway, dir, from_seg, seg AS to_seg, count(*) AS journeys, min(time_s - from_s) AS min_s,
       CAST(median(time_s - from_s) AS DOUBLE) AS median_s, max(time_s - from_s) AS max_s
FROM r WHERE lane = 4 AND from_lane = 0 GROUP BY ALL
"""
