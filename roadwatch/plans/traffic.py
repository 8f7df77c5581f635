"""The traffic picture: vehicles and speeds by segment and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schema import LINE_FIELDS
from roadwatch.sources.tables import position_reports

WINDOW_S = 300


def segment_traffic(reports: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Per highway, direction, segment and time window: reports, vehicles, stopped
    vehicles and the mean speed.

    Repeated rows count once. Reports are first reduced to one row for each vehicle,
    so all distinct counts come from one pass of plain sums.
    """
    place = ["xway", "dir", "seg", "window_start"]
    distinct = reports.select(*LINE_FIELDS).distinct().withColumn(
        "window_start", F.col("time_s") - F.pmod("time_s", F.lit(window_s)))
    vehicles = distinct.groupBy(*place, "vid").agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("spd") == 0).alias("stops"),
        F.sum("spd").alias("speed"), F.count("spd").alias("speeds"))
    return vehicles.groupBy(*place).agg(
        F.sum("reports").alias("reports"), F.count(F.lit(1)).alias("vehicles"), F.count_if(F.col("stops") > 0).alias("stopped_vehicles"),
        F.try_divide(F.sum("speed"), F.sum("speeds")).cast("double").alias("avg_spd"))


def segment_traffic_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_traffic(position_reports(spark, data_dir))


# DuckDB text over a view named position_reports.
SEGMENT_TRAFFIC_SQL = """
SELECT xway, dir, seg, CAST(floor(time_s / 300) * 300 AS BIGINT) AS window_start, count(*) AS reports,
       count(DISTINCT vid) AS vehicles, count(DISTINCT vid) FILTER (WHERE spd = 0) AS stopped_vehicles, avg(spd) AS avg_spd
FROM (SELECT DISTINCT * FROM position_reports) d GROUP BY ALL
"""
