"""Congestion tolls: what a vehicle pays for the segment it enters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.operators.frames import DEFAULT_BUCKET_S
from roadwatch.plans.accidents import ACCIDENTS_SQL, accidents
from roadwatch.plans.traffic import SEGMENT_TRAFFIC_SQL, WINDOW_S, segment_traffic
from roadwatch.schema import TRAJECTORY
from roadwatch.sources.tables import position_reports

FREE_SPEED_MPH = 40
SEGMENTS_AHEAD = 4


def segment_entries(reports: DataFrame, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Reports that are their trajectory's first or lie in another segment than the one before.

    Reports are ordered within time buckets; only the first and last of each
    bucket are ordered per trajectory, to find what comes before the first.
    """
    columns = [*TRAJECTORY, "time_s", "pos", "seg"]
    order = ["time_s", "pos", "seg"]
    inside = Window.partitionBy(*TRAJECTORY, "_bucket").orderBy(*order)
    placed = reports.select(*columns).distinct().withColumn("_bucket", F.floor(F.col("time_s") / F.lit(bucket_s))).withColumns({
        "_before": F.lag("seg").over(inside), "_last": F.lead("seg").over(inside).isNull()})
    opens = F.col("_before").isNull()
    across = F.lag("seg").over(Window.partitionBy(*TRAJECTORY).orderBy(*order))
    first = placed.filter(opens | F.col("_last")).withColumn("_across", across).filter(opens)
    return placed.filter(F.col("_before") != F.col("seg")).select(columns).unionByName(
        first.filter(~F.col("_across").eqNullSafe(F.col("seg"))).select(columns))


def accidents_ahead(alerts: DataFrame, window_s: int = WINDOW_S, segments: int = SEGMENTS_AHEAD) -> DataFrame:
    """(xway, dir, seg, window_start), each once: an accident lay up to `segments` further on during that window."""
    place = ["xway", "dir", "seg"]
    back = F.explode(F.sequence(F.lit(0), F.lit(segments)))
    spans = alerts.select("xway", "dir", "seg", back.alias("back"), F.floor(F.col("start_time") / window_s).alias("first"),
                          F.floor(F.col("end_time") / window_s).alias("last")).withColumn(
        "seg", F.when(F.col("dir") == 0, F.col("seg") - F.col("back")).otherwise(F.col("seg") + F.col("back")))
    spans = spans.groupBy(*place, "first").agg(F.max("last").alias("last"))
    # Every span ends where the next one begins, so long accidents at one place don't repeat windows.
    order = Window.partitionBy(*place).orderBy("first")
    until = F.least(F.max("last").over(order), F.lead("first").over(order) - 1)
    step = F.lit(window_s).cast("bigint")
    return spans.withColumn("until", until).select(
        *place, F.explode(F.sequence(F.col("first") * step, F.col("until") * step, step)).alias("window_start"))


def congestion_tolls(reports: DataFrame, free_speed: int = FREE_SPEED_MPH, window_s: int = WINDOW_S) -> DataFrame:
    """Per entry into a segment: the vehicles and mean speed there in the time window before, and the toll.

    The toll is the number of vehicles where they drove slower than `free_speed`
    and no accident lay ahead, else nothing.
    """
    place = ["xway", "dir", "seg", "window_start"]
    entries = segment_entries(reports).withColumn("window_start", F.col("time_s") - F.pmod("time_s", F.lit(window_s)) - window_s)
    traffic = segment_traffic(reports, window_s).select(*place, "vehicles", "avg_spd")
    blocked = accidents_ahead(accidents(reports), window_s).withColumn("blocked", F.lit(True))
    due = (F.col("avg_spd") < free_speed) & F.col("blocked").isNull()
    return entries.join(traffic.join(blocked, place, "left"), place, "left").select(
        *TRAJECTORY, "time_s", "pos", "seg", F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles"), "avg_spd",
        F.when(due, F.col("vehicles")).otherwise(0).cast("bigint").alias("toll"))


def congestion_tolls_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion_tolls(position_reports(spark, data_dir))


# DuckDB text over a view named position_reports.
CONGESTION_TOLLS_SQL = f"""
WITH traffic AS ({SEGMENT_TRAFFIC_SQL}), alerts AS ({ACCIDENTS_SQL}),
e AS (
  SELECT *, lag(seg) OVER (PARTITION BY vid, xway, dir ORDER BY time_s, pos, seg) AS before,
         CAST(floor(time_s / 300) * 300 - 300 AS BIGINT) AS w
  FROM position_reports
)
SELECT e.vid, e.xway, e.dir, e.time_s, e.pos, e.seg, coalesce(t.vehicles, 0) AS vehicles, t.avg_spd,
       CASE WHEN t.avg_spd < 40 AND NOT EXISTS (
         SELECT 1 FROM alerts a WHERE a.xway = e.xway AND a.dir = e.dir AND a.start_time < e.w + 300 AND a.end_time >= e.w
           AND CASE WHEN e.dir = 0 THEN a.seg - e.seg ELSE e.seg - a.seg END BETWEEN 0 AND 4) THEN t.vehicles ELSE 0 END AS toll
FROM e LEFT JOIN traffic t ON t.xway = e.xway AND t.dir = e.dir AND t.seg = e.seg AND t.window_start = e.w
WHERE e.before IS DISTINCT FROM e.seg
"""
