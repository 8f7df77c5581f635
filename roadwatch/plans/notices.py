"""One notice for every fined vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.plans.average_speed import AVERAGE_SPEED_FINES_SQL, average_speed_fines
from roadwatch.plans.speed_radar import SPEED_FINES_SQL, speed_fines
from roadwatch.sources.tables import position_reports


def ids_in_two_places(reports: DataFrame) -> DataFrame:
    """(vid) of vehicle ids reported at one second from two places, so by several cars."""
    places = reports.select("vid", "time_s", "xway", "dir", "pos").distinct()
    return places.groupBy("vid", "time_s").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("vid").distinct()


def fine_notices(reports: DataFrame) -> DataFrame:
    """Per fined vid: its speed and average-speed fines, the highest speeds, the first
    and last time, and whether several cars share the id.

    Repeated speed alerts count once. Fines and shared ids are stacked and brought
    together by one aggregate, so no vehicle's reports meet in one task.
    """
    kinds = "vid string, speed_fines int, avg_speed_fines int, top_spd int, top_avg_mph double, first_time bigint, last_time bigint, shared_id boolean"
    names = [c.split()[0] for c in kinds.split(", ")]

    def stacked(rows: DataFrame, **values) -> DataFrame:
        return rows.select([values.get(n, F.lit(None)).cast(k.split()[1]).alias(n) for n, k in zip(names, kinds.split(", "))])

    one, vid = F.lit(1), F.col("vid")
    fast = stacked(speed_fines(reports).distinct(), vid=vid, speed_fines=one, top_spd=F.col("spd"), first_time=F.col("time_s"), last_time=F.col("time_s"))
    slow = stacked(average_speed_fines(reports), vid=vid, avg_speed_fines=one, top_avg_mph=F.col("avg_mph"),
                   first_time=F.col("entry_time"), last_time=F.col("exit_time"))
    shared = stacked(ids_in_two_places(reports), vid=vid, shared_id=F.lit(True))
    notices = fast.unionByName(slow).unionByName(shared).groupBy("vid").agg(
        F.count("speed_fines").alias("speed_fines"), F.count("avg_speed_fines").alias("avg_speed_fines"), F.max("top_spd").alias("top_spd"),
        F.max("top_avg_mph").alias("top_avg_mph"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.coalesce(F.bool_or("shared_id"), F.lit(False)).alias("shared_id"))
    return notices.filter("speed_fines + avg_speed_fines > 0")


def fine_notices_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fine_notices(position_reports(spark, data_dir))


# DuckDB text over a view named position_reports.
FINE_NOTICES_SQL = f"""
WITH fast AS (SELECT DISTINCT * FROM ({SPEED_FINES_SQL}) s), slow AS (SELECT * FROM ({AVERAGE_SPEED_FINES_SQL}) a),
shared AS (
  SELECT DISTINCT a.vid FROM position_reports a JOIN position_reports b
    ON a.vid = b.vid AND a.time_s = b.time_s AND (a.xway <> b.xway OR a.dir <> b.dir OR a.pos <> b.pos)
), f AS (
  SELECT vid, count(*) AS n, max(spd) AS top, min(time_s) AS t1, max(time_s) AS t2 FROM fast GROUP BY vid
), s AS (
  SELECT vid, count(*) AS n, max(avg_mph) AS top, min(entry_time) AS t1, max(exit_time) AS t2 FROM slow GROUP BY vid
)
SELECT vid, coalesce(f.n, 0) AS speed_fines, coalesce(s.n, 0) AS avg_speed_fines, f.top AS top_spd, s.top AS top_avg_mph,
       least(f.t1, s.t1) AS first_time, greatest(f.t2, s.t2) AS last_time, vid IN (SELECT vid FROM shared) AS shared_id
FROM f FULL JOIN s USING (vid)
"""
