"""Where to put speed radars so that together they catch the most speeders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.plans.speed_radar import speed_fines
from roadwatch.session import stored_copy
from roadwatch.sources.tables import position_reports

SITES = 10
SITE_COLUMNS = ("xway", "dir", "seg")


def radar_sites(reports: DataFrame, sites: int = SITES) -> DataFrame:
    """Up to `sites` places, each catching the most speeders that the earlier ones miss.

    Every choice writes down the speeders still missed, with the sites that would
    catch them; only the chosen site comes to the driver.
    """
    spark = reports.sparkSession
    site = F.struct(*SITE_COLUMNS)
    caught = stored_copy(speed_fines(reports).select("vid", site.alias("site")).distinct())
    speeders = caught.select("vid").distinct().count()
    missed, chosen, so_far = caught, [], 0
    while len(chosen) < sites:
        best = missed.groupBy("site").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "site").first()
        if best is None:
            break
        so_far += best.n
        chosen.append((len(chosen) + 1, *best.site, best.n, so_far / speeders))
        here = F.struct(*[F.lit(v).cast(caught.schema["site"].dataType[c].dataType).alias(c) for c, v in best.site.asDict().items()])
        missed = stored_copy(missed.join(missed.filter(F.col("site") == here).select("vid"), "vid", "left_anti"))
    rows = spark.createDataFrame(chosen, "rank int, xway string, dir int, seg int, new_vehicles bigint, share_caught double")
    vehicles = caught.groupBy("site").agg(F.count(F.lit(1)).alias("vehicles")).select("site.*", "vehicles")
    return vehicles.join(rows, list(SITE_COLUMNS)).select("rank", *SITE_COLUMNS, "vehicles", "new_vehicles", "share_caught")


def radar_sites_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return radar_sites(position_reports(spark, data_dir))
