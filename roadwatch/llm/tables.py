"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.session import fresh_folder
from roadwatch.sources.feed_files import hadoop_path

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written_copy(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder and read back; the shuffle files behind it are freed at once."""
    return _write(df, fresh_folder(df.sparkSession, "rows") + "/table")


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


class WrittenCopies:
    """Written copies of one job's steps, in a folder of its own; a step that is no longer read can go."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = fresh_folder(spark, "steps")

    def write(self, step: str, df: DataFrame) -> DataFrame:
        return _write(df, f"{self.folder}/{step}")

    def remove(self, step: str) -> None:
        path, fs = hadoop_path(self.spark, f"{self.folder}/{step}")
        fs.delete(path, True)
