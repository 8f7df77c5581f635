"""Shared folders of a Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadwatch.sources.feed_files import hadoop_path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and streaming checkpoints there, never in a
    machine-local folder, so they survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """Create and return a new, empty folder under the checkpoint root."""
    path = checkpoint_root(spark).rstrip("/") + f"/{label}-{uuid.uuid4().hex[:12]}"
    p, fs = hadoop_path(spark, path)
    fs.mkdirs(p)
    return path


def reliable_copy(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the session's checkpoint folder and
    read back: later branches of a plan read the copy instead of recomputing
    it, and its lineage is cut, so a lost executor costs a re-read."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return df.checkpoint(eager=True)


def stored_copy(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet under the checkpoint root and read back. Spark
    knows the size of such a table and broadcasts it in joins if it is small."""
    path = fresh_folder(df.sparkSession, "table") + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
