"""Stored Parquet tables: typed reports, raw feed lines and control sections."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_reports")


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def control_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "control_sections")
