"""Ingest and data-quality reports over the stored raw feed lines and typed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import ingest, quality
from roadwatch.sources.tables import position_reports, report_lines


def ingest_reports_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_reports(report_lines(spark, data_dir))


def rejected_reports_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rejected_reports(report_lines(spark, data_dir))


def reject_reason_counts_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.reject_reason_counts(report_lines(spark, data_dir))


def ingest_file_accounting_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_file_accounting(report_lines(spark, data_dir))


def report_domain_check_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.report_domain_check(position_reports(spark, data_dir))


def arrival_order_check_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.arrival_order(report_lines(spark, data_dir))


def late_report_monitor_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_reports_per_window(report_lines(spark, data_dir))
