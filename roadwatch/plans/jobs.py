"""The batch jobs: detectors over typed reports or over raw feed files.

Each job writes the three alert outputs -- ``speedfines.csv``,
``avgspeedfines.csv`` and ``accidents.csv`` -- as folders of headerless
comma-separated part files (numbers in decimal, direction as 0 or 1, ids
verbatim), refuses to overwrite an existing output and raises on failure.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.operators.ingest import REPORT_LINE_COLUMNS, accepted, classify_lines, rejected
from roadwatch.plans.accidents import accidents
from roadwatch.plans.average_speed import average_speed_fines
from roadwatch.plans.speed_radar import speed_fines
from roadwatch.schema import (
    ACCIDENTS_FILE,
    AVERAGE_SPEED_FINES_FILE,
    CORRIDOR_END_SEG,
    CORRIDOR_START_SEG,
    LINE_FIELDS,
    SPEED_FINES_FILE,
    SPEED_LIMIT_MPH,
)
from roadwatch.session import fresh_folder, reliable_copy
from roadwatch.sources.feed_files import is_directory, path_exists, read_feed_lines
from roadwatch.sources.tables import position_reports

Detector = Callable[[DataFrame], DataFrame]

DEFAULT_DETECTORS: Mapping[str, Detector] = {
    SPEED_FINES_FILE: speed_fines,
    AVERAGE_SPEED_FINES_FILE: average_speed_fines,
    ACCIDENTS_FILE: accidents,
}


def _plain_text(name: str, kind: str) -> Column:
    """A column as text; doubles below 10^20 without an exponent."""
    text = F.col(name).cast("string")
    if kind != "double":
        return text
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E") & (F.abs(name) >= 1), F.coalesce(plain, text)).otherwise(text)


def alert_lines(alerts: DataFrame) -> DataFrame:
    """One text column: the alert's columns joined by commas, in order."""
    parts = [F.coalesce(_plain_text(c, kind), F.lit("")) for c, kind in alerts.dtypes]
    return alerts.select(F.concat_ws(",", *parts).alias("value"))


def write_alerts_csv(alerts: DataFrame, folder: str, name: str) -> None:
    """Write alerts as headerless comma-separated lines under ``folder/name``;
    fails when that output exists already."""
    alert_lines(alerts).write.mode("errorifexists").text(folder.rstrip("/") + "/" + name)


def shared_layout(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """All alerts in one layout: output, t1, t2, vid, xway, seg, dir, spd, pos, avg_mph."""
    null_long, null_int, null_double = F.lit(None).cast("bigint"), F.lit(None).cast("int"), F.lit(None).cast("double")
    parts = []
    for name, df in outputs.items():
        cols = set(df.columns)
        first = next(c for c in ("time_s", "entry_time", "start_time") if c in cols)
        last = next((F.col(c) for c in ("exit_time", "end_time") if c in cols), null_long)
        parts.append(
            df.select(
                F.lit(name).alias("output"),
                F.col(first).cast("bigint").alias("t1"),
                last.cast("bigint").alias("t2"),
                "vid",
                "xway",
                (F.col("seg") if "seg" in cols else null_int).cast("int").alias("seg"),
                F.col("dir").cast("int").alias("dir"),
                (F.col("spd") if "spd" in cols else null_int).cast("int").alias("spd"),
                (F.col("pos") if "pos" in cols else null_int).cast("int").alias("pos"),
                (F.col("avg_mph") if "avg_mph" in cols else null_double).alias("avg_mph"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _detector_input(reports: DataFrame) -> DataFrame:
    """Only the rows and columns some detector reads: fast or stopped reports,
    and reports in the corridor with its guards."""
    relevant = (
        (F.col("spd") > SPEED_LIMIT_MPH)
        | (F.col("spd") == 0)
        | F.col("seg").between(CORRIDOR_START_SEG - 1, CORRIDOR_END_SEG + 1)
    )
    return reports.filter(relevant).select("time_s", "vid", "spd", "xway", "dir", "seg", "pos")


def run_detectors(
    reports: DataFrame,
    folder: str,
    detectors: Mapping[str, Detector] = DEFAULT_DETECTORS,
) -> dict[str, DataFrame]:
    """Run every detector over one read of ``reports`` and write each output.

    The rows any default detector needs are read once and kept (memory, then
    disk) while the outputs are written; they are recomputed from the source
    if an executor holding them is lost. Returns the alerts as they were
    written, without reading the source again. Nothing is written if one of
    the outputs exists already.
    """
    for name in detectors:
        path = folder.rstrip("/") + "/" + name
        if path_exists(reports.sparkSession, path):
            raise FileExistsError(path)
    if detectors is DEFAULT_DETECTORS:
        reports = _detector_input(reports)
    reports = reports.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {name: reliable_copy(fn(reports)) for name, fn in detectors.items()}
        for name, df in outputs.items():
            write_alerts_csv(df, folder, name)
    finally:
        reports.unpersist()
    return outputs


def detect_from_report_table(spark: SparkSession, reports: DataFrame, output_dir: str) -> DataFrame:
    """The three detectors over a typed report table; returns all alerts in the shared layout."""
    if not is_directory(spark, output_dir):
        raise NotADirectoryError(output_dir)
    return shared_layout(run_detectors(reports, output_dir))


def ingest_feed_files(spark: SparkSession, input_path: str, output_dir: str) -> tuple[str, str]:
    """Type every feed line under ``input_path`` once; write accepted reports
    to ``output_dir/reports`` and malformed lines with reasons to
    ``output_dir/rejected`` (both Parquet). Returns the two table paths."""
    if not path_exists(spark, input_path):
        raise FileNotFoundError(input_path)
    if not is_directory(spark, output_dir):
        raise NotADirectoryError(output_dir)
    base = output_dir.rstrip("/")
    reports_path, rejected_path = base + "/reports", base + "/rejected"
    classified = classify_lines(read_feed_lines(spark, input_path, strip_cr=False)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted(classified).select(*REPORT_LINE_COLUMNS).write.mode("errorifexists").parquet(reports_path)
        rejected(classified).select("feed_file", "line_no", F.col("value").alias("line"), "reason").write.mode(
            "errorifexists"
        ).parquet(rejected_path)
    finally:
        classified.unpersist()
    return reports_path, rejected_path


def detect_from_report_files(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """The batch job: read report files, type them once, set bad lines aside
    and write speed, average-speed and accident alerts under ``output_dir``.
    Returns all alerts in the shared layout."""
    reports_path, _ = ingest_feed_files(spark, input_path, output_dir)
    reports = spark.read.parquet(reports_path).select(*LINE_FIELDS)
    return shared_layout(run_detectors(reports, output_dir))


def detect_from_report_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table job over ``data_dir``'s position_reports, writing into a new
    folder under the session's checkpoint folder."""
    return detect_from_report_table(spark, position_reports(spark, data_dir), fresh_folder(spark, "alerts"))


def _shared_layout_sql(speed_sql: str, avg_sql: str, acc_sql: str) -> str:
    return f"""
SELECT 'speedfines.csv' AS output, time_s AS t1, CAST(NULL AS BIGINT) AS t2, vid, xway, seg, dir, spd,
       CAST(NULL AS INTEGER) AS pos, CAST(NULL AS DOUBLE) AS avg_mph
FROM ({speed_sql}) sp
UNION ALL
SELECT 'avgspeedfines.csv', entry_time, exit_time, vid, xway, CAST(NULL AS INTEGER), dir,
       CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), avg_mph
FROM ({avg_sql}) av
UNION ALL
SELECT 'accidents.csv', start_time, end_time, vid, xway, seg, dir, CAST(NULL AS INTEGER), pos,
       CAST(NULL AS DOUBLE)
FROM ({acc_sql}) ac
"""


def _over_ingested(sql: str) -> str:
    from roadwatch.operators.ingest import INGEST_REPORTS_SQL

    return f"WITH position_reports AS ({INGEST_REPORTS_SQL}) SELECT * FROM ({sql}) q"


def _oracles():
    from roadwatch.plans.accidents import ACCIDENTS_SQL
    from roadwatch.plans.average_speed import AVERAGE_SPEED_FINES_SQL
    from roadwatch.plans.speed_radar import SPEED_FINES_SQL

    table = _shared_layout_sql(SPEED_FINES_SQL, AVERAGE_SPEED_FINES_SQL, ACCIDENTS_SQL)
    files = _shared_layout_sql(
        _over_ingested(SPEED_FINES_SQL), _over_ingested(AVERAGE_SPEED_FINES_SQL), _over_ingested(ACCIDENTS_SQL)
    )
    return table, files


# Oracle texts for DuckDB: all alerts in the shared layout, over a view named
# position_reports, and over the accepted lines of a view named report_lines.
DETECT_FROM_REPORT_TABLE_SQL, DETECT_FROM_REPORT_FILES_SQL = _oracles()


ALERT_COLUMNS = {
    SPEED_FINES_FILE: "time_s bigint, vid string, xway string, seg int, dir int, spd int",
    AVERAGE_SPEED_FINES_FILE: "entry_time bigint, exit_time bigint, vid string, xway string, dir int, avg_mph double",
    ACCIDENTS_FILE: "start_time bigint, end_time bigint, vid string, xway string, seg int, dir int, pos int",
}


def read_alerts_csv(spark: SparkSession, folder: str, name: str, columns: str | None = None) -> DataFrame:
    """Read back one alert output written by a job (batch or streaming) with
    its typed columns. Ids never hold commas in parsed feeds."""
    parts = F.split("value", ",", -1)
    lines = spark.read.option("recursiveFileLookup", "true").text(folder.rstrip("/") + "/" + name)
    fields = T.StructType.fromDDL(columns or ALERT_COLUMNS[name]).fields
    return lines.select(*[F.get(parts, F.lit(i)).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)])
