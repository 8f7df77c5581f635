"""A lasting archive of position reports that grows as feed files arrive.

Every load writes the distinct reports of its new files, with their number of copies,
as one part. Copies add up, so parts can be merged at any time: sixteen parts become
one larger part, sixteen of those a still larger one, and a report is rewritten only a
few times however long the archive lives. The list of files is written last; a load
that failed before it never happened, and the next one takes its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.ingest import INGEST_REPORTS_SQL, accepted, classify_lines, feed_window, rejected
from roadwatch.schema import LINE_FIELDS
from roadwatch.session import fresh_folder
from roadwatch.sources.feed_files import hadoop_path
from roadwatch.sources.tables import report_lines

MERGED_PARTS = 16


def merged_reports(counted: DataFrame) -> DataFrame:
    """Reports equal in all eight values as one row; copies add up."""
    return counted.groupBy(*LINE_FIELDS).agg(
        F.sum("copies").alias("copies"), F.min("first_received").alias("first_received"), F.max("last_received").alias("last_received"))


def parts_of(loads: int) -> list[tuple[int, int]]:
    """(first load, number of loads) of the parts that together hold the first ``loads`` loads."""
    size, start, parts = 1, 0, []
    while size * MERGED_PARTS <= loads:
        size *= MERGED_PARTS
    while start < loads:
        if start + size <= loads:
            parts.append((start, size))
            start += size
        else:
            size //= MERGED_PARTS
    return parts


class ReportArchive:
    """The archive kept under ``folder``, for one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        path, files = hadoop_path(spark, f"{self.folder}/files")
        files.mkdirs(path)
        # A folder without Spark's success mark belongs to a load that failed.
        self.loads = sum(1 for f in files.listStatus(path) if files.exists(hadoop_path(spark, f"{f.getPath()}/_SUCCESS")[0]))

    def _part(self, start: int, size: int) -> str:
        return f"{self.folder}/reports/{start}-{size}"

    def load(self, lines: DataFrame) -> None:
        """Add the feed files in ``lines`` (feed_file, line_no, received_at, value) that are not in the archive yet."""
        n = self.loads
        if n:
            lines = lines.join(self.files(), "feed_file", "left_anti")
        typed = classify_lines(lines)
        received = F.col("received_at")
        merged_reports(accepted(typed).select(
            *LINE_FIELDS, F.lit(1).cast("bigint").alias("copies"), received.alias("first_received"), received.alias("last_received"),
        )).write.mode("overwrite").parquet(self._part(n, 1))
        rejected(typed).select("feed_file", "line_no", F.col("value").alias("line"), "reason").write.mode("overwrite").parquet(
            f"{self.folder}/rejected/{n}")
        size = MERGED_PARTS
        while (n + 1) % size == 0:
            step = size // MERGED_PARTS
            parts = [self._part(start, step) for start in range(n + 1 - size, n + 1, step)]
            merged_reports(self.spark.read.parquet(*parts)).write.mode("overwrite").parquet(self._part(n + 1 - size, size))
            size *= MERGED_PARTS
        lines.select("feed_file").distinct().write.mode("overwrite").parquet(f"{self.folder}/files/{n}")
        self.loads = n + 1

    def files(self) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.folder}/files/{n}" for n in range(self.loads)])

    def reports(self) -> DataFrame:
        """Every distinct report once, with copies, first_received and last_received."""
        return merged_reports(self.spark.read.parquet(*[self._part(*part) for part in parts_of(self.loads)]))

    def rejected(self) -> DataFrame:
        """Malformed lines with their reasons."""
        return self.spark.read.parquet(*[f"{self.folder}/rejected/{n}" for n in range(self.loads)])


def report_archive_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files of the first hour into a new archive, then all files; those known already add nothing."""
    lines = report_lines(spark, data_dir)
    archive = ReportArchive(spark, fresh_folder(spark, "archive"))
    archive.load(lines.filter(feed_window(F.col("feed_file")) < 12))
    archive.load(lines)
    return archive.reports()


# DuckDB text over a view named report_lines.
REPORT_ARCHIVE_SQL = f"""
SELECT a.time_s, a.vid, a.spd, a.xway, a.lane, a.dir, a.seg, a.pos, count(*) AS copies,
       min(l.received_at) AS first_received, max(l.received_at) AS last_received
FROM ({INGEST_REPORTS_SQL}) a JOIN report_lines l USING (feed_file, line_no)
GROUP BY ALL
"""
