"""Ingest of raw feed lines: typed reports, rejected lines and accounting.

Parsing is a projection of JVM-side expressions (see
:mod:`roadwatch.functions.parse`), so it runs in the scan's stage with no
shuffle; a malformed line never stops the job, it is classified with a
reason. Accepted and rejected lines are complementary filters of one
classified projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.parse import cast_columns, reason_column, split_fields, typed_columns
from roadwatch.schema import LINE_FIELDS

REPORT_LINE_COLUMNS = ("feed_file", "line_no") + LINE_FIELDS


def classify_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the eight typed fields (null when rejected) and ``reason`` (null when accepted).

    Each line is split once, each field cast once, and the reason computed
    once. The split fields and the reason are produced by one-row generators:
    a filter on the reason then stays above them instead of being pushed
    down with the whole parse copied into it.
    """
    fields = F.col("_fields")
    split = lines.select(
        *lines.columns, F.inline(F.array(F.struct(split_fields(F.col(value_col)).alias("_fields"))))
    )
    casts = cast_columns(fields)
    cast = split.select("*", *[c.alias(f"_c_{n}") for n, c in casts.items()])
    cast_refs = {n: F.col(f"_c_{n}") for n in casts}
    checked = cast.select("*", F.inline(F.array(F.struct(reason_column(fields, cast_refs).alias("reason")))))
    typed = typed_columns(fields, cast_refs, F.col("reason"))
    return checked.select(*lines.columns, *[typed[c].alias(c) for c in LINE_FIELDS], "reason")


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull())


def ingest_reports(lines: DataFrame) -> DataFrame:
    """Typed reports of the lines that fit the eight-field layout:
    feed_file, line_no and the eight report columns."""
    return accepted(classify_lines(lines)).select(*REPORT_LINE_COLUMNS)


def rejected_reports(lines: DataFrame) -> DataFrame:
    """Every line that does not parse: feed_file, line_no, line (verbatim), reason."""
    return rejected(classify_lines(lines)).select(
        "feed_file", "line_no", F.col("value").alias("line"), "reason"
    )


def reject_reason_counts(lines: DataFrame) -> DataFrame:
    """Rejected lines per reason (only reasons that occur)."""
    return (
        rejected(classify_lines(lines))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def ingest_file_accounting(lines: DataFrame) -> DataFrame:
    """Per feed file: lines, accepted, rejected, arrival range and the event
    time range of its accepted reports (null when none was accepted)."""
    c = classify_lines(lines)
    ok = F.col("reason").isNull()
    return c.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, F.lit(1))).alias("accepted"),
        F.count(F.when(~ok, F.lit(1))).alias("rejected"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min(F.when(ok, F.col("time_s"))).alias("min_time_s"),
        F.max(F.when(ok, F.col("time_s"))).alias("max_time_s"),
    )


def feed_window(feed_file) -> "F.Column":
    """Arrival window of a feed file: the number after ``pos-`` in its name, null without one."""
    return F.regexp_extract(feed_file, r"pos-([0-9]+)", 1).try_cast("bigint")


# Oracle texts for DuckDB over a view named report_lines. The checks are
# written as a chain of string tests rather than one parse.
_CLASSIFY_CTE = r"""
WITH s AS (
  SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM report_lines
), c AS (
  SELECT *,
    CASE
      WHEN len(f) <> 8 THEN 'fields'
      WHEN NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
            AND regexp_full_match(f[5], '[+-]?[0-9]+') AND regexp_full_match(f[6], '[+-]?[0-9]+')
            AND regexp_full_match(f[7], '[+-]?[0-9]+') AND regexp_full_match(f[8], '[+-]?[0-9]+'))
        THEN 'number'
      WHEN TRY_CAST(f[1] AS BIGINT) IS NULL OR abs(TRY_CAST(f[1] AS BIGINT)) > 100000000000
        OR TRY_CAST(f[3] AS INTEGER) IS NULL OR TRY_CAST(f[5] AS SMALLINT) IS NULL
        OR TRY_CAST(f[6] AS INTEGER) IS NULL OR TRY_CAST(f[7] AS INTEGER) IS NULL
        OR TRY_CAST(f[8] AS INTEGER) IS NULL
        THEN 'range'
    END AS reason
  FROM s
), a AS (
  SELECT feed_file, line_no, received_at, CAST(f[1] AS BIGINT) AS time_s, f[2] AS vid,
         CAST(f[3] AS INTEGER) AS spd, f[4] AS xway, CAST(f[5] AS SMALLINT) AS lane,
         CASE WHEN CAST(f[6] AS INTEGER) = 0 THEN 0 ELSE 1 END AS dir,
         CAST(f[7] AS INTEGER) AS seg, CAST(f[8] AS INTEGER) AS pos
  FROM c WHERE reason IS NULL
)
"""

INGEST_REPORTS_SQL = _CLASSIFY_CTE + """
SELECT feed_file, line_no, time_s, vid, spd, xway, lane, dir, seg, pos FROM a
"""

REJECTED_REPORTS_SQL = _CLASSIFY_CTE + """
SELECT feed_file, line_no, value AS line, reason FROM c WHERE reason IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = _CLASSIFY_CTE + """
SELECT reason, count(*) AS lines FROM c WHERE reason IS NOT NULL GROUP BY reason
"""

INGEST_FILE_ACCOUNTING_SQL = _CLASSIFY_CTE + """
SELECT c.feed_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       min(received_at) AS first_received, max(received_at) AS last_received,
       min(TRY_CAST(f[1] AS BIGINT)) FILTER (WHERE reason IS NULL) AS min_time_s,
       max(TRY_CAST(f[1] AS BIGINT)) FILTER (WHERE reason IS NULL) AS max_time_s
FROM c GROUP BY c.feed_file
"""
