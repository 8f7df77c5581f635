"""Data-quality reports over typed reports and feed arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.ingest import _CLASSIFY_CTE, classify_lines, feed_window, ingest_reports
from roadwatch.operators.keys import join_on_keys
from roadwatch.session import reliable_copy
from roadwatch.schema import TRAJECTORY

# Rows per arrival block in arrival_order: bounds any window partition.
ARRIVAL_BLOCK_LINES = 1_000_000

DOMAIN_RULES = (
    "spd_null",
    "spd_range",
    "lane_null",
    "lane_range",
    "dir_value",
    "seg_range",
    "pos_range",
    "empty_id",
    "repeated_row",
)


def _count(cond) -> "F.Column":
    return F.count(F.when(cond, F.lit(1)))


def report_domain_check(reports: DataFrame) -> DataFrame:
    """Count reports breaking each documented domain, and repeated rows.

    Always nine rows (rule, violations). Eight rules are counted in one
    aggregate pass; repeated rows are rows minus distinct rows, with nulls
    comparing equal. Rows are dealt out by all their columns before they are
    grouped: few are equal, and a scan that grouped them first would hold
    nearly all it reads. Nothing is changed or dropped.
    """
    spd, lane, seg, pos = F.col("spd"), F.col("lane"), F.col("seg"), F.col("pos")
    counts = reports.agg(
        _count(spd.isNull()).alias("spd_null"),
        _count(spd.isNotNull() & ~spd.between(0, 100)).alias("spd_range"),
        _count(lane.isNull()).alias("lane_null"),
        _count(lane.isNotNull() & ~lane.between(0, 4)).alias("lane_range"),
        _count(~F.coalesce(F.col("dir").isin(0, 1), F.lit(False))).alias("dir_value"),
        _count(~F.coalesce(seg.between(0, 99), F.lit(False))).alias("seg_range"),
        _count(~F.coalesce(pos.between(0, 527999), F.lit(False))).alias("pos_range"),
        _count((F.col("vid") == "") | (F.col("xway") == "")).alias("empty_id"),
    )
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in DOMAIN_RULES[:-1]])
        ).alias("r")
    ).select("r.rule", "r.violations")
    copies = reports.repartition(*reports.columns).groupBy(*reports.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeated = copies.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
    repeated = repeated.select(F.lit("repeated_row").alias("rule"), "violations")
    return stacked.unionByName(repeated)


def arrival_order(lines: DataFrame, block_lines: int = ARRIVAL_BLOCK_LINES) -> DataFrame:
    """Per trajectory of accepted feed reports: reports, out_of_order (time
    below the greatest time received before it) and repeated_times (time equal
    to that of an earlier-arriving report).

    Arrival order is (window number of the feed file, feed file, line number).
    The running maximum is computed per (trajectory, arrival block), where a
    block is at most ``block_lines`` consecutive lines of one file, and
    carried across blocks on one row per (trajectory, block); a hot
    trajectory or a large file never lands in one task.
    """
    reports = ingest_reports(lines).select(
        *TRAJECTORY,
        "time_s",
        "line_no",
        "feed_file",
        feed_window(F.col("feed_file")).alias("_k"),
        F.floor(F.col("line_no") / F.lit(block_lines)).alias("_blk"),
    )
    # Three branches read the parsed reports; parse them once.
    reports = reliable_copy(reports)
    block = list(TRAJECTORY) + ["_k", "feed_file", "_blk"]
    w = Window.partitionBy(*block).orderBy("line_no")
    reports = reports.withColumn(
        "_inmax", F.max("time_s").over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    blocks = reports.groupBy(*block).agg(F.max("time_s").alias("_bmax"))
    wb = Window.partitionBy(*TRAJECTORY).orderBy("_k", "feed_file", "_blk")
    blocks = blocks.select(
        *block, F.max("_bmax").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_pmax")
    )
    marked = join_on_keys(reports, blocks, block)
    late = F.col("time_s") < F.greatest(F.col("_inmax"), F.col("_pmax"))
    per_traj = marked.groupBy(*TRAJECTORY).agg(
        F.count(F.lit(1)).alias("reports"), _count(late).alias("out_of_order")
    )
    per_time = reports.groupBy(*TRAJECTORY, "time_s").agg(F.count(F.lit(1)).alias("_n"))
    repeats = per_time.groupBy(*TRAJECTORY).agg(F.sum(F.col("_n") - 1).alias("repeated_times"))
    return join_on_keys(per_traj, repeats, TRAJECTORY).select(
        *TRAJECTORY, "reports", "out_of_order", F.col("repeated_times").cast("bigint")
    )


def late_reports_per_window(lines: DataFrame, delay_s: int = 1) -> DataFrame:
    """Per arrival window k of feed files: files, accepted reports, the
    event-time watermark (greatest accepted time of earlier windows minus
    ``delay_s``), the reports at or behind it and how far behind the worst is.

    Lines are parsed and reduced once, to one row per (window, file, report
    time); the per-window summary, its running maximum (a window over one row
    per arrival window) and the late counts are all computed from that.
    """
    classified = classify_lines(lines).select(
        feed_window(F.col("feed_file")).alias("batch"),
        "feed_file",
        F.when(F.col("reason").isNull(), F.col("time_s")).alias("time_s"),
    )
    per_time = classified.groupBy("batch", "feed_file", "time_s").agg(F.count(F.lit(1)).alias("_n"))
    accepted_n = F.when(F.col("time_s").isNotNull(), F.col("_n"))
    windows = per_time.groupBy("batch").agg(
        F.countDistinct("feed_file").alias("files"),
        F.coalesce(F.sum(accepted_n), F.lit(0)).alias("accepted"),
        F.max("time_s").alias("_max"),
    )
    order = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    windows = windows.withColumn("watermark", F.max("_max").over(order) - F.lit(delay_s)).drop("_max")
    # One row per arrival window: adaptive execution broadcasts it once its
    # measured size is small, and keeps a shuffle join otherwise.
    is_late = F.col("time_s") <= F.col("watermark")
    late = (
        per_time.filter(F.col("time_s").isNotNull())
        .join(windows.select("batch", "watermark"), "batch", "inner")
        .groupBy("batch")
        .agg(
            F.sum(F.when(is_late, F.col("_n"))).alias("late"),
            F.max(F.when(is_late, F.col("watermark") + 1 - F.col("time_s"))).alias("max_behind_s"),
        )
    )
    out = join_on_keys(windows, late, ["batch"], "left")
    return out.select(
        "batch",
        "files",
        F.col("accepted").cast("bigint").alias("accepted"),
        F.coalesce(F.col("late"), F.lit(0)).cast("bigint").alias("late"),
        F.col("watermark").cast("bigint").alias("watermark"),
        F.col("max_behind_s").cast("bigint").alias("max_behind_s"),
    )


# Oracle texts for DuckDB over views position_reports and report_lines.
REPORT_DOMAIN_CHECK_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE spd IS NULL) AS spd_null,
         count(*) FILTER (WHERE spd IS NOT NULL AND (spd < 0 OR spd > 100)) AS spd_range,
         count(*) FILTER (WHERE lane IS NULL) AS lane_null,
         count(*) FILTER (WHERE lane IS NOT NULL AND (lane < 0 OR lane > 4)) AS lane_range,
         count(*) FILTER (WHERE dir IS NULL OR dir NOT IN (0, 1)) AS dir_value,
         count(*) FILTER (WHERE seg IS NULL OR seg < 0 OR seg > 99) AS seg_range,
         count(*) FILTER (WHERE pos IS NULL OR pos < 0 OR pos > 527999) AS pos_range,
         count(*) FILTER (WHERE vid = '' OR xway = '') AS empty_id,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM position_reports)) AS repeated_row
  FROM position_reports
)
UNPIVOT c ON COLUMNS(*) INTO NAME rule VALUE violations
"""

ARRIVAL_ORDER_CHECK_SQL = _CLASSIFY_CTE + """
, o AS (
  SELECT vid, xway, dir, time_s, feed_file, line_no,
         CAST(regexp_extract(feed_file, 'pos-([0-9]+)', 1) AS BIGINT) AS k
  FROM a
), m AS (
  SELECT *,
    max(time_s) OVER (PARTITION BY vid, xway, dir ORDER BY k, feed_file, line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
    count(*) OVER (PARTITION BY vid, xway, dir, time_s ORDER BY k, feed_file, line_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_same
  FROM o
)
SELECT vid, xway, dir, count(*) AS reports,
       count(*) FILTER (WHERE time_s < prev_max) AS out_of_order,
       count(*) FILTER (WHERE earlier_same > 0) AS repeated_times
FROM m GROUP BY vid, xway, dir
"""

LATE_REPORT_MONITOR_SQL = _CLASSIFY_CTE + """
, o AS (
  SELECT time_s, CAST(regexp_extract(feed_file, 'pos-([0-9]+)', 1) AS BIGINT) AS k FROM a
), b AS (
  SELECT CAST(regexp_extract(feed_file, 'pos-([0-9]+)', 1) AS BIGINT) AS batch,
         count(DISTINCT feed_file) AS files
  FROM report_lines GROUP BY 1
), mx AS (
  SELECT k, max(time_s) AS mt FROM o GROUP BY k
), w AS (
  SELECT b.batch, b.files, (SELECT max(mt) FROM mx WHERE mx.k < b.batch) - 1 AS watermark FROM b
)
SELECT w.batch, w.files, count(o.time_s) AS accepted,
       count(o.time_s) FILTER (WHERE o.time_s <= w.watermark) AS late,
       w.watermark,
       max(w.watermark + 1 - o.time_s) FILTER (WHERE o.time_s <= w.watermark) AS max_behind_s
FROM w LEFT JOIN o ON o.k = w.batch
GROUP BY w.batch, w.files, w.watermark
"""
