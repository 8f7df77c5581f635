"""Average-speed control over a corridor of segments.

A trajectory's reports inside the corridor and its two guard segments are
split into gap sessions. A session is a complete crossing when it holds a
report in both guards; its entry and exit are its earliest and latest reports
in the corridor's two end segments, and the average speed is the distance
between them over the elapsed time. A complete crossing averaging strictly
above the limit is fined, once per session.

Every query here is one skew-safe gap-session aggregate
(:func:`roadwatch.operators.sessions.gap_sessions`) with per-report measures,
followed by row-level filters; no report is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.speed import kmh, metres_per_second, mph
from roadwatch.operators.sessions import DEFAULT_BUCKET_S, Measure, extreme_point, gap_sessions, simple
from roadwatch.schema import (
    AVERAGE_SPEED_FINE_COLUMNS,
    CORRIDOR_END_SEG,
    CORRIDOR_LIMIT_MPH,
    CORRIDOR_START_SEG,
    HIGHEST_SEG,
    LOWEST_SEG,
    SESSION_GAP_S,
    TRAJECTORY,
)
from roadwatch.sources.tables import control_sections, position_reports


def guard_before(start: Column) -> Column:
    """The guard segment before a corridor: start - 1, or start itself at the lowest segment."""
    return F.when(start == LOWEST_SEG, start).otherwise(start - 1)


def guard_after(end: Column) -> Column:
    """The guard segment after a corridor: end + 1, or end itself at the highest segment."""
    return F.when(end == HIGHEST_SEG, end).otherwise(end + 1)


def corridor_measures(start: Column, end: Column) -> list[Measure]:
    """What a session must keep to be judged as a crossing."""
    seg = F.col("seg")
    at_end = (seg == start) | (seg == end)
    return [
        simple("n_reports", F.lit(1).cast("bigint"), "sum"),
        simple("saw_before", seg == guard_before(start), "max"),
        simple("saw_after", seg == guard_after(end), "max"),
        # Earliest end-segment report, lowest position on a time tie; latest, highest.
        *extreme_point("entry_time", "entry_pos", at_end, earliest=True),
        *extreme_point("exit_time", "exit_pos", at_end, earliest=False),
    ]


def complete_crossings(sessions: DataFrame) -> DataFrame:
    """Sessions with the measures above that crossed the whole corridor, with their speeds."""
    sessions = sessions.filter(F.col("saw_before") & F.col("saw_after") & F.col("entry_time").isNotNull())
    mps = metres_per_second(F.col("entry_time"), F.col("entry_pos"), F.col("exit_time"), F.col("exit_pos"))
    return sessions.select(
        "*",
        mps.alias("avg_mps"),
        kmh(mps).alias("avg_kmh"),
        mph(mps).alias("avg_mph"),
    )


def corridor_session_table(
    reports: DataFrame,
    start: int = CORRIDOR_START_SEG,
    end: int = CORRIDOR_END_SEG,
    gap_s: int = SESSION_GAP_S,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Sessions of each trajectory inside the corridor and its guards, with
    guard flags, entry and exit points. Reports outside ``start - 1 .. end + 1``
    are removed before sessions form, so they never keep a session alive."""
    inside = reports.filter(F.col("seg").between(start - 1, end + 1))
    measures = corridor_measures(F.lit(start), F.lit(end))
    return gap_sessions(inside, TRAJECTORY, gap_s, measures, bucket_s=bucket_s)


def corridor_sessions(
    reports: DataFrame,
    start: int = CORRIDOR_START_SEG,
    end: int = CORRIDOR_END_SEG,
    gap_s: int = SESSION_GAP_S,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """One row per corridor session with whether it saw each guard segment."""
    s = corridor_session_table(reports, start, end, gap_s, bucket_s)
    return s.select(
        *TRAJECTORY,
        "start_time",
        "end_time",
        "n_reports",
        F.col("saw_before").alias(f"saw_seg{start - 1}"),
        F.col("saw_after").alias(f"saw_seg{end + 1}"),
        (F.col("saw_before") & F.col("saw_after")).alias("complete"),
    )


def corridor_crossings(
    reports: DataFrame,
    start: int = CORRIDOR_START_SEG,
    end: int = CORRIDOR_END_SEG,
    gap_s: int = SESSION_GAP_S,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Every complete crossing with entry, exit and average speed, fined or
    not; speeds are null when entry and exit share a time."""
    return complete_crossings(corridor_session_table(reports, start, end, gap_s, bucket_s)).select(
        *TRAJECTORY,
        "entry_time",
        "entry_pos",
        "exit_time",
        "exit_pos",
        "avg_mps",
        "avg_kmh",
        "avg_mph",
    )


def average_speed_fines(
    reports: DataFrame,
    limit: int = CORRIDOR_LIMIT_MPH,
    start: int = CORRIDOR_START_SEG,
    end: int = CORRIDOR_END_SEG,
    gap_s: int = SESSION_GAP_S,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Complete crossings averaging strictly above ``limit`` mph:
    entry_time, exit_time, vid, xway, dir, avg_mph."""
    c = corridor_crossings(reports, start, end, gap_s, bucket_s)
    return c.filter(F.col("avg_mph") > F.lit(limit)).select(*AVERAGE_SPEED_FINE_COLUMNS)


def section_lists(sections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sections that cover each segment, guards included: those of a highway by
    (xway, seg), and those of every highway, which name none, by seg."""
    covered = sections.filter(F.col("start_seg") <= F.col("end_seg")).select(
        "xway",
        F.explode(F.sequence(F.col("start_seg") - 1, F.col("end_seg") + 1).cast("array<int>")).alias("seg"),
        F.struct("section_id", "start_seg", "end_seg", "limit_mph").alias("section"),
    )
    own = covered.filter(F.col("xway").isNotNull()).groupBy("xway", "seg").agg(F.collect_list("section").alias("_own"))
    return own, covered.filter(F.col("xway").isNull()).groupBy("seg").agg(F.collect_list("section").alias("_all"))


def pair_with_sections(reports: DataFrame, own: DataFrame, everywhere: DataFrame) -> DataFrame:
    """Each report once for every section it belongs to. Both joins are plain equalities at any size."""
    none = F.array().cast(own.schema["_own"].dataType)
    listed = F.concat(F.coalesce("_own", none), F.coalesce("_all", none))
    return reports.join(own, ["xway", "seg"], "left").join(everywhere, "seg", "left").select(
        *reports.columns, F.inline(listed)
    )


def section_measures() -> list[Measure]:
    """Measures of a session within one section, each report carrying the section's columns."""
    return corridor_measures(F.col("start_seg"), F.col("end_seg")) + [simple("limit_mph", F.col("limit_mph"), "max")]


def section_control_fines(
    reports: DataFrame,
    sections: DataFrame,
    gap_s: int = SESSION_GAP_S,
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """Average-speed control run independently for every section of a control
    table, each with its own highway, bounds and limit. A section whose bounds
    are reversed gives nothing; overlapping sections may fine one crossing
    each. Columns: section_id, entry_time, exit_time, vid, xway, dir, avg_mph."""
    paired = pair_with_sections(reports, *section_lists(sections))
    c = complete_crossings(gap_sessions(paired, ("section_id",) + TRAJECTORY, gap_s, section_measures(), bucket_s=bucket_s))
    return c.filter(F.col("avg_mph") > F.col("limit_mph")).select(
        "section_id", "entry_time", "exit_time", *TRAJECTORY, "avg_mph"
    )


def corridor_sessions_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return corridor_sessions(position_reports(spark, data_dir))


def corridor_crossings_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return corridor_crossings(position_reports(spark, data_dir))


def average_speed_fines_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_speed_fines(position_reports(spark, data_dir))


def section_control_fines_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return section_control_fines(position_reports(spark, data_dir), control_sections(spark, data_dir))


# Oracle texts for DuckDB over views position_reports and control_sections.
# Sessions are found here with lag and a running sum of breaks, unlike the plan.
_CORRIDOR_SESSIONS_CTE = """
WITH r AS (
  SELECT * FROM position_reports WHERE seg BETWEEN 51 AND 57
), b AS (
  SELECT *, CASE WHEN lag(time_s) OVER w IS NULL OR time_s - lag(time_s) OVER w > 30
                 THEN 1 ELSE 0 END AS brk
  FROM r WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time_s)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY vid, xway, dir ORDER BY time_s, brk DESC
                           ROWS UNBOUNDED PRECEDING) AS sid
  FROM b
), sess AS (
  SELECT vid, xway, dir, sid, min(time_s) AS start_time, max(time_s) AS end_time,
         count(*) AS n_reports, bool_or(seg = 51) AS saw_seg51, bool_or(seg = 57) AS saw_seg57,
         min(time_s) FILTER (WHERE seg IN (52, 56)) AS entry_time,
         max(time_s) FILTER (WHERE seg IN (52, 56)) AS exit_time
  FROM s GROUP BY vid, xway, dir, sid
), cross_ AS (
  SELECT q.vid, q.xway, q.dir, q.sid, q.entry_time, q.exit_time,
         min(s.pos) FILTER (WHERE s.time_s = q.entry_time) AS entry_pos,
         max(s.pos) FILTER (WHERE s.time_s = q.exit_time) AS exit_pos
  FROM sess q JOIN s ON s.vid = q.vid AND s.xway = q.xway AND s.dir = q.dir AND s.sid = q.sid
  WHERE q.saw_seg51 AND q.saw_seg57 AND q.entry_time IS NOT NULL AND s.seg IN (52, 56)
  GROUP BY q.vid, q.xway, q.dir, q.sid, q.entry_time, q.exit_time
), speed AS (
  SELECT *, CASE WHEN exit_time > entry_time
                 THEN abs(CAST(exit_pos AS BIGINT) - entry_pos)::DOUBLE / (exit_time - entry_time)
            END AS avg_mps
  FROM cross_
)
"""

CORRIDOR_SESSIONS_SQL = _CORRIDOR_SESSIONS_CTE + """
SELECT vid, xway, dir, start_time, end_time, n_reports, saw_seg51, saw_seg57,
       saw_seg51 AND saw_seg57 AS complete
FROM sess
"""

CORRIDOR_CROSSINGS_SQL = _CORRIDOR_SESSIONS_CTE + """
SELECT vid, xway, dir, entry_time, entry_pos, exit_time, exit_pos, avg_mps,
       avg_mps * 3.6::DOUBLE AS avg_kmh, avg_mps * 2.23694::DOUBLE AS avg_mph
FROM speed
"""

AVERAGE_SPEED_FINES_SQL = _CORRIDOR_SESSIONS_CTE + """
SELECT entry_time, exit_time, vid, xway, dir, avg_mps * 2.23694::DOUBLE AS avg_mph
FROM speed
WHERE avg_mps * 2.23694::DOUBLE > 60
"""

SECTION_CONTROL_FINES_SQL = """
WITH sec AS (
  SELECT section_id, xway AS sxway, start_seg, end_seg, limit_mph,
         CASE WHEN start_seg = 0 THEN 0 ELSE start_seg - 1 END AS g1,
         CASE WHEN end_seg = 99 THEN 99 ELSE end_seg + 1 END AS g2
  FROM control_sections WHERE start_seg <= end_seg
), r AS (
  SELECT c.section_id, c.start_seg, c.end_seg, c.limit_mph, c.g1, c.g2, p.*
  FROM position_reports p JOIN sec c
    ON (c.sxway IS NULL OR c.sxway = p.xway) AND p.seg BETWEEN c.start_seg - 1 AND c.end_seg + 1
), b AS (
  SELECT *, CASE WHEN lag(time_s) OVER w IS NULL OR time_s - lag(time_s) OVER w > 30
                 THEN 1 ELSE 0 END AS brk
  FROM r WINDOW w AS (PARTITION BY section_id, vid, xway, dir ORDER BY time_s)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY section_id, vid, xway, dir ORDER BY time_s, brk DESC
                           ROWS UNBOUNDED PRECEDING) AS sid
  FROM b
), sess AS (
  SELECT section_id, vid, xway, dir, sid, any_value(limit_mph) AS limit_mph,
         bool_or(seg = g1) AND bool_or(seg = g2) AS complete,
         min(time_s) FILTER (WHERE seg = start_seg OR seg = end_seg) AS entry_time,
         max(time_s) FILTER (WHERE seg = start_seg OR seg = end_seg) AS exit_time
  FROM s GROUP BY section_id, vid, xway, dir, sid
), cross_ AS (
  SELECT q.section_id, q.vid, q.xway, q.dir, q.sid, q.limit_mph, q.entry_time, q.exit_time,
         min(s.pos) FILTER (WHERE s.time_s = q.entry_time) AS entry_pos,
         max(s.pos) FILTER (WHERE s.time_s = q.exit_time) AS exit_pos
  FROM sess q JOIN s ON s.section_id = q.section_id AND s.vid = q.vid AND s.xway = q.xway
                    AND s.dir = q.dir AND s.sid = q.sid
  WHERE q.complete AND q.entry_time IS NOT NULL AND (s.seg = s.start_seg OR s.seg = s.end_seg)
  GROUP BY q.section_id, q.vid, q.xway, q.dir, q.sid, q.limit_mph, q.entry_time, q.exit_time
)
SELECT section_id, entry_time, exit_time, vid, xway, dir,
       abs(CAST(exit_pos AS BIGINT) - entry_pos)::DOUBLE / (exit_time - entry_time)
         * 2.23694::DOUBLE AS avg_mph
FROM cross_
WHERE exit_time > entry_time
  AND abs(CAST(exit_pos AS BIGINT) - entry_pos)::DOUBLE / (exit_time - entry_time)
        * 2.23694::DOUBLE > limit_mph
"""
