"""Count frames and runs over each key's ordered reports, built to survive skew.

Within a key, reports are ordered by ``(time_s, pos, seg)``; repeated rows are
separate reports. The frame of a report is the report and the up to ``n - 1``
reports directly before it, however far back in time they lie.

The plan never puts a whole key into one task:

1. Identical rows are counted once. Only the first ``n - 1`` copies of a row see
   other rows in their frames and go on; the frames of all further copies hold
   copies only, so they are written down at once and spread over the tasks.
2. Rows are ordered within fixed event-time buckets of a key. From its ``n``-th
   row on, a bucket's frames are complete.
3. The first and last ``n - 1`` rows of every bucket are ordered once more, per
   key: there the first rows find their predecessors in earlier buckets.

Runs work likewise: runs inside a bucket are complete, and only a bucket's first
and last run are ordered per key, to be joined with their neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadwatch.operators.expand import repeat_rows
from roadwatch.schema import STOP_FRAME_REPORTS

DEFAULT_BUCKET_S = 3600


def _bucketed(reports: DataFrame, keys: Sequence[str], bucket_s: int) -> DataFrame:
    """Distinct rows with their number of copies and their time bucket."""
    if bucket_s < 1:
        raise ValueError("bucket_s must be positive")
    counted = reports.groupBy(*keys, "time_s", "pos", "seg").agg(F.count(F.lit(1)).alias("_copies"))
    return counted.withColumn("_bucket", F.floor(F.col("time_s") / F.lit(bucket_s)))


def _frame_columns(window: WindowSpec, n: int) -> dict:
    frame = window.rowsBetween(1 - n, 0)
    return {
        "frame_size": F.count(F.lit(1)).over(frame),
        "frame_start": F.first("time_s").over(frame),
        "frame_same_pos": F.min("pos").over(frame) == F.max("pos").over(frame),
    }


def report_frames(
    reports: DataFrame,
    keys: Sequence[str],
    n: int = STOP_FRAME_REPORTS,
    bucket_s: int = DEFAULT_BUCKET_S,
    only_full_same_pos: bool = False,
) -> DataFrame:
    """One row per report: keys, ``time_s``, ``pos``, ``seg``, ``frame_size``,
    ``frame_start`` (time of the frame's first report) and ``frame_same_pos``.

    With ``only_full_same_pos`` only frames of ``n`` reports at one position are kept.
    """
    if n < 1:
        raise ValueError("a frame holds one report at least")
    keys, apart = list(keys), max(1, n - 1)
    columns = [*keys, "time_s", "pos", "seg", "frame_size", "frame_start", "frame_same_pos"]
    counted = _bucketed(reports, keys, bucket_s)

    copy = F.explode(F.sequence(F.lit(1), F.least(F.col("_copies"), F.lit(apart)).cast("int")))
    order = ["time_s", "pos", "seg", "_copy"]
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    placed = counted.select(*keys, "_bucket", "time_s", "pos", "seg", copy.alias("_copy")).withColumns({
        **_frame_columns(inside, n),
        "_place": F.row_number().over(inside),
        "_near_end": F.lead("time_s", apart).over(inside).isNull(),
    })
    complete = placed.filter(F.col("_place") >= n).select(columns)
    edges = placed.filter((F.col("_place") < n) | F.col("_near_end"))
    across = _frame_columns(Window.partitionBy(*keys).orderBy(*order), n)
    opening = edges.withColumns(across).filter(F.col("_place") < n).select(columns)
    frames = complete.unionByName(opening)
    if only_full_same_pos:
        frames = frames.filter((F.col("frame_size") == n) & F.col("frame_same_pos"))

    many = counted.filter(F.col("_copies") > apart).select(
        *keys, "time_s", "pos", "seg", F.lit(n).cast("bigint").alias("frame_size"), F.col("time_s").alias("frame_start"),
        F.lit(True).alias("frame_same_pos"), (F.col("_copies") - apart).alias("_repeat"))
    return frames.unionByName(repeat_rows(many, "_repeat"))


def full_frames_at_one_position(
    reports: DataFrame, keys: Sequence[str], n: int = STOP_FRAME_REPORTS, bucket_s: int = DEFAULT_BUCKET_S
) -> DataFrame:
    """Frames of ``n`` reports sharing one position: start_time, end_time,
    keys, seg of the last report and the position."""
    frames = report_frames(reports, keys, n, bucket_s, only_full_same_pos=True)
    return frames.select(
        F.col("frame_start").alias("start_time"), F.col("time_s").alias("end_time"), *keys, "seg", "pos"
    )


def position_runs(reports: DataFrame, keys: Sequence[str], bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Maximal runs of consecutive reports (in order) at one position.

    One row per run: keys, ``pos``, ``start_time``, ``end_time``, ``n_reports``.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, "_bucket").orderBy("time_s", "pos", "seg")
    moved = F.coalesce(F.lag("pos").over(inside) != F.col("pos"), F.lit(True))
    rows = _bucketed(reports, keys, bucket_s).withColumn("_moved", moved.cast("int"))
    rows = rows.withColumn("_run", F.sum("_moved").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    merged = [F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("n_reports").alias("n_reports")]
    local = rows.groupBy(*keys, "_bucket", "_run").agg(
        F.first("pos").alias("pos"), F.min("time_s").alias("start_time"), F.max("time_s").alias("end_time"),
        F.sum("_copies").alias("n_reports"))
    later = F.lead("_run").over(Window.partitionBy(*keys, "_bucket").orderBy("_run"))
    local = local.withColumn("_edge", (F.col("_run") == 1) | later.isNull())

    across = Window.partitionBy(*keys).orderBy("_bucket", "_run")
    goes_on = (F.col("_run") == 1) & F.coalesce(F.lag("pos").over(across) == F.col("pos"), F.lit(False))
    edges = local.filter("_edge").withColumn("_begins", (~goes_on).cast("int"))
    edges = edges.withColumn("_whole", F.sum("_begins").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy(*keys, "pos", "_whole").agg(*merged)
    columns = [*keys, "pos", "start_time", "end_time", "n_reports"]
    return local.filter("not _edge").select(columns).unionByName(joined.select(columns))
