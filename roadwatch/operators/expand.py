"""Turn counted rows back into repeated rows without loading one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def repeat_rows(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Emit every row ``count_col`` times (rows with a count below 1 vanish).

    Each row is first cut into chunks of at most ``chunk`` copies, and the
    chunk rows are hashed over the tasks before they are expanded, so a group
    of copies holding a large share of all rows is generated by many tasks.
    The hash shuffle moves counted rows, not expanded ones.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    chunks = df.filter(n >= 1).select(
        *cols, n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))).alias("_k")
    )
    return (
        chunks.repartition(*cols, "_k")
        .select(
            *cols,
            F.explode(
                F.sequence(F.lit(1), F.least(F.lit(chunk), F.col("_n") - F.col("_k") * chunk).cast("int"))
            ).alias("_i"),
        )
        .drop("_i")
    )
