"""Joining on key columns that may hold nulls, including self-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_keys(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` with nulls matching nulls, keeping one copy of
    each key column. Both sides may derive from the same plan."""
    lhs, rhs = left.alias("_lhs"), right.alias("_rhs")
    cond = None
    for c in cols:
        term = F.col(f"_lhs.`{c}`").eqNullSafe(F.col(f"_rhs.`{c}`"))
        cond = term if cond is None else cond & term
    right_cols = [c for c in right.columns if c not in cols]
    return lhs.join(rhs, cond, how).select(
        *[F.col(f"_lhs.`{c}`").alias(c) for c in left.columns],
        *[F.col(f"_rhs.`{c}`").alias(c) for c in right_cols],
    )
