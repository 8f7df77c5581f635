"""Correct the alerts of a live job once all reports have come in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def alert_corrections(live: DataFrame, full: DataFrame) -> DataFrame:
    """Alerts that occur a different number of times in ``live`` and in ``full``.

    Both hold alerts in one layout; nulls are equal. Returns each such alert once,
    with live_copies and full_copies. Both sides are counted in one aggregate, which
    counts copies before anything is shuffled.
    """
    columns = full.columns
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = live.select(*columns, one.alias("live"), none.alias("full")).unionByName(
        full.select(*columns, none.alias("live"), one.alias("full")))
    counted = both.groupBy(*columns).agg(F.sum("live").alias("live_copies"), F.sum("full").alias("full_copies"))
    return counted.filter("live_copies != full_copies")
