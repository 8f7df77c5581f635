"""Counted rows expanded back into repeated rows."""

from roadwatch.operators.expand import repeat_rows


def test_counts_expand_exactly_with_small_chunks(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 7)], "k string, n long")
    out = repeat_rows(df, "n", chunk=3).groupBy("k").count().collect()
    assert sorted((r.k, r["count"]) for r in out) == [("a", 10), ("b", 1), ("d", 7)]


def test_chunks_of_one_row_spread_over_tasks(spark):
    # Adaptive execution merges tiny shuffle partitions; keep them apart to see the spread.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame([("hot", 40)], "k string, n long")
        out = repeat_rows(df, "n", chunk=5)
        assert out.count() == 40
        assert out.rdd.glom().map(len).filter(lambda x: x > 0).count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
