"""Mix sources to target weights with a fair schedule.

Documents are packed into blocks of about equal size within their source. While
all sources have blocks, block i of a source with weight p (all weights add up to
one) is released at slot i/p and due by (i+1)/p; of the released blocks, the one
due first is placed. At any slot a source is then less than one block from its
exact target, however long the corpus. When a source runs out, the others share
what it leaves by their weights.

The schedule is worked out in one place from a weight and a number of blocks for
each source: one short step for every block.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

LEAST_WEIGHT = 0.001
BLOCK_BYTES = 65536
GROUP_BYTES = 64 << 20
_ROUNDING = 1e-9


def fair_order(weights: list[float], blocks: list[int]) -> np.ndarray:
    """The source of each slot, by its index; every source gets as many slots as it has blocks."""
    out = np.empty(sum(blocks), np.int32)
    done = [0] * len(blocks)
    active = sum(w for w, n in zip(weights, blocks) if n)
    # Time runs so that a source is owed its weight times the time passed.
    now, ready = 0.0, []
    waiting = [(0.0, i) for i, n in enumerate(blocks) if n]
    for slot in range(len(out)):
        while waiting and (waiting[0][0] <= now + _ROUNDING * (now + 1 / active) or not ready):
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, ((done[i] + 1) / weights[i], i))
        due, i = heapq.heappop(ready)
        out[slot] = i
        done[i] += 1
        now += 1 / active
        if done[i] < blocks[i]:
            heapq.heappush(waiting, (due, i))
            continue
        active = sum(w for w, n, d in zip(weights, blocks, done) if d < n)
        if active:
            now += (now * weights[i] - done[i]) / active
    return out


def cycle_schedule(shares: DataFrame) -> DataFrame:
    """(source, share) to (source, turn, slot): the slot of each of a source's `share` blocks.

    A source weighs as much as its share, or what a column `weight` says.
    """
    weight = F.col("weight" if "weight" in shares.columns else "share").cast("double")
    rows = shares.select("source", "share", weight.alias("weight")).orderBy("source").collect()
    order = fair_order([r.weight for r in rows], [r.share for r in rows])
    slots = np.argsort(order, kind="stable")
    counts = np.array([r.share for r in rows], np.int64)
    table = pd.DataFrame({"i": order[slots], "turn": np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts), "slot": slots})
    spark = shares.sparkSession
    names = spark.createDataFrame([(i, r.source) for i, r in enumerate(rows)], "i int, source string")
    return spark.createDataFrame(table, "i int, turn long, slot long").join(F.broadcast(names), "i").drop("i")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, source, n_bytes, block, slot, place): read documents by (slot, place).

    `weights` holds (source, weight); without it a source weighs the square root
    of its bytes. Every row is placed once, copies too. A missing source counts
    as one source named ''; a null text has no bytes. Sources without a weight
    get LEAST_WEIGHT of the whole. When a source has run out, the rest keep
    their proportions.
    """
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    sizes = rows.groupBy("source").agg(F.sum("n_bytes").alias("source_bytes"))
    if weights is None:
        wanted = sizes.select("source", "source_bytes", F.sqrt(F.col("source_bytes") + 1).alias("weight"))
    else:
        wanted = sizes.join(weights.groupBy("source").agg(F.max("weight").alias("weight")), "source", "left")
    whole = wanted.agg(F.sum("weight")).scalar()
    wanted = wanted.select("source", F.when(F.col("weight") > 0, F.col("weight") / whole).otherwise(LEAST_WEIGHT).alias("weight"))

    # A large source is cut into groups that are packed apart; only a row for each group meets in one place.
    groups = F.ceil((F.col("source_bytes") + 1) / GROUP_BYTES)
    rows = rows.join(sizes, "source").withColumn("part", F.pmod(F.xxhash64("doc_id"), groups))
    order = Window.partitionBy("source", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "n_bytes")
    before = F.sum("n_bytes").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_bytes")
    rows = rows.withColumn("own_block", F.floor(before / block_bytes)).withColumn("place", F.row_number().over(order))
    used = rows.groupBy("source", "part", "own_block").agg(F.lit(1).alias("one"))
    numbered = used.withColumn("block", F.row_number().over(
        Window.partitionBy("source").orderBy("own_block", "part")) - 1).drop("one")
    shares = used.groupBy("source").agg(F.count("*").alias("share")).join(wanted, "source")
    slots = cycle_schedule(shares).withColumnRenamed("turn", "block")
    return rows.join(numbered.join(slots, ["source", "block"]), ["source", "part", "own_block"]).select(
        "doc_id", "source", "n_bytes", F.col("block").cast("long").alias("block"), "slot", F.col("place").cast("long").alias("place"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in the mixed order."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
