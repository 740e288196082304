"""Per-stream running aggregates without sending a whole stream to one task.

A window ordered over a whole stream would put every line of that stream in one task,
and one stream may hold a third of all rows.  Instead, offsets are cut into blocks of
``2**bits`` consecutive values: a small table of per-block totals gets the running
part, and a window within each block (at most ``2**bits`` rows) does the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 16


def running_rank(df: DataFrame, key: str, order: str, out: str = "seq", bits: int = BLOCK_BITS) -> DataFrame:
    """1-based rank of ``order`` within ``key`` (``order`` values unique within a key)."""
    blk = F.shiftright(F.col(order), bits)
    tagged = df.withColumn("_blk", blk)
    totals = tagged.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.withColumn("_base", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).drop("_cnt")
    inner = Window.partitionBy(key, "_blk").orderBy(order)
    return (tagged.join(base, [key, "_blk"])
            .withColumn(out, (F.col("_base") + F.row_number().over(inner)).cast("bigint"))
            .drop("_blk", "_base"))


def later_minimum(df: DataFrame, key: str, order: str, value: str, out: str, bits: int = BLOCK_BITS) -> DataFrame:
    """Smallest ``value`` among rows of the same ``key`` with a strictly larger ``order``.

    Both windows run in descending order with a growing frame, which Spark evaluates in
    one pass (a frame ending at "unbounded following" would be re-evaluated per row).
    """
    tagged = df.withColumn("_blk", F.shiftright(F.col(order), bits))
    mins = tagged.groupBy(key, "_blk").agg(F.min(value).alias("_bmin"))
    after = Window.partitionBy(key).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    block_after = mins.withColumn("_after", F.min("_bmin").over(after)).drop("_bmin")
    inner = Window.partitionBy(key, "_blk").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (tagged.join(block_after, [key, "_blk"])
            .withColumn("_in", F.min(value).over(inner))
            .withColumn(out, F.least(F.col("_in"), F.col("_after")))
            .drop("_blk", "_after", "_in"))
