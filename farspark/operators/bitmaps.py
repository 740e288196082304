"""Offsets of streams as bitmaps: which ones were seen, and the rank of each.

A row ``stream_id, block, lines, items`` covers 32,768 neighbouring offsets of a stream with
one bit each: ``lines`` marks every line, ``items`` those that are items.  Bitmaps of
different batches merge, so what a job remembers of a stream grows by blocks of offsets and
not by lines, and a line's position follows from counting bits, without sorting its stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 15
SCHEMA = "stream_id int, block bigint, lines binary, items binary"


def _block() -> Column:
    return F.shiftright("offset", BLOCK_BITS)


def _place() -> Column:
    return F.col("offset").bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")


def _byte(bits: Column, index: Column) -> Column:
    return F.conv(F.hex(F.substr(bits, index + 1, F.lit(1))), 16, 10).cast("int")


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), place.bitwiseAND(F.lit(7)))


def has_bit(bits: Column, place: Column) -> Column:
    return _byte(bits, F.shiftright(place, 3)).bitwiseAND(_bit(place)) != 0


def bits_before(bits: Column, place: Column) -> Column:
    """How many bits are set before ``place``."""
    index = F.shiftright(place, 3)
    return (F.bitmap_count(F.substr(bits, F.lit(1), index))
            + F.bit_count(_byte(bits, index).bitwiseAND(_bit(place) - 1)))


def nth_bit(bits: Column, n: Column) -> Column:
    """Place of the ``n``-th set bit (from 1), by halving steps."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(BLOCK_BITS))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(bits_before(bits, at + step) < n, at + step).otherwise(at))


def offset_bitmaps(lines: DataFrame) -> DataFrame:
    """Bitmaps of ``stream_id, offset, item`` rows; ``item`` is null for other lines."""
    return lines.groupBy("stream_id", _block().alias("block")).agg(
        F.bitmap_construct_agg(_place()).alias("lines"),
        F.bitmap_construct_agg(F.when(F.col("item").isNotNull(), _place())).alias("items"))


def merged(bitmaps: DataFrame) -> DataFrame:
    """One row per stream and block from the bitmaps of many batches."""
    return bitmaps.groupBy("stream_id", "block").agg(
        F.bitmap_or_agg("lines").alias("lines"), F.bitmap_or_agg("items").alias("items"))


def unseen(lines: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose offset is not marked, each offset once."""
    seen = bitmaps.select("stream_id", F.col("block").alias("_block"), F.col("lines").alias("_seen"))
    return (lines.withColumn("_block", _block()).join(seen, ["stream_id", "_block"], "left")
            .filter(F.col("_seen").isNull() | ~has_bit(F.col("_seen"), _place()))
            .drop("_block", "_seen").dropDuplicates(["stream_id", "offset"]))


def _running(bitmaps: DataFrame) -> DataFrame:
    """Merged bitmaps with the number of items in earlier blocks of the stream."""
    sizes = bitmaps.select("stream_id", "block", F.bitmap_count("items").alias("_count"))
    earlier = Window.partitionBy("stream_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0)))
    return bitmaps.join(sizes, ["stream_id", "block"])


def with_positions(items: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``seq``, the 1-based rank of each item's offset among the marked items of its stream."""
    ranks = _running(bitmaps).select("stream_id", F.col("block").alias("_block"), F.col("items").alias("_items"), "_before")
    seq = F.col("_before") + bits_before(F.col("_items"), _place()) + 1
    return (items.withColumn("_block", _block()).join(ranks, ["stream_id", "_block"])
            .withColumn("seq", seq.cast("bigint")).drop("_block", "_items", "_before"))


def prefix_ends(bitmaps: DataFrame, n: int) -> DataFrame:
    """``stream_id, n_items, stop``: the length of each stream's first-n prefix and the offset of
    its n-th item, null while there are fewer."""
    last = (F.col("_before") < n) & (F.col("_before") + F.col("_count") >= n)
    stop = F.shiftleft("block", BLOCK_BITS) + nth_bit(F.col("items"), F.lit(n) - F.col("_before"))
    return _running(bitmaps).groupBy("stream_id").agg(
        F.least(F.sum("_count"), F.lit(n)).cast("bigint").alias("n_items"), F.max(F.when(last, stop)).alias("stop"))
