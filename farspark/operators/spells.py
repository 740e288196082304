"""Spells in which an item fills a large share of a stream's latest lines.

The number of an item's occurrences among the latest ``width`` positions changes only where
one enters or leaves that window, so it is worked out there and not at every position.
Pieces of a stream in which the item is too rare are left out first.  A hot item may fill
much of a long stream: its occurrences are cut into blocks of positions, each with the
window's length of the block before, and only the spells found in blocks are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Positions per block.
BLOCK = 65_536


def _joined(spells: DataFrame, keys: list[str]) -> DataFrame:
    """Spells of the same keys that overlap or touch, as one."""
    in_order = Window.partitionBy(*keys).orderBy("from_seq")
    starts = F.coalesce(F.lag("to_seq").over(in_order) < F.col("from_seq") - 1, F.lit(True))
    return (spells.withColumn("_starts", starts.cast("int")).withColumn("_spell", F.sum("_starts").over(in_order))
            .groupBy(*keys, "_spell").agg(F.min("from_seq").alias("from_seq"), F.max("to_seq").alias("to_seq"),
                                          F.max("peak_cnt").alias("peak_cnt")).drop("_spell"))


def hot_spells(items: DataFrame, shares: DataFrame, width: int = 1000, block: int = BLOCK) -> DataFrame:
    """``stream_id, item, from_seq, to_seq, peak_cnt`` for ``stream_id, seq, item`` rows.

    At position t, from ``width`` on, an item is hot when it fills at least the share ``phi``
    (in ``shares``, one row per stream) of the positions t - width + 1 to t.  A spell is a
    longest run of such positions.  Shorter streams have none.
    """
    key = ["stream_id", "item"]
    lengths = items.groupBy("stream_id").agg(F.max("seq").alias("_length")).filter(F.col("_length") >= width)
    needs = shares.select("stream_id", (F.col("phi") * width).alias("_need")).join(lengths, "stream_id")

    # A window lies within two neighbouring pieces of its own length.
    piece = F.floor((F.col("seq") - 1) / width)
    pairs = (items.groupBy(*key, piece.alias("_piece")).agg(F.count(F.lit(1)).alias("_count"))
             .select(*key, "_count", F.explode(F.array(F.col("_piece"), F.col("_piece") + 1)).alias("_pair"))
             .groupBy(*key, "_pair").agg(F.sum("_count").alias("_count"))
             .join(needs, "stream_id").filter(F.col("_count") >= F.col("_need")))
    busy = pairs.select(*key, F.explode(F.array(F.col("_pair") - 1, F.col("_pair"))).alias("_piece")).distinct()
    found = items.withColumn("_piece", piece).join(busy, [*key, "_piece"], "left_semi")

    # Block 0 begins where the first full window ends.
    def block_of(seq):
        return F.floor((seq - width) / block)

    # A running sum of what enters and leaves the window costs the same however often an item occurs in it.
    def row(at_block, at, by: int):
        return F.struct(at_block.alias("_block"), at.cast("bigint").alias("_at"), F.lit(by).alias("_by"))

    seq, after = F.col("seq"), block_of(F.col("seq")) + 1
    changes = F.array(row(block_of(seq), seq, 1), row(block_of(seq + width), seq + width, -1))
    carried = F.array(row(after, seq, 1), row(after, after * block + width, 0))
    reaches = block_of(seq + width) == after
    steps = found.select(*key, F.inline(F.when(reaches, F.concat(changes, carried)).otherwise(changes))).filter("_block >= 0")
    # Changes at one position count together, and only the last of them lasts.
    in_order = Window.partitionBy(*key, "_block").orderBy("_at")
    first = F.col("_block") * block + width
    hot = (steps.withColumns({"peak_cnt": F.sum("_by").over(in_order.rangeBetween(Window.unboundedPreceding, 0)),
                              "_next": F.coalesce(F.lead("_at").over(in_order), first + block)})
           .join(needs, "stream_id")
           .filter((F.col("_next") > F.col("_at")) & (F.col("_at") >= first) & (F.col("_at") <= F.col("_length"))
                   & (F.col("peak_cnt") >= F.col("_need")))
           .select(*key, "_block", F.col("_at").alias("from_seq"),
                   F.least(F.col("_next") - 1, F.col("_length")).cast("bigint").alias("to_seq"), "peak_cnt"))
    return _joined(_joined(hot, [*key, "_block"]), key).select(*key, "from_seq", "to_seq", "peak_cnt")
