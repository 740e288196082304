"""The item delivery log and the stream catalog.

Each row of ``item_events`` is one delivered line of one stream.  Deliveries sharing
(stream_id, offset) are the same line (replays after restarts and exact duplicates);
a line is an *item* when its payload is an optional sign and Unicode decimal digits
whose value fits a signed 64-bit integer.  ``seq`` is the 1-based position of a line
among the item lines of its stream, in offset order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farspark.functions.parsing import parse_item
from farspark.operators.blocked import later_minimum, running_rank
from farspark.operators.common import stored
from farspark.sources.tables import read_table

STREAM_PARAMS = ["stream_id", "phi", "epsilon", "delta"]


def item_events(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "item_events")


def stream_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "streams").select(*STREAM_PARAMS)


def stream_lines(events: DataFrame) -> DataFrame:
    """One row per (stream_id, offset) with its payload and parsed item (null if not an item)."""
    lines = events.select("stream_id", "offset", "payload").dropDuplicates(["stream_id", "offset"])
    return lines.withColumn("item", parse_item(F.col("payload")))


def item_lines(events: DataFrame) -> DataFrame:
    return stream_lines(events).filter(F.col("item").isNotNull()).select("stream_id", "offset", "item")


def items_by_day(events: DataFrame) -> DataFrame:
    """``stream_id, day, item`` of each item line, on the UTC day of its first delivery."""
    first = events.groupBy("stream_id", "offset").agg(F.min("received_at").alias("at"), F.first("payload").alias("payload"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("at") / 86_400_000_000).cast("int"))
    return first.select("stream_id", day.alias("day"), parse_item(F.col("payload")).alias("item")).filter("item is not null")


def events_of_first_items(events: DataFrame, n: int) -> DataFrame:
    """The deliveries that can belong to the first ``n`` items of their stream.

    Distinct item offsets are counted exactly as bitmaps of 32,768 neighbouring offsets,
    merged before the shuffle.  The block in which a stream reaches n items is the last
    one it needs, so later deliveries are never shuffled.
    """
    block = F.bitmap_bucket_number("offset")
    counts = (events.filter(parse_item(F.col("payload")).isNotNull()).groupBy("stream_id", block.alias("block"))
              .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("offset"))).alias("items")))
    total = F.sum("items").over(Window.partitionBy("stream_id").orderBy("block"))
    last = (counts.withColumn("total", total).filter(F.col("total") >= n)
            .groupBy("stream_id").agg(F.min("block").alias("_last")))
    return (events.join(stored(last, "last-blocks"), "stream_id", "left")
            .filter(F.col("_last").isNull() | (block <= F.col("_last"))).drop("_last"))


def malformed_stream_lines(events: DataFrame) -> DataFrame:
    """Lines whose payload is not an item, unchanged: the quarantine table."""
    return stream_lines(events).filter(F.col("item").isNull()).select("stream_id", "offset", "payload")


def positioned_items(items: DataFrame) -> DataFrame:
    """Add ``seq`` to ``stream_id, offset, item`` rows (one row per offset)."""
    return running_rank(items, "stream_id", "offset", "seq").select("stream_id", "offset", "seq", "item")


def stream_ingest_stats(events: DataFrame) -> DataFrame:
    """Per stream: deliveries, distinct lines, items, bad lines, redeliveries, offsets, arrival span."""
    rows = events.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    lines = stream_lines(events).groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("item").alias("n_items"))
    return (rows.join(lines, "stream_id")
            .select("stream_id", "n_rows", "n_lines", "n_items",
                    (F.col("n_lines") - F.col("n_items")).alias("n_bad"),
                    (F.col("n_rows") - F.col("n_lines")).alias("n_redelivered"),
                    "min_offset", "max_offset", "first_received", "last_received"))


def redelivered_events(events: DataFrame) -> DataFrame:
    """Offsets delivered more than once, with how often and in which batches."""
    return (events.groupBy("stream_id", "offset").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
        F.min("received_at").alias("first_received"))
        .filter(F.col("n_deliveries") > 1))


def out_of_order_events(events: DataFrame) -> DataFrame:
    """Lines whose first arrival is later than the first arrival of some higher offset."""
    first = events.groupBy("stream_id", "offset").agg(F.min("received_at").alias("_fa"))
    with_later = later_minimum(first, "stream_id", "offset", "_fa", "_later_fa")
    return with_later.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_fa") > F.col("_later_fa")).alias("n_late"))
