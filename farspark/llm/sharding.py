"""Shards of nearly equal size in bytes, by range partitioning with sampled splitters.

Records are ordered by a hash of their text, so equal texts lie together.  Keys are drawn
with a probability in proportion to their record's size, and quantiles of the draw cut
the key space into ranges.  A range that turns out overfull, such as one with a text that
a third of all records share, is subdivided by a hash of the record's id.  Each record's
place in the running total of bytes then names its shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farspark.functions.hashing import uniform
from farspark.llm.running import running_totals

SHARDS = 8
RANGES = 64
DRAWS = 4096
RANGE_BYTES = 64 << 20


def splitters(sized: DataFrame, total: int, ranges: int = RANGES, draws: int = DRAWS) -> list[int]:
    """Quantile boundaries of about ``draws`` keys, drawn with probability in proportion to size."""
    chance = F.col("_size") * (draws / max(total, 1))
    keys = sorted(r[0] for r in sized.filter(uniform("splitters", "_key", "_id") < chance).select("_key").collect())
    return sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []


def range_of(key: Column, bounds: list[int], first: int = 0) -> Column:
    """Number of boundaries at or below ``key``, by binary search."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return (F.when(key < bounds[mid], range_of(key, bounds[:mid], first))
            .otherwise(range_of(key, bounds[mid + 1:], first + mid + 1)))


def assign_shards(records: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``records`` with ``size``, ``shard`` and ``slot``, the gapless place within the shard.

    Size is the text's UTF-8 bytes plus one, so null and empty texts count one.  Shards
    differ by at most about the largest record.  Repeated rows take places side by side; a
    null id is an id like any other.  An empty table gives no rows.  Columns of the input
    named size, shard or slot are replaced.
    """
    records = records.drop("size", "shard", "slot")
    sized = records.withColumns({
        "_size": F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1,
        "_key": F.xxhash64(F.coalesce(F.col(text), F.lit(""))), "_id": F.xxhash64(F.lit("id"), F.col(key))})
    total = sized.agg(F.sum("_size")).first()[0] or 0
    ranged = sized.withColumn("_range", range_of(F.col("_key"), splitters(sized, total)))
    held = {r[0]: r[1] for r in ranged.groupBy("_range").agg(F.sum("_size")).collect()}
    parts = F.element_at(F.create_map(*[F.lit(x) for r, b in held.items() for x in (r, math.ceil(b / range_bytes))]),
                         F.col("_range")) if held else F.lit(1)
    split = ranged.withColumn("_part", F.pmod(F.col("_id"), parts))
    placed = running_totals(split.withColumn("_all", F.lit(0)), ["_all"], ["_range", "_part"],
                            [F.col("_key"), F.col("_id")], "_size", "_before", "_position")
    shard = F.least(F.floor((F.col("_before") + F.col("_size") / 2) * shards / max(total, 1)), F.lit(shards - 1))
    placed = placed.withColumn("shard", shard.cast("int"))
    first = {r[0]: r[1] for r in placed.groupBy("shard").agg(F.min("_position")).collect()}
    start = F.element_at(F.create_map(*[F.lit(x) for kv in first.items() for x in kv]), F.col("shard")) \
        if first else F.lit(0)
    return placed.select(*records.columns, F.col("_size").alias("size"), "shard",
                         (F.col("_position") - start).cast("long").alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place, with a checksum of its text."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    checksum = F.crc32(F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8"))
    return assign_shards(docs.withColumn("text_crc32", checksum)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
