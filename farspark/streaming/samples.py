"""Samples of each stream's first n items, carried from one micro-batch to the next.

Draws are fixed per line, so a sample follows from the lines that count, whatever their
order.  A micro-batch changes the saved sample by the lines that entered the first n and
those that a late, earlier line pushed out; the result equals a sample of the whole prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farspark.functions import params as P
from farspark.functions.hashing import uniform
from farspark.operators.common import max_param, stored, top_per_group
from farspark.operators.frequent import admission_rates, usable_streams
from farspark.streaming.item_stream import PrefixChange, counting

RESERVOIR_SCHEMA = "stream_id int, offset bigint, item bigint, u double, bound double"
TRACKED_SCHEMA = "stream_id int, item bigint, admitted bigint, est_cnt bigint"


def _reservoir_sizes(catalog: DataFrame) -> DataFrame:
    m = P.reservoir_size()
    return usable_streams(catalog).select("stream_id", m.alias("m"), (2 * m + 20).alias("room"))


def updated_reservoir(saved: DataFrame, change: PrefixChange, prefix: DataFrame, catalog: DataFrame, seed: int) -> DataFrame:
    """The saved lines of each usable stream after one micro-batch.

    They are all lines of the prefix whose draw ``u`` is at most ``bound``: about twice the m
    lines of the sample, so that others can take the place of lines that are pushed out.
    The prefix itself is read only for a stream that has fewer than m saved lines left.
    """
    sizes = _reservoir_sizes(catalog)
    draw = uniform(f"reservoir:{seed}", "stream_id", "offset")
    bounds = saved.groupBy("stream_id").agg(F.max("bound").alias("_bound"))
    first = F.least(F.lit(1.0), F.col("room") / F.col("n_items"))
    wanted = (change.ends.join(sizes, "stream_id").join(bounds, "stream_id", "left")
              .select("stream_id", "m", "room", "n_items", F.coalesce("_bound", first).alias("bound")))
    wanted = stored(wanted, "reservoir-bounds")
    new = (change.entered.withColumn("u", draw).join(wanted.select("stream_id", "bound"), "stream_id")
           .filter(F.col("u") <= F.col("bound")))
    held = stored(counting(saved.unionByName(new), change.ends), "reservoir-lines")

    short = (wanted.join(held.groupBy("stream_id").agg(F.count(F.lit(1)).alias("_held")), "stream_id", "left")
             .filter(F.coalesce("_held", F.lit(0)) < F.least("m", "n_items")).select("stream_id"))
    short = stored(short, "reservoirs-to-refill")
    if not short.isEmpty():
        again = prefix.join(short, "stream_id").select("stream_id", "offset", "item", draw.alias("u"), F.lit(1.0).alias("bound"))
        held = held.join(short, "stream_id", "left_anti").unionByName(again)

    held = held.join(sizes.select("stream_id", "room"), "stream_id")
    cuts = (top_per_group(held, ["stream_id"], ["u", "offset"], "room", max_param(sizes, "room"))
            .groupBy("stream_id").agg(F.max("u").alias("_cut"), F.count(F.lit(1)).alias("_kept")))
    return (held.join(cuts, "stream_id").filter(F.col("u") <= F.col("_cut"))
            .withColumn("bound", F.when(F.col("_kept") == F.col("room"), F.col("_cut")).otherwise(F.col("bound")))
            .select("stream_id", "offset", "item", "u", "bound"))


def reservoir_of(saved: DataFrame, catalog: DataFrame) -> DataFrame:
    """The sample within the saved lines: the m smallest draws of each stream."""
    sizes = _reservoir_sizes(catalog)
    return top_per_group(saved.join(sizes, "stream_id"), ["stream_id"], ["u", "offset"], "m",
                         max_param(sizes, "m")).select("stream_id", "offset", "item")


def updated_tracked(saved: DataFrame, change: PrefixChange, catalog: DataFrame, n: int, seed: int) -> DataFrame:
    """The items that sticky sampling tracks after one micro-batch, with their counts.

    Stored lines are read again only for items whose admission is new or moved forward, and
    only from the smallest such admission on; lines that arrive in order need none of them.
    """
    key = ["stream_id", "item"]
    admitted = (change.entered.join(admission_rates(catalog, F.lit(n)), "stream_id")
                .filter(uniform(f"sticky:{seed}", "stream_id", "offset") < F.col("_p"))
                .groupBy(*key).agg(F.min("offset").alias("_new")))
    # An item whose admitting line was pushed out has lost all later lines as well.
    kept = counting(saved.withColumnRenamed("admitted", "offset"), change.ends).withColumnRenamed("offset", "_old")
    moved = F.col("_old").isNull() | (F.col("_new") < F.col("_old"))
    tracked = stored(kept.join(admitted, key, "full").select(
        *key, F.least("_old", "_new").alias("admitted"), F.coalesce(moved, F.lit(False)).alias("_moved"), "est_cnt"), "tracked-items")

    def changes(lines: DataFrame, items: DataFrame, by: int) -> DataFrame:
        return (lines.join(items, key).filter(F.col("offset") >= F.col("admitted"))
                .groupBy(*key).agg((F.count(F.lit(1)) * by).alias("_by")))

    parts = (tracked.filter(~F.col("_moved")).select(*key, F.col("est_cnt").alias("_by"))
             .unionByName(changes(change.entered, tracked.drop("est_cnt"), 1))
             .unionByName(changes(change.left, tracked.filter(~F.col("_moved")).drop("est_cnt"), -1)))
    least = tracked.filter("_moved").agg(F.min("admitted")).first()[0]
    if least is not None:
        again = counting(change.earlier.filter(F.col("offset") >= least), change.ends)
        parts = parts.unionByName(changes(again, tracked.filter("_moved").drop("est_cnt"), 1))
    return (tracked.drop("est_cnt", "_moved").join(parts.groupBy(*key).agg(F.sum("_by").cast("bigint").alias("est_cnt")), key)
            .select(*key, "admitted", "est_cnt"))
