"""Frequent items over the first n items of each stream: exact, reservoir and sticky sampling.

Input is a positioned item table ``stream_id, offset, seq, item`` (one row per line).
Streams are independent and their parameters come from the catalog (phi, epsilon,
delta as decimals).  Thresholds are compared exactly on the decimals, so 7 of 100 at
phi = 0.07 qualifies.

Randomness is a hash of (salt, stream_id, offset): every position draws the same
number whatever the partitioning or arrival order, so results are repeatable for a
seed and batch and streaming runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farspark.functions import params as P
from farspark.functions.hashing import uniform
from farspark.operators.common import stored

KEY = ["stream_id"]


def prefix(items: DataFrame, n: int) -> DataFrame:
    """The first ``n`` items of each stream (all of them for a shorter stream)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return items.filter(F.col("seq") <= F.lit(n))


def stream_lengths(pre: DataFrame) -> DataFrame:
    """n' per stream: the number of items in its prefix."""
    return pre.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_items"))


def histogram(pre: DataFrame) -> DataFrame:
    """Exact count of each item in each stream's prefix (partial counts per task first)."""
    return pre.groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("cnt"))


def usable_streams(catalog: DataFrame) -> DataFrame:
    return catalog.filter(P.stream_ok())


def exact_frequent(hist: DataFrame, lengths: DataFrame, catalog: DataFrame) -> DataFrame:
    """Items with cnt >= phi * n', exactly in decimal arithmetic."""
    par = usable_streams(catalog).select("stream_id", "phi")
    return (hist.join(lengths, KEY).join(par, KEY)
            .filter(F.col("cnt") >= F.col("phi") * F.col("n_items").cast("decimal(20,0)"))
            .select("stream_id", "item", "cnt"))


def threshold_sweep(hist: DataFrame, lengths: DataFrame, phis) -> DataFrame:
    """Exact frequent items of every stream for each threshold in ``phis``."""
    phi_arr = F.array(*[F.lit(str(p)).cast("decimal(6,4)") for p in phis])
    return (hist.join(lengths, KEY).withColumn("phi", F.explode(phi_arr))
            .filter(F.col("cnt") >= F.col("phi") * F.col("n_items").cast("decimal(20,0)"))
            .select("stream_id", "phi", "item", "cnt"))


def reservoir_sample(pre: DataFrame, catalog: DataFrame, seed: int = 42) -> DataFrame:
    """A uniform sample without replacement of m = ceil(1/phi) positions per usable stream.

    Keeping the m smallest of independent uniform priorities is a uniform m-subset (the
    order-statistics view of reservoir sampling).  To find them without ordering a
    stream in one task, rows are first cut at a priority t chosen so that a stream of n'
    items keeps about m + 4*sqrt(m) + 10 of them; a stream left with fewer than min(m, n')
    candidates (a more than four-sigma event) is redone without the cut, so the result is
    exact.  Only the candidates, a few times m per stream, are then ranked.
    """
    par = usable_streams(catalog).select("stream_id", P.reservoir_size().alias("m"))
    scored = pre.join(par, KEY).withColumn("_u", uniform(f"reservoir:{seed}", "stream_id", "offset"))
    lengths = stream_lengths(pre).join(par, KEY)
    keep = F.col("m") + F.lit(4.0) * F.sqrt(F.col("m")) + F.lit(10.0)
    cuts = lengths.select("stream_id", "m", F.least(F.lit(1.0), keep / F.col("n_items")).alias("_t"),
                          F.least(F.col("m"), F.col("n_items")).alias("_need"))
    cuts = stored(cuts, "reservoir-cuts")
    cand = scored.drop("m").join(cuts, KEY).filter(F.col("_u") <= F.col("_t"))
    short = (cand.groupBy("stream_id").agg(F.count(F.lit(1)).alias("_got"))
             .join(cuts, KEY, "right").filter(F.coalesce(F.col("_got"), F.lit(0)) < F.col("_need"))
             .select("stream_id").collect())
    if short:
        redo = [r["stream_id"] for r in short]
        cand = cand.filter(~F.col("stream_id").isin(redo)).unionByName(
            scored.drop("m").join(cuts, KEY).filter(F.col("stream_id").isin(redo)))
    w = Window.partitionBy(*KEY).orderBy("_u", "seq")
    return (cand.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= F.col("m"))
            .select("stream_id", "seq", "item"))


def reservoir_frequent(sample: DataFrame) -> DataFrame:
    return sample.select("stream_id", "item").distinct()


def admission_rates(catalog: DataFrame, length: Column) -> DataFrame:
    """``stream_id, _p``: the chance p = min(1, r/n) at which each usable stream admits an item."""
    return usable_streams(catalog).select(
        "stream_id", F.least(F.lit(1.0), P.sticky_r() / length.cast("double")).alias("_p"))


def sticky_sample(pre: DataFrame, catalog: DataFrame, n: int | str, seed: int = 42) -> DataFrame:
    """Sticky sampling with the known length n: ``stream_id, item, est_cnt``.

    ``n`` is a number, or the column of ``catalog`` that holds each stream's own.

    Walking positions in order, an untracked item is admitted at each occurrence with
    probability p = min(1, r/n), r = ln(1/(phi*delta))/epsilon; once admitted, every
    later occurrence counts.  Since draws are fixed per position, the admitting
    occurrence is the first one whose draw succeeds, so the estimate is the number of
    occurrences from there on: one aggregate finds the admissions (about r per stream),
    a second counts from them, and no stream or item is ever ordered in one task.
    """
    par = admission_rates(catalog, F.col(n) if isinstance(n, str) else F.lit(n))
    drawn = pre.join(par, KEY).withColumn("_u", uniform(f"sticky:{seed}", "stream_id", "offset"))
    admitted = (drawn.groupBy("stream_id", "item")
                .agg(F.min(F.when(F.col("_u") < F.col("_p"), F.col("seq"))).alias("_adm"))
                .filter(F.col("_adm").isNotNull()))
    # About r admissions per stream.  Their size is known once they are stored, so the
    # planner broadcasts them and the hot items' rows do not gather in one join task.
    return (pre.join(stored(admitted, "admitted-items"), ["stream_id", "item"])
            .filter(F.col("seq") >= F.col("_adm"))
            .groupBy("stream_id", "item").agg(F.count(F.lit(1)).alias("est_cnt")))


def sticky_frequent(sticky: DataFrame, lengths: DataFrame, catalog: DataFrame) -> DataFrame:
    """Tracked items with est_cnt >= (phi - epsilon) * n', exactly in decimal."""
    par = usable_streams(catalog).select("stream_id", (F.col("phi") - F.col("epsilon")).alias("_t"))
    return (sticky.join(lengths, KEY).join(par, KEY)
            .filter(F.col("est_cnt") >= F.col("_t") * F.col("n_items").cast("decimal(20,0)"))
            .select("stream_id", "item", "est_cnt"))


def label_estimates(reservoir_items: DataFrame, sticky_items: DataFrame, exact: DataFrame) -> DataFrame:
    """``stream_id, method, item, is_true_frequent`` for every item a sampler reports."""
    reported = (reservoir_items.select("stream_id", F.lit("reservoir").alias("method"), "item")
                .unionByName(sticky_items.select("stream_id", F.lit("sticky").alias("method"), "item")))
    truth = exact.select("stream_id", "item", F.lit(True).alias("_t"))
    return (reported.join(truth, ["stream_id", "item"], "left")
            .select("stream_id", "method", "item", F.coalesce("_t", F.lit(False)).alias("is_true_frequent")))


def item_share(hist: DataFrame) -> DataFrame:
    """Per stream: items, distinct items and the most common item's share (ties to the smaller item)."""
    return hist.groupBy("stream_id").agg(
        F.sum("cnt").cast("bigint").alias("n_items"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.max(F.struct(F.col("cnt"), F.bitwise_not(F.col("item")).alias("_inv"), F.col("item"))).alias("_top")
    ).select("stream_id", "n_items", "n_distinct", F.col("_top.item").alias("top_item"),
             F.col("_top.cnt").alias("top_cnt"),
             (F.col("_top.cnt") / F.col("n_items")).cast("double").alias("top_share"))
