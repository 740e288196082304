"""Statistical laws of the two samplers, over many independent streams in one job."""

from pyspark.sql import functions as F

from farspark.functions.hashing import uniform
from farspark.operators import frequent
from farspark.sources.items import item_lines, positioned_items

N_STREAMS = 300


def many_streams(spark, stream, phi, eps, delta):
    # Made-up items: the same sequence replayed as many streams, each with its own draws.
    rows = [(s, i, str(v)) for s in range(1, N_STREAMS + 1) for i, v in enumerate(stream)]
    ev = spark.createDataFrame(rows, "stream_id int, offset bigint, payload string")
    cat = spark.range(1, N_STREAMS + 1).select(
        F.col("id").cast("int").alias("stream_id"), F.lit(phi).cast("decimal(6,4)").alias("phi"),
        F.lit(eps).cast("decimal(6,4)").alias("epsilon"), F.lit(delta).cast("decimal(6,4)").alias("delta"))
    return positioned_items(item_lines(ev)), cat


def test_reservoir_positions_are_uniform(spark):
    stream = list(range(40))
    pre, cat = many_streams(spark, stream, "0.25", "0.1", "0.1")
    sample = frequent.reservoir_sample(pre, cat, seed=5)
    per_stream = {r.stream_id: r["count"] for r in sample.groupBy("stream_id").count().collect()}
    assert set(per_stream.values()) == {4}
    rate = {r.seq: r["count"] / N_STREAMS for r in sample.groupBy("seq").count().collect()}
    assert len(rate) == 40
    assert all(abs(v - 0.1) < 0.07 for v in rate.values())
    assert abs(sum(rate.values()) / 40 - 0.1) < 1e-9


def test_sticky_estimates_and_misses(spark):
    stream = ([1, 2, 3, 1, 4, 1, 5, 6, 1, 7] * 10)
    n = len(stream)
    pre, cat = many_streams(spark, stream, "0.2", "0.1", "0.1")
    sticky = frequent.sticky_sample(pre, cat, n, seed=11)
    hist = frequent.histogram(pre)
    joined = sticky.join(hist, ["stream_id", "item"]).collect()
    assert all(1 <= r.est_cnt <= r.cnt for r in joined)
    lengths = frequent.stream_lengths(pre)
    reported = frequent.sticky_frequent(sticky, lengths, cat)
    hits = reported.filter(F.col("item") == 1).count()
    assert hits / N_STREAMS >= 1 - 0.1 - 0.05
    true_cnt = {r.item: r.cnt for r in hist.filter("stream_id = 1").collect()}
    assert all(true_cnt[r.item] >= 0.1 * n for r in reported.collect())


def test_reservoir_keeps_the_smallest_draws(spark):
    pre, cat = many_streams(spark, list(range(300)), "0.05", "0.01", "0.1")
    draws = pre.withColumn("u", uniform("reservoir:2", "stream_id", "offset")).collect()
    expected = set()
    for stream in {r.stream_id for r in draws}:
        own = sorted((r.u, r.seq) for r in draws if r.stream_id == stream)
        expected |= {(stream, seq) for _, seq in own[:20]}
    found = frequent.reservoir_sample(pre, cat, seed=2).collect()
    assert len(found) == len(expected) and {(r.stream_id, r.seq) for r in found} == expected
