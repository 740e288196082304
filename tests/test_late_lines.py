"""Samples that follow a stream equal those of the whole prefix when lines arrive in any order."""

import os
import random

import pyarrow.parquet as pq

from farspark.operators import frequent
from farspark.plans import stream_jobs
from farspark.sources.items import item_events, item_lines, positioned_items, stream_catalog
from tests.helpers import rows_of


def shuffled_log(spark, folder, batches=3):
    """A made-up log: a stream in random order, one backwards, a short one; some lines come twice."""
    rng = random.Random(5)
    first = [(1, o, str(rng.choice([7, 7, 7, 8, 9, o]))) for o in range(-40, 360)]
    rng.shuffle(first)
    second = [(2, 40_000 - 200 * o, str(o % 5) if o % 9 else "no item") for o in range(300)]
    lines = first + second + [(3, 9, "1"), (3, 2, "1"), (3, 5, "4")]
    lines.sort(key=lambda line: rng.random() if line[0] != 2 else -line[1] / 40_000)
    lines += rng.sample(lines, 60)
    log = os.path.join(folder, "item_events.parquet")
    os.makedirs(log)
    size = -(-len(lines) // batches)
    for i in range(batches):
        part = spark.createDataFrame(lines[i * size:(i + 1) * size], "stream_id int, offset long, payload string").selectExpr(
            "stream_id", "offset", f"{i}L as batch_id", f"timestamp_seconds({i}) as received_at", "payload")
        pq.write_table(part.toArrow(), os.path.join(log, f"part-{i}.parquet"))
    spark.createDataFrame([(s, "0.1", "0.09", "0.5") for s in (1, 2, 3)], "stream_id int, phi string, epsilon string, delta string") \
        .selectExpr("stream_id", *[f"cast({c} as decimal(6,4)) as {c}" for c in ("phi", "epsilon", "delta")]) \
        .write.parquet(os.path.join(folder, "streams.parquet"))


def test_samples_follow_lines_in_any_order(spark, scratch):
    shuffled_log(spark, scratch)
    cat = stream_catalog(spark, scratch)
    pre = frequent.prefix(positioned_items(item_lines(item_events(spark, scratch))), 150).persist()
    assert rows_of(stream_jobs.stream_histogram(spark, scratch, n=150, files_per_batch=1)) == rows_of(frequent.histogram(pre))
    assert (rows_of(stream_jobs.reservoir_sample(spark, scratch, n=150, seed=3, files_per_batch=1))
            == rows_of(frequent.reservoir_sample(pre, cat, seed=3)))
    tracked = frequent.sticky_sample(pre, cat, 150, seed=3)
    assert 0 < tracked.count() < frequent.histogram(pre).count()
    assert rows_of(stream_jobs.sticky_sample(spark, scratch, n=150, seed=3, files_per_batch=1)) == rows_of(tracked)


def test_small_batch_writes_its_own_lines_only(spark, scratch):
    # Made-up lines: 3,000 in a first delivery, then five more, one of them known.
    log, job = os.path.join(scratch, "item_events.parquet"), os.path.join(scratch, "job")
    for batch, (first, last) in enumerate([(0, 3000), (2999, 3004)]):
        (spark.range(first, last).selectExpr("1 as stream_id", "id as offset", f"{batch}L as batch_id",
                                             f"timestamp_seconds({batch}) as received_at", "cast(id % 10 as string) as payload")
         .write.mode("append").parquet(log))
        out = stream_jobs.stream_prefix(spark, scratch, n=5000, work_dir=job)
    assert out.count() == 3004
    assert [spark.read.parquet(os.path.join(job, "items", f"epoch={e}")).count() for e in (0, 1)] == [3000, 4]
