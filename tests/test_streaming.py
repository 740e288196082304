"""Streaming jobs give the batch rows, across micro-batch cuts and a restart."""

import os
import shutil
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq

from farspark.operators import frequent
from farspark.sources.items import item_events, item_lines, malformed_stream_lines, positioned_items
from farspark.streaming.item_stream import event_stream, land_items, run_prefix
from tests.helpers import rows_of


def split_log(src_folder, dst_folder, parts):
    """Copy the delivery log as ``parts`` files in arrival order, oldest first."""
    table = pq.read_table(os.path.join(src_folder, "item_events.parquet"))
    table = table.take(pc.sort_indices(table, [("received_at", "ascending")]))
    log_dir = os.path.join(dst_folder, "item_events.parquet")
    os.makedirs(log_dir)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(log_dir, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        t = time.time() - 1000 + i
        os.utime(path, (t, t))
        paths.append(path)
    return log_dir, paths


def batch_prefix(spark, folder, n):
    return frequent.prefix(positioned_items(item_lines(item_events(spark, folder))), n)


def test_prefix_stream_equals_batch_across_batches(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    split_log(src, scratch, 6)
    epochs = []
    out = run_prefix(spark, event_stream(spark, scratch, max_files_per_trigger=1), 120,
                     os.path.join(scratch, "job"), lambda df, e, prev: epochs.append(e))
    assert len(epochs) == 6
    assert rows_of(out) == rows_of(batch_prefix(spark, src, 120))


def test_prefix_stream_resumes_without_double_counting(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    _, paths = split_log(src, staging, 4)
    live = os.path.join(scratch, "live", "item_events.parquet")
    os.makedirs(live)
    for p in paths[:2]:
        shutil.copy2(p, live)
    job = os.path.join(scratch, "job")
    run_prefix(spark, event_stream(spark, os.path.dirname(live), max_files_per_trigger=1), 150, job)
    for p in paths[2:]:
        shutil.copy2(p, live)
    out = run_prefix(spark, event_stream(spark, os.path.dirname(live), max_files_per_trigger=1), 150, job)
    assert rows_of(out) == rows_of(batch_prefix(spark, src, 150))
    hist = frequent.histogram(out)
    assert rows_of(hist) == rows_of(frequent.histogram(batch_prefix(spark, src, 150)))


def test_landing_equals_batch_and_quarantines(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    split_log(src, scratch, 3)
    items, bad = land_items(spark, event_stream(spark, scratch, max_files_per_trigger=1), os.path.join(scratch, "job"))
    ev = item_events(spark, src)
    assert rows_of(positioned_items(items)) == rows_of(positioned_items(item_lines(ev)))
    assert rows_of(bad) == rows_of(malformed_stream_lines(ev))


def test_bare_lines_stream_gets_positions_and_stops(spark, scratch):
    from pyspark.sql import functions as F

    from farspark.plans.stream_jobs import frequent_items_from_lines
    from farspark.streaming.item_stream import text_lines
    # Made-up item lines arriving as three text files.
    stream = [7, 3, 7, 9, 7, 3, 1, 7, 3, 5, 7, 2, 3, 7, 8, 7, 3, 4, 7, 6, 9, 9]
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for i, chunk in enumerate([stream[:8], stream[8:16], stream[16:]]):
        path = os.path.join(inbox, f"part-{i}.txt")
        with open(path, "w") as fh:
            fh.write("\n".join(str(v) for v in chunk) + "\n")
        t = time.time() - 100 + i
        os.utime(path, (t, t))
    cat = spark.createDataFrame([(1, "0.25", "0.2", "0.5")], "stream_id int, phi string, epsilon string, delta string") \
        .select("stream_id", *[F.col(c).cast("decimal(6,4)").alias(c) for c in ("phi", "epsilon", "delta")])
    out = frequent_items_from_lines(spark, text_lines(spark, inbox), cat, n=20, out_dir=os.path.join(scratch, "job"))
    exact = sorted(r.item for r in out.filter("method = 'exact'").collect())
    assert exact == [3, 7]


def test_streaming_summaries_equal_batch_across_batches(spark, data_dir, scratch):
    from farspark.plans import stream_jobs
    from farspark.sources.items import stream_catalog
    src = os.path.join(data_dir, "sf0.001")
    split_log(src, scratch, 5)
    shutil.copy2(os.path.join(src, "streams.parquet"), scratch)
    pre = batch_prefix(spark, src, 200)
    cat = stream_catalog(spark, src)
    hist = stream_jobs.stream_histogram(spark, scratch, n=200, files_per_batch=1)
    assert rows_of(hist) == rows_of(frequent.histogram(pre))
    res = stream_jobs.reservoir_sample(spark, scratch, n=200, seed=4, files_per_batch=2)
    assert rows_of(res) == rows_of(frequent.reservoir_sample(pre, cat, seed=4))
    sticky = stream_jobs.sticky_sample(spark, scratch, n=200, seed=4, files_per_batch=2)
    assert rows_of(sticky) == rows_of(frequent.sticky_sample(pre, cat, 200, seed=4))


def test_registered_jobs_continue_in_their_work_dir(spark, data_dir, scratch):
    from farspark.plans import stream_jobs
    src = os.path.join(data_dir, "sf0.001")
    staging, live = os.path.join(scratch, "staging"), os.path.join(scratch, "live")
    os.makedirs(staging)
    _, paths = split_log(src, staging, 2)
    os.makedirs(os.path.join(live, "item_events.parquet"))
    shutil.copy2(os.path.join(src, "streams.parquet"), live)
    jobs = {"read_item_stream": {}, "stream_histogram": {"n": 200}, "reservoir_sample": {"n": 200},
            "sticky_sample": {"n": 200}, "frequent_items_report": {"n": 200}}
    for path in paths:
        shutil.copy2(path, os.path.join(live, "item_events.parquet"))
        found = {name: rows_of(getattr(stream_jobs, name)(spark, live, work_dir=os.path.join(scratch, name), **n))
                 for name, n in jobs.items()}
    for name, n in jobs.items():
        assert found[name] == rows_of(getattr(stream_jobs, name)(spark, src, **n)), name


def test_bad_line_is_set_aside_once(spark, scratch):
    # A made-up bad line that is delivered again in a later batch.
    log = os.path.join(scratch, "item_events.parquet")
    for batch in (1, 2):
        (spark.createDataFrame([(1, 5, batch, "oops"), (1, 6 + batch, batch, "7")], "stream_id int, offset long, batch_id long, payload string")
         .selectExpr("stream_id", "offset", "batch_id", "timestamp_seconds(batch_id) as received_at", "payload")
         .write.mode("append").parquet(log))
        run_prefix(spark, event_stream(spark, scratch), 10, os.path.join(scratch, "job"))
    assert spark.read.parquet(os.path.join(scratch, "job", "quarantine")).count() == 1
