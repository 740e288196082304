"""The running report of frequent items against counts worked out by hand."""

import os
import time

import pyarrow.parquet as pq

from farspark.plans import stream_jobs


def test_report_follows_each_batch(spark, scratch):
    # Made-up lines in two deliveries; a late line in the second pushes the last one out of the first four.
    log = os.path.join(scratch, "item_events.parquet")
    os.makedirs(log)
    deliveries = [[(1, 2, "5"), (1, 3, "5"), (1, 4, "6"), (1, 5, "7")], [(1, 1, "6"), (1, 3, "5"), (1, 9, "7"), (2, 1, "8")]]
    for i, lines in enumerate(deliveries):
        rows = spark.createDataFrame(lines, "stream_id int, offset long, payload string").selectExpr(
            "stream_id", "offset", f"{i}L as batch_id", f"timestamp_seconds({i}) as received_at", "payload")
        path = os.path.join(log, f"part-{i}.parquet")
        pq.write_table(rows.toArrow(), path)
        os.utime(path, (time.time() - 100 + i,) * 2)
    (spark.createDataFrame([(1, "0.5"), (2, "0.5"), (3, "0.5")], "stream_id int, phi string")
     .selectExpr("stream_id", "cast(phi as decimal(6,4)) as phi", "cast(0.1 as decimal(6,4)) as epsilon", "cast(0.1 as decimal(6,4)) as delta")
     .write.parquet(os.path.join(scratch, "streams.parquet")))
    found = stream_jobs.running_frequent_items(spark, scratch, n=4, files_per_batch=1)
    assert found.columns == ["batch", "stream_id", "n_items", "item", "cnt"]
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 4, 5, 2), (1, 1, 4, 5, 2), (1, 1, 4, 6, 2), (1, 2, 1, 8, 1)]
