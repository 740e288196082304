"""Reports whose every figure can be worked out by hand, on made-up tables."""

import datetime
from decimal import Decimal

from farspark.plans import point_jobs, stream_jobs

NOW = datetime.datetime(2026, 3, 1)


def stream_tables(spark, folder):
    # Four lines, so a reservoir of four and a sampling rate above 1 keep everything.
    spark.createDataFrame([(1, "made up", Decimal("0.3"), Decimal("0.2"), Decimal("0.1"), NOW, "host")],
                          "stream_id int, stream_name string, phi decimal(6,4), epsilon decimal(6,4), delta decimal(6,4), "
                          "opened_at timestamp, source_host string").write.parquet(f"{folder}/streams.parquet")
    spark.createDataFrame([(1, i, 1, NOW, item) for i, item in enumerate(["5", "7", "5", "9", "5"])],
                          "stream_id int, offset long, batch_id long, received_at timestamp, payload string"
                          ).write.parquet(f"{folder}/item_events.parquet")


def test_summary_counts_what_each_method_holds_and_reports(spark, scratch):
    stream_tables(spark, scratch)
    rows = {r.method: (r.structure_size, r.n_reported) for r in stream_jobs.frequent_items_summary(spark, scratch, n=4).collect()}
    assert rows == {"exact": (3, 1), "reservoir": (4, 3), "sticky": (3, 3)}


def test_accuracy_tells_hits_from_false_reports(spark, scratch):
    stream_tables(spark, scratch)
    rows = sorted(tuple(r) for r in stream_jobs.sampler_accuracy(spark, scratch, n=4).collect())
    assert rows == [(1, "reservoir", 1, 3, 1, 2), (1, "sticky", 1, 3, 1, 2)]


def test_items_tracked_from_their_first_line_have_no_error(spark, scratch):
    stream_tables(spark, scratch)
    rows = sorted(tuple(r) for r in stream_jobs.sticky_count_error(spark, scratch, n=4).collect())
    assert rows == [(1, 5, 2, 2, 0), (1, 7, 1, 1, 0), (1, 9, 1, 1, 0)]


def test_two_pairs_of_points_have_radius_one_in_any_number_of_groups(spark, scratch):
    spark.createDataFrame([(i + 1, 1, x, 0.0) for i, x in enumerate((0.0, 1.0, 10.0, 11.0))],
                          "point_id long, set_id int, x double, y double").write.parquet(f"{scratch}/points.parquet")
    spark.createDataFrame([(1, 1.0, 1, 2, 1)], "set_id int, d double, m int, k int, l int").write.parquet(f"{scratch}/point_sets.parquet")
    rows = sorted(tuple(r) for r in point_jobs.coreset_radius_sweep(spark, scratch).collect())
    assert rows == [(1, groups, 1.0, 1.0) for groups in (1, 2, 4, 8, 16)]
