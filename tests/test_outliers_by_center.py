"""Counts per centre add up to the counts per set that other jobs give."""

import os
from collections import Counter

from farspark.plans import point_jobs


def test_counts_add_up_over_each_set(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = point_jobs.outliers_by_center(spark, folder).collect()
    points, outliers = Counter(), Counter()
    for r in rows:
        points[r.set_id] += r.n_points
        outliers[r.set_id] += r.n_outliers
        assert r.n_sure + r.n_uncertain <= r.n_points
    sizes = {r.set_id: r.n_points for r in point_jobs.point_count(spark, folder).collect()}
    exact = {r.set_id: r.n_outliers for r in point_jobs.exact_outlier_count(spark, folder).collect()}
    assert points and all(points[s] == sizes[s] and outliers[s] == exact[s] for s in points)
    assert len({(r.set_id, r.center_rank) for r in rows}) == len(rows)
