"""Centres among inliers only, against a plain traversal of the same points."""

import math
import os
from collections import defaultdict

from farspark.plans import point_jobs


def test_centres_are_chosen_among_inliers(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    counts, sets = defaultdict(list), {r.set_id: r for r in spark.read.parquet(f"{folder}/point_sets.parquet").collect()}
    for r in point_jobs.neighbor_counts(spark, folder).collect():
        s = sets[r.set_id]
        if s.m >= 0 and s.k >= 1 and r.n_neighbors > s.m:
            counts[r.set_id].append((r.point_id, r.x, r.y))
    expected = set()
    for set_id, points in counts.items():
        points.sort()
        centres, near = [], [(math.inf, 0)] * len(points)
        at = 0
        while len(centres) < sets[set_id].k:
            centres.append(points[at])
            _, x, y = points[at]
            near = [min(n, (math.sqrt((p[1] - x) * (p[1] - x) + (p[2] - y) * (p[2] - y)), len(centres))) for n, p in zip(near, points)]
            far = max(n[0] for n in near)
            if far == 0:
                break
            at = [n[0] for n in near].index(far)
        for rank, centre in enumerate(centres, 1):
            served = [d for d, owner in near if owner == rank]
            expected.add((set_id, rank, *centre, len(served), max(served)))
    found = point_jobs.kcenter_without_outliers(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_no_table_stays_persisted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    point_jobs.outlier_summary(spark, folder).collect()
    point_jobs.kcenter_radius(spark, folder).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= before
