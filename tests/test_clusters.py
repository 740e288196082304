"""Clusters of linked points against links followed one by one."""

import math
import os

import pytest

from farspark.operators import clusters
from farspark.plans import point_jobs
from tests.test_properties import SCHEMA, random_sets


def brute_force(rows):
    group = {r[1]: r[1] for r in rows}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1] and (a[2] - b[2]) * (a[2] - b[2]) + (a[3] - b[3]) * (a[3] - b[3]) <= a[4] * a[4]:
                low, high = sorted((root(a[1]), root(b[1])))
                group[high] = low
    return {p: root(p) for p in group}


def found(spark, rows):
    return {r.point_id: r.cluster_id for r in clusters.linked_groups(spark.createDataFrame(rows, SCHEMA), ["set_id"]).collect()}


@pytest.mark.parametrize("seed", [31, 32])
def test_clusters_equal_brute_force(spark, seed):
    rows = random_sets(seed)
    # Made-up far readings, two of them at one spot.
    rows += [(0, 10**6 + i, x, 0.0, *rows[0][4:]) for i, x in enumerate((1e30, 1e30, 3.4e38))]
    assert found(spark, rows) == brute_force(rows)


def test_a_chain_is_one_cluster(spark):
    turn = [(math.cos(i / 500) * 450, math.sin(i / 500) * 450) for i in range(1000)]
    rows = [(1, (i * 7919) % 1000, x, y, 0.91, 0, 1, 1) for i, (x, y) in enumerate(turn)]
    assert set(found(spark, rows).values()) == {0}


def test_no_points_give_no_clusters(spark):
    assert found(spark, []) == {}


def test_job_clusters_the_inliers_of_each_set(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = {r.point_id: r.cluster_id for r in point_jobs.density_clusters(spark, folder).collect()}
    d_of = {r.set_id: (r.d, r.m) for r in spark.read.parquet(f"{folder}/point_sets.parquet").collect()}
    counted = point_jobs.neighbor_counts(spark, folder).collect()
    inliers = [(r.set_id, r.point_id, r.x, r.y, d_of[r.set_id][0]) for r in counted if 0 <= d_of[r.set_id][1] < r.n_neighbors]
    assert got == brute_force(inliers)
