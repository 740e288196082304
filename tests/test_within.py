"""Counting neighbours by blocks and strips against all pairs."""

import time

import numpy as np
import pytest

from farspark.operators import neighbors
from farspark.operators.within import count_within
from tests.test_properties import SCHEMA, brute_counts, random_sets


def test_counts_equal_all_pairs():
    # Made-up coordinates: rounded, so that many lie exactly at the distance, some far out, some too far for squares.
    rng = np.random.default_rng(3)
    for trial in range(150):
        n, d = int(rng.integers(1, 400)), float(rng.choice([0.05, 0.3, 1, 2.5, 30, 1e-200, 1e150]))
        xy = np.round(rng.normal(0, rng.choice([0.1, 1, 10]), (n, 2)) + rng.choice([0, 1e6]), int(rng.integers(0, 4)))
        if trial % 3 == 0:
            xy[:3] = [[1e30, 0], [1.7e308, 0], [-1.7e308, 1.7e308]][:n]
        x, y, w = *xy.T, rng.integers(1, 4, n)
        with np.errstate(over="ignore"):
            squares = (x[:, None] - x) ** 2 + (y[:, None] - y) ** 2
        assert count_within(x, y, x, y, w, d).tolist() == ((squares <= d * d) * w).sum(axis=1).tolist()


def test_crowded_points_are_not_compared_one_by_one():
    x, y = np.random.default_rng(5).normal(0, 1, (2, 200_000))
    begun = time.process_time()
    counts = count_within(x, y, x, y, np.ones(len(x), np.int64), 1.0)
    # Forty billion pairs.
    assert time.process_time() - begun < 120
    assert counts[:20].tolist() == [np.count_nonzero((x[i] - x) ** 2 + (y[i] - y) ** 2 <= 1) for i in range(20)]


@pytest.mark.parametrize("block", [5, 100])
def test_blocks_add_up(spark, monkeypatch, block):
    monkeypatch.setattr(neighbors, "BLOCK", block)
    rows = random_sets(31, n_sets=8, max_n=60)
    # Many readings on one line, most of them at one spot.
    rows += [(50, 10_000 + i, 1.0 if i % 7 else float(i), float(i % 5 and i), 9.0, 6, 1, 1) for i in range(300)]
    counts = neighbors.point_neighbor_counts(spark.createDataFrame(rows, SCHEMA), ["set_id"]).collect()
    assert {r.point_id: r.n_neighbors for r in counts} == brute_counts(rows)
