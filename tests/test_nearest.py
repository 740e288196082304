"""Distances to the (m+1)-th nearest point against all pairs."""

import math

import numpy as np
import pytest

from farspark.operators import nearest, neighbors
from farspark.operators.closest import Closest
from tests.test_far_readings import FAR
from tests.test_properties import SCHEMA, random_sets


def brute_force(rows):
    out = {}
    for s in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == s]
        x, y = np.array([r[2] for r in mine]), np.array([r[3] for r in mine])
        with np.errstate(over="ignore"):
            dx, dy = x[:, None] - x, y[:, None] - y
            near = np.sort(np.sqrt(dx * dx + dy * dy), axis=1)
        out |= {r[1]: float(near[i, r[5]]) if r[5] < len(mine) else None for i, r in enumerate(mine)}
    return out


def reach(spark, rows):
    return {r.point_id: r.min_d for r in nearest.reach_to_neighbours(spark.createDataFrame(rows, SCHEMA), ["set_id"]).collect()}


@pytest.mark.parametrize(("leaf", "crowd"), [(128, 100), (4, 3)])
def test_distances_equal_brute_force(spark, monkeypatch, leaf, crowd):
    monkeypatch.setattr(nearest, "LEAF", leaf)
    monkeypatch.setattr(nearest, "CROWD", crowd)
    rows = random_sets(21, n_sets=20, max_n=60)
    top = max(r[1] for r in rows) + 1
    rows += [(0, top + i, x, y, *rows[0][4:]) for i, (x, y) in enumerate(FAR)]
    # Made-up trouble for quantiles: many readings on one line, most of them at one spot.
    rows += [(50, top + 100 + i, 1.0 if i % 7 else float(i), float(i % 5 and i), 1.0, 6, 1, 1) for i in range(300)]
    assert reach(spark, rows) == brute_force(rows)


def test_distance_decides_who_is_an_outlier(spark):
    rows = random_sets(22, n_sets=15)
    found = reach(spark, rows)
    outliers = {r.point_id for r in neighbors.outlier_points(spark.createDataFrame(rows, SCHEMA), ["set_id"]).collect()}
    clear = [r for r in rows if found[r[1]] is None or not math.isclose(found[r[1]], r[4], rel_tol=1e-9)]
    assert all((r[1] in outliers) == (found[r[1]] is None or r[4] < found[r[1]]) for r in clear)


def test_only_the_near_edge_of_a_cluster_is_searched(spark):
    rng = np.random.default_rng(4)
    cluster = [(1, i, float(x), float(y), 1.0, 5, 1, 1) for i, (x, y) in enumerate(rng.normal(0, 1, (20_000, 2)))]
    rows = spark.createDataFrame(cluster + [(1, 50_000, 1e6, 0.0, 1.0, 5, 1, 1)], SCHEMA)
    coords = rows.selectExpr("set_id", "m", "x", "y", "1L as w")
    nodes, held, depth = nearest._tree(coords, ["set_id"])
    per_leaf = nearest._near_leaves(nodes, held, ["set_id"], depth).groupBy("query").count().agg({"count": "max"}).first()[0]
    assert per_leaf < 200


def test_only_coordinates_at_the_edge_leave_their_leaf(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 4_000)
    rng = np.random.default_rng(5)
    # Made-up readings: a dense cluster and some far ones, each in its own direction.
    x, y = rng.normal(0, 1, (2, 20_000))
    x[:100], y[:100] = x[:100] * 1e5, y[:100] * 1e5
    coords = spark.createDataFrame([(1, 5, float(a), float(b), 1) for a, b in zip(x, y)], "set_id int, m int, x double, y double, w long")
    nodes, held, depth = nearest._tree(coords, ["set_id"])
    near = nearest._near_leaves(nodes, held, ["set_id"], depth)
    sent = dict(map(tuple, near.selectExpr("node is null as settled", "size(x) as n").groupBy("settled").sum("n").collect()))
    assert sent[True] > 16_000
    assert 0 < sent[False] < 10_000


@pytest.mark.parametrize("crowd", [3, 2000])
def test_closest_of_a_block_equal_brute_force(crowd):
    rng = np.random.default_rng(6)
    x, y = np.round(rng.normal(0, 1, (2, 700)), 1) * np.where(rng.random(700) < 0.05, 1e6, 1)
    w = rng.integers(1, 4, 700)
    squares = (x[:, None] - x) ** 2 + (y[:, None] - y) ** 2
    for m in (0, 7, int(w.sum()) - 1, int(w.sum())):
        block = Closest(x, y, w, m, crowd)
        expected = [np.append(np.repeat(s, w)[np.argsort(np.repeat(s, w))], np.inf)[m] for s in squares]
        assert block.reach(x, y).tolist() == expected
        limit = np.full(700, 0.5)
        some = block.near(x[:50], y[:50], limit[:50])
        assert some.tolist() == np.flatnonzero((squares[:50] <= np.minimum(expected, limit)[:50, None]).any(axis=0)).tolist()
