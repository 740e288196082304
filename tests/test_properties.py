"""Properties over many random point sets, each checked against brute force.

Every example packs dozens of independent sets into one DataFrame (keyed by set_id),
so a single Spark job checks them all.
"""

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farspark.operators import grid, kcenter, neighbors
from farspark.operators.fft import farthest_first

SCHEMA = "set_id int, point_id bigint, x double, y double, d double, m int, k int, l int"


def random_sets(seed, n_sets=30, max_n=40):
    # Made-up coordinates: clusters, exact repeats, rounding and a few far readings.
    rng = np.random.default_rng(seed)
    rows, pid = [], 0
    for s in range(n_sets):
        n = int(rng.integers(1, max_n))
        centre = rng.normal(0, 3, 2)
        xy = centre + rng.normal(0, rng.uniform(0.1, 2), (n, 2))
        xy = np.round(xy, int(rng.integers(0, 4)))
        if n > 3:
            xy[rng.integers(0, n, 3)] = xy[0]
        if n > 5:
            xy[-1] = rng.normal(0, 50, 2)
        d = float(rng.choice([0.05, 0.3, 1.0, 2.5]))
        m = int(rng.integers(0, 8))
        k = int(rng.integers(1, 5))
        l = int(rng.integers(1, 4))
        for x, y in xy:
            rows.append((s, pid, float(x), float(y), d, m, k, l))
            pid += 1
    return rows


def brute_counts(rows):
    out = {}
    by_set = {}
    for r in rows:
        by_set.setdefault(r[0], []).append(r)
    for s, rs in by_set.items():
        x = np.array([r[2] for r in rs])
        y = np.array([r[3] for r in rs])
        dx = x[:, None] - x[None, :]
        dy = y[:, None] - y[None, :]
        d = rs[0][4]
        cnt = ((dx * dx + dy * dy) <= d * d).sum(axis=1)
        for r, c in zip(rs, cnt):
            out[r[1]] = int(c)
    return out


@settings(max_examples=3, deadline=None)
@given(st.integers(0, 10_000))
def test_neighbor_counts_equal_brute_force(spark, seed):
    rows = random_sets(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    expected = brute_counts(rows)
    got = {r.point_id: r.n_neighbors for r in neighbors.point_neighbor_counts(df, ["set_id"]).collect()}
    assert got == expected
    m_of = {r[1]: r[5] for r in rows}
    out = {r.point_id: r.n_neighbors for r in neighbors.outlier_points(df, ["set_id"]).collect()}
    assert out == {p: c for p, c in expected.items() if c <= m_of[p]}


@settings(max_examples=2, deadline=None)
@given(st.integers(0, 10_000))
def test_grid_bounds_hold(spark, seed):
    rows = random_sets(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    expected = brute_counts(rows)
    cells = grid.classify_cells(df, ["set_id"])
    tagged = grid.assign_cells(df).join(cells, ["set_id", "i", "j"]).collect()
    for r in tagged:
        assert r.n3 <= expected[r.point_id] <= r.n7
    approx = {r.set_id: (r.n_sure, r.n_uncertain) for r in grid.approx_outlier_counts(cells, ["set_id"]).collect()}
    exact = {}
    for r in rows:
        exact[r[0]] = exact.get(r[0], 0) + (expected[r[1]] <= r[5])
    for s, (sure, unc) in approx.items():
        assert sure <= exact[s] <= sure + unc


def optimum_radius(xy, k):
    best = math.inf
    for centres in itertools.combinations(range(len(xy)), min(k, len(xy))):
        c = xy[list(centres)]
        d = np.sqrt(((xy[:, None, :] - c[None, :, :]) ** 2).sum(-1)).min(axis=1).max()
        best = min(best, d)
    return best


def plain_traversal(rows):
    """Ids of the farthest-first centres of one set, point by point."""
    rows = sorted(rows, key=lambda r: r[1])
    centres = [rows[0]]
    while len(centres) < rows[0][6]:
        near = [min(math.sqrt((r[2] - c[2]) ** 2 + (r[3] - c[3]) ** 2) for c in centres) for r in rows]
        if max(near) == 0:
            break
        centres.append(rows[near.index(max(near))])
    return [c[1] for c in centres]


@settings(max_examples=2, deadline=None)
@given(st.integers(0, 10_000))
def test_traversal_follows_its_rule_and_approximates(spark, seed):
    rows = random_sets(seed, n_sets=12, max_n=9)
    df = spark.createDataFrame(rows, SCHEMA)
    run = farthest_first(df, ["set_id"])
    chosen = {(r.set_id, r.rank): r.point_id for r in run.centers.collect()}
    assert chosen == {(s, i + 1): p for s in {r[0] for r in rows}
                      for i, p in enumerate(plain_traversal([r for r in rows if r[0] == s]))}
    rad = {r.set_id: r.radius for r in kcenter.radius(df, run.centers, ["set_id"]).collect()}
    core = {r.set_id: r.radius for r in kcenter.radius(df, kcenter.coreset_centers(df, ["set_id"]), ["set_id"]).collect()}
    for s in rad:
        rs = [r for r in rows if r[0] == s]
        xy = np.array([[r[2], r[3]] for r in rs])
        opt = optimum_radius(xy, rs[0][6])
        assert rad[s] <= 2 * opt + 1e-9
        assert core[s] <= 4 * opt + 1e-9


def test_groups_do_not_depend_on_layout(spark):
    df = spark.createDataFrame(random_sets(7), SCHEMA)
    a = {r.point_id: r.grp for r in kcenter.assign_groups(df).collect()}
    b = {r.point_id: r.grp for r in kcenter.assign_groups(df.repartition(7)).collect()}
    assert a == b


@pytest.mark.parametrize("rounds", [1, 2])
def test_traversal_does_not_depend_on_when_distances_are_written(spark, rounds):
    rows = [r[:6] + (12, 1) for r in random_sets(9, n_sets=6, max_n=400)]
    chosen = {(r.set_id, r.rank): r.point_id for r in farthest_first(spark.createDataFrame(rows, SCHEMA), ["set_id"], rounds=rounds).centers.collect()}
    assert chosen == {(s, i + 1): p for s in {r[0] for r in rows}
                      for i, p in enumerate(plain_traversal([r for r in rows if r[0] == s]))}
