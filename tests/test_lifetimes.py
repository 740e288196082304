"""Outliers over time against counting all pairs."""

import random

from farspark.operators import lifetimes
from tests.test_far_readings import FAR


def all_pairs(rows):
    out = {}
    for s, p, x, y, at, d, m in rows:
        times = sorted(r[4] for r in rows if r[0] == s and (r[2] - x) * (r[2] - x) + (r[3] - y) * (r[3] - y) <= d * d)
        n = sum(t <= at for t in times)
        if n <= m:
            out[p] = (n, times[m] if len(times) > m else None)
    return out


def test_lifetimes_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lifetimes, "SLICE", 3)
    rng = random.Random(12)
    # Made-up sets, sparse and dense, with repeated readings and few load times, and one with far readings.
    rows = []
    for s, (n, d, m) in enumerate([(80, 1.0, 2), (150, 3.0, 5), (60, 0.5, 0), (120, 9.0, 7), (4, 1.0, 6)]):
        for _ in range(n):
            x, y = rng.choice([(rng.gauss(0, 4), rng.gauss(0, 4)), (rng.randrange(5), rng.randrange(5))])
            rows.append((s, len(rows), float(x), float(y), rng.randrange(40), d, m))
    rows += [(1, 1000 + i, x, y, i % 3, 3.0, 5) for i, (x, y) in enumerate(FAR)]
    points = spark.createDataFrame(rows, "set_id int, point_id long, x double, y double, loaded_at long, d double, m int")
    found = {r.point_id: (r.n_at_load, r.cleared_at) for r in lifetimes.outlier_lifetimes(points, ["set_id"]).collect()}
    expected = all_pairs(rows)
    assert found == expected
    assert {end is None for _, end in expected.values()} == {True, False}
