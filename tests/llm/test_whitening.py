"""Whitened embeddings against covariances that numpy works out."""

import math

import numpy as np

from farspark.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, key int"


def vectors(n=400, size=6, seed=5):
    # Made-up vectors with correlated dimensions.
    rng = np.random.default_rng(seed)
    return (rng.normal(0, 1, (n, size)) @ rng.normal(0, 1, (size, size)) + 3).astype(np.float32).astype(float)


def run(spark, scratch, rows):
    spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, scratch)


def test_components_equal_numpy(spark, scratch):
    good = vectors()
    odd = [None, [], [None] * 6, [1.0, math.nan, 1.0, 1.0, 1.0, 1.0], [math.inf] * 6, [3e38] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(None, good[0].tolist()), (1, good[1].tolist())]
    got = run(spark, scratch, rows + [(1000 + i, v) for i, v in enumerate(odd)]).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows])).astype(int) + 1_000_000
    n, values, axes = len(x), *np.linalg.eigh(np.cov(x.T, bias=True))
    assert set(got["vec_id"].dropna()) == set(range(400)) and len(got) == 6 * n and set(got["n"]) == {n}
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(got["deviation"]) == sorted(np.repeat(deviation, 6))
    for c in range(1, 7):
        mine = got[(got["component"] == c) & (got["vec_id"] > 1)].sort_values("vec_id")
        theirs = ((x - x.mean(axis=0)) @ axes[:, -c] / math.sqrt(values[-c]))[2:400]
        assert min(np.abs(mine["whitened"] - theirs).max(), np.abs(mine["whitened"] + theirs).max()) < 1e-8
        assert abs(mine["explained"].iloc[0] - values[-c] / values.sum()) < 1e-12
    assert got["identity_error"].max() < 1e-9


def test_large_entries_stay_exact(spark, scratch):
    rows = [(i, [2.0**39 * (i % 3), float(i)]) for i in range(8)]
    model = whitening.fit(whitening.whole_vectors(spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA)))
    x = [[int(64 * c) + 1_000_000 for c in r[1]] for r in rows]
    assert model.sums == [sum(v[0] for v in x), sum(v[1] for v in x)]
    got = whitening.whiten(whitening.whole_vectors(spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA)), model).collect()
    expected = {i: sum((8 * c - s) ** 2 for c, s in zip(v, model.sums, strict=True)) for i, v in enumerate(x)}
    assert {r.key: int(r.deviation) for r in got} == expected


def test_constant_dimensions_are_left_out(spark, scratch):
    got = run(spark, scratch, [(i, [float(i), 1.0, 2.0 * i]) for i in range(10)]).collect()
    assert {r.component for r in got} == {1} and len(got) == 10 and got[0].identity_error < 1e-9


def test_vectors_that_do_not_vary_give_no_rows(spark, scratch):
    assert run(spark, f"{scratch}/a", [(1, [1.0, 2.0]), (2, [1.0, 2.0])]).count() == 0
    assert run(spark, f"{scratch}/b", []).count() == 0
