"""Readings far beyond a grid's numbers, such as a sensor's default, are judged rightly and disturb no other."""

import pytest

from farspark.operators import grid, neighbors
from tests.test_properties import SCHEMA, brute_counts, random_sets

# Made-up defaults and faults: as far as 32-bit and 64-bit numbers go, repeated, and next to one another.
FAR = [(1e30, 0.0), (1e30, 0.5), (1e30, 1e30), (-1e30, 0.0), (3.4e38, -3.4e38), (3.4e38, -3.4e38), (1.7e308, 0.0), (-1.7e308, 1.7e308),
       (1e17, 0.0), (1e17 + 16, 0.0), (1e30, 40.0)]


@pytest.fixture(scope="module")
def rows():
    near = random_sets(11, n_sets=12)
    top = max(r[1] for r in near) + 1
    far = [(s, top + 100 * s + i, x, y, *near[next(k for k, r in enumerate(near) if r[0] == s)][4:])
           for s in range(0, 12, 2) for i, (x, y) in enumerate(FAR)]
    return near, far


def test_exact_counts_equal_brute_force(spark, rows):
    near, far = rows
    counts = neighbors.point_neighbor_counts(spark.createDataFrame(near + far, SCHEMA), ["set_id"]).collect()
    assert {r.point_id: r.n_neighbors for r in counts} == brute_counts(near + far)


def test_other_cells_keep_their_counts_and_bounds_hold(spark, rows):
    near, far = rows

    def classified(readings):
        found = grid.classify_cells(spark.createDataFrame(readings, SCHEMA), ["set_id"]).collect()
        return {(r.set_id, r.i, r.j): (r.size, r.n3, r.n7, r.status) for r in found}

    alone, together = classified(near), classified(near + far)
    assert alone.items() <= together.items()
    exact, m_of = brute_counts(near + far), {r[0]: r[5] for r in near}
    for s in m_of:
        outliers = sum(exact[r[1]] <= m_of[s] for r in near + far if r[0] == s)
        sure, unsure = (sum(v[0] for k, v in together.items() if k[0] == s and v[3] == kind) for kind in ("sure", "uncertain"))
        assert sure <= outliers <= sure + unsure
