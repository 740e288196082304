"""Geometry on 2-D points as Spark column expressions.

All arithmetic is IEEE double.  Squared distances are written as ``dx*dx + dy*dy``
so that any engine evaluating the same formula rounds identically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, finite double.

    Written as two plain comparisons so the scan can push them down; Spark orders NaN
    above infinity, so NaN fails the upper bound, and null fails both.
    """
    return (col(c) > F.lit(-INF)) & (col(c) < F.lit(INF))


def valid_xy(x="x", y="y") -> Column:
    return is_finite(x) & is_finite(y)


def sq_dist(x1, y1, x2, y2) -> Column:
    dx = col(x1) - col(x2)
    dy = col(y1) - col(y2)
    return dx * dx + dy * dy


def dist(x1, y1, x2, y2) -> Column:
    return F.sqrt(sq_dist(x1, y1, x2, y2))


def cell_side(d) -> Column:
    """Side of a grid cell for distance D: D / (2 * sqrt(2)), so a cell's diagonal is D/2."""
    return col(d) / (F.lit(2.0) * F.sqrt(F.lit(2.0)))


#: Cells are numbered below this; there, distinct coordinates lie farther apart than D.
LAST_CELL = 2**61


def cell_index(v, side) -> Column:
    """floor(v / side) as bigint; rounds toward negative infinity, so -0.1 is in cell -1.

    A coordinate too far out for that, as a sensor's default of 3.4e38, has a cell of its
    own: a number from its hash, at or above 2**62, without neighbouring cells.
    """
    at = col(v) / col(side)
    own = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64(col(v)), 2)
    return F.when(F.abs(at) < LAST_CELL, F.floor(at).cast("bigint")).otherwise(own)


def has_neighbour_cells(index) -> Column:
    return col(index) < 2**62


def zero_normalized(c) -> Column:
    """Map -0.0 to 0.0 and leave every other value unchanged."""
    return F.when(col(c) == 0, F.lit(0.0)).otherwise(col(c))


def box_max_sq(px, py, minx, maxx, miny, maxy) -> Column:
    """Upper bound of sq_dist from (px, py) to any point of a bounding box.

    Floating-point subtraction, squaring and addition are monotone, so the bound also
    holds for the rounded distances, which makes ``<= D*D`` an exact test.
    """
    dx = F.greatest(F.abs(col(px) - col(minx)), F.abs(col(px) - col(maxx)))
    dy = F.greatest(F.abs(col(py) - col(miny)), F.abs(col(py) - col(maxy)))
    return dx * dx + dy * dy


def box_min_sq(px, py, minx, maxx, miny, maxy) -> Column:
    """Lower bound of sq_dist from (px, py) to any point of a bounding box (exact, as above)."""
    dx = F.greatest(F.lit(0.0), col(minx) - col(px), col(px) - col(maxx))
    dy = F.greatest(F.lit(0.0), col(miny) - col(py), col(py) - col(maxy))
    return dx * dx + dy * dy


def boxes_max_sq(a_minx, a_maxx, a_miny, a_maxy, b_minx, b_maxx, b_miny, b_maxy) -> Column:
    """Upper bound of sq_dist between any point of box A and any point of box B."""
    dx = F.greatest(F.abs(col(a_maxx) - col(b_minx)), F.abs(col(b_maxx) - col(a_minx)))
    dy = F.greatest(F.abs(col(a_maxy) - col(b_miny)), F.abs(col(b_maxy) - col(a_miny)))
    return dx * dx + dy * dy


def boxes_min_sq(a_minx, a_maxx, a_miny, a_maxy, b_minx, b_maxx, b_miny, b_maxy) -> Column:
    """Lower bound of sq_dist between any point of box A and any point of box B."""
    dx = F.greatest(F.lit(0.0), col(b_minx) - col(a_maxx), col(a_minx) - col(b_maxx))
    dy = F.greatest(F.lit(0.0), col(b_miny) - col(a_maxy), col(a_miny) - col(b_maxy))
    return dx * dx + dy * dy
