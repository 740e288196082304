"""Validity rules for registered parameter sets, as column predicates.

Point sets carry d (distance), m (neighbour threshold), k (list length or number of
centres) and l (number of coreset groups).  Streams carry phi, epsilon and delta.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distance_ok(d="d") -> Column:
    """A usable distance: a positive number, which may be infinite."""
    c = F.col(d)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def _ok(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def m_ok() -> Column:
    return _ok(F.col("m") >= 0)


def k_ok() -> Column:
    return _ok(F.col("k") >= 1)


def l_ok() -> Column:
    return _ok(F.col("l") >= 1)


def outlier_ok() -> Column:
    """Fixed-distance outlier jobs need a distance, m >= 0 and a list length k >= 1."""
    return distance_ok() & m_ok() & k_ok()


def kcenter_ok() -> Column:
    """Clustering jobs need m >= 0, k >= 1 and l >= 1; they do not use d."""
    return m_ok() & k_ok() & l_ok()


def _strictly_unit(c: str) -> Column:
    v = F.col(c)
    return _ok(v.isNotNull() & (v > 0) & (v < 1))


def stream_ok() -> Column:
    """phi, epsilon and delta all non-null and strictly between 0 and 1."""
    return _strictly_unit("phi") & _strictly_unit("epsilon") & _strictly_unit("delta")


def reservoir_size(phi="phi") -> Column:
    """m = ceil(1/phi) on the stored decimal.

    With at most four decimal places, 1/phi is either an integer, computed exactly, or
    at least 1e-4 away from one, far above the rounding of decimal division.
    """
    return F.ceil(F.lit(1).cast("decimal(10,0)") / F.col(phi)).cast("bigint")


def sticky_r() -> Column:
    """r = ln(1/(phi*delta))/epsilon with the natural logarithm, in double."""
    phi = F.col("phi").cast("double")
    delta = F.col("delta").cast("double")
    eps = F.col("epsilon").cast("double")
    return F.log(F.lit(1.0) / (phi * delta)) / eps
