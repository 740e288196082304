"""Reproducible uniform random numbers keyed by row identity.

``uniform(salt, cols)`` is a 64-bit xxHash of the salt and the key columns, scaled to
[0, 1) with 53 bits.  It depends only on the values, never on partitioning or on the
order in which rows arrive, so batch and streaming runs draw the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 2.0 ** -53


def uniform(salt: str, *cols) -> Column:
    h = F.xxhash64(F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(_SCALE)
