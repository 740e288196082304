"""Blocks of coordinates that lie together, small enough for one task each.

A group with more coordinates than a block may hold is cut at quantiles of its longer side,
and its parts again, so blocks are small where coordinates are dense.  Those on a cut stay
together, so repeated values can't stop the division.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farspark.operators.common import stored

#: Coordinates per block.
BLOCK = 50_000
BOX = ["minx", "maxx", "miny", "maxy"]
_CUTS = [i / 8 for i in range(1, 8)]


def box_of_rows() -> list:
    return [F.min("x").alias("minx"), F.max("x").alias("maxx"), F.min("y").alias("miny"), F.max("y").alias("maxy")]


def in_blocks(coords: DataFrame, keys: list[str], most: int) -> DataFrame:
    """Add ``block``, a name within ``keys``, to stored, distinct coordinates ``x, y``."""
    coords = coords.withColumn("block", F.lit(""))
    while True:
        # Quantiles from a small sketch; they need not be exact, since any division is right.
        sizes = coords.groupBy(*keys, "block").agg(
            F.count("*").alias("n"), *box_of_rows(),
            F.percentile_approx("x", _CUTS, 200).alias("cuts_x"), F.percentile_approx("y", _CUTS, 200).alias("cuts_y"))
        along_x = F.col("maxx") - F.col("minx") >= F.col("maxy") - F.col("miny")
        wide = stored(sizes.filter(F.col("n") > most).select(
            *keys, "block", along_x.alias("along_x"), F.when(along_x, F.col("cuts_x")).otherwise(F.col("cuts_y")).alias("cuts")), "cuts")
        if wide.isEmpty():
            return coords
        at = F.when(F.col("along_x"), F.col("x")).otherwise(F.col("y"))
        part = (F.size(F.filter(F.array_distinct("cuts"), lambda c: at > c))
                + F.size(F.filter(F.array_distinct("cuts"), lambda c: at >= c)))
        name = F.when(F.col("cuts").isNull(), F.col("block")).otherwise(F.concat("block", F.char(part + 65)))
        coords = coords.join(wide, [*keys, "block"], "left").withColumn("block", name).drop("along_x", "cuts")
