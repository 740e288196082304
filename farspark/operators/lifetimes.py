"""Outliers over time: readings with few neighbours when they were loaded, and when that ended.

The oldest M+1 points of each grid cell tell when the cells that lie wholly within D of a cell
held more than M points together.  A point of that cell that was loaded no earlier never was
an outlier.  Few points remain, at most M of each cell.  They alone are compared with the
cells around them, and only with points loaded up to that time, so the work grows with
the points and not with the square of their density.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farspark.functions.geometry import box_min_sq, boxes_max_sq, sq_dist
from farspark.operators.common import max_param, stored, top_per_group
from farspark.operators.grid import assign_cells, with_steps

#: Points of a cell that are compared in one piece.
SLICE = 2000


def _totals(arrivals: DataFrame, by: list[str], most: int) -> DataFrame:
    """Running totals of ``_new`` by load time ``_at``; more than m are reached within the first m+1 times."""
    first = top_per_group(arrivals, by, ["_at"], "_limit", most)
    return first.withColumn("_total", F.sum("_new").over(Window.partitionBy(*by).orderBy("_at")))


def outlier_lifetimes(points: DataFrame, keys, d: str = "d", m: str = "m") -> DataFrame:
    """``keys, point_id, loaded_at, n_at_load, cleared_at`` of each point that was an outlier when loaded.

    ``cleared_at`` is the load time at which the point came to have more than ``m``
    neighbours within ``d``, null if it never did.  Points loaded at the same time count
    each other at once.
    """
    keys = list(keys)
    cell = [*keys, "i", "j"]
    within = F.col(d) * F.col(d)
    placed = assign_cells(points, d).withColumn("_limit", F.col(m) + 1)
    most = max_param(points, m) + 1
    cells = stored(placed.groupBy(*cell).agg(
        F.min("x").alias("_minx"), F.max("x").alias("_maxx"), F.min("y").alias("_miny"), F.max("y").alias("_maxy"),
        F.min("loaded_at").alias("_first"), F.ceil(F.count(F.lit(1)) / SLICE).alias("_slices")), "cells")
    oldest = stored(top_per_group(placed, cell, ["loaded_at", "point_id"], "_limit", most).drop("rank"), "oldest-of-cells")

    def spread(rows: DataFrame) -> DataFrame:
        """Each row once for every cell around its own, with that cell's figures."""
        moved = with_steps(rows, 3).withColumns({"i": F.col("i") + F.col("_a"), "j": F.col("j") + F.col("_b")})
        return moved.drop("_a", "_b").join(cells, cell)

    box = ["_minx", "_maxx", "_miny", "_maxy"]
    own = [f"_own{c}" for c in box]
    ages = (oldest.groupBy(*cell, d, m, "_limit", F.col("loaded_at").alias("_at")).agg(F.count(F.lit(1)).alias("_new"))
            .join(cells.select(*cell, *[F.col(c).alias(o) for c, o in zip(box, own, strict=True)]), cell))
    close = (spread(ages).filter(boxes_max_sq(*own, *box) <= within)
             .groupBy(*cell, m, "_limit", "_at").agg(F.sum("_new").alias("_new")))
    full = _totals(close, cell, most).filter(F.col("_total") > F.col(m)).groupBy(*cell).agg(F.min("_at").alias("_full"))
    asking = oldest.join(full, cell, "left").filter(F.col("_full").isNull() | (F.col("loaded_at") < F.col("_full")))

    # A crowded cell is compared in slices.  Both sides are partitioned explicitly, because
    # adaptive execution sizes tasks by their input, and here the output is far larger.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    piece = [*cell, "_slice"]
    around = (spread(asking).filter(F.col("_full").isNull() | (F.col("_first") <= F.col("_full")))
              .filter(box_min_sq("x", "y", *box) <= within)
              .withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_slices") - 1)))
              .drop(*box, "_first", "_slices"))
    others = placed.join(cells.select(*cell, "_slices"), cell).select(
        *cell, F.pmod(F.xxhash64("point_id"), "_slices").alias("_slice"),
        F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("loaded_at").alias("_at"))
    near = (around.repartition(parts, *piece).join(others.repartition(parts, *piece), piece)
            .filter(F.col("_full").isNull() | (F.col("_at") <= F.col("_full")))
            .filter(sq_dist("x", "y", "_x", "_y") <= within))
    point = [*keys, "point_id", "loaded_at", m, "_limit"]
    arrivals = near.groupBy(*point, "_at").agg(F.count(F.lit(1)).alias("_new"))
    return (_totals(arrivals, [*keys, "point_id"], most).groupBy(*point).agg(
        F.max(F.when(F.col("_at") <= F.col("loaded_at"), F.col("_total"))).cast("bigint").alias("n_at_load"),
        F.min(F.when(F.col("_total") > F.col(m), F.col("_at"))).alias("cleared_at"))
        .filter(F.col("n_at_load") <= F.col(m))
        .select(*keys, "point_id", "loaded_at", "n_at_load", "cleared_at"))
