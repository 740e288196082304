"""Farthest-first traversal (Gonzalez) over arbitrarily large groups of points.

For each group: centre 1 is the point with the smallest ``point_id``; each next centre
is the point whose distance to its nearest chosen centre is largest, ties to the
smallest ``point_id``; stop after ``k`` centres or when that largest distance is 0.

A pass over the points finds as many centres as are certain.  Cells of 1/64 of the radius
reached so far each hand over their farthest point, their bounding box and their number of
points, which a task per group goes through: all points lie within that radius of a centre,
so there are at most some 13,000 cells for each centre, however many points there are.  A
new centre can bring the farthest point of a cell nearer, and another point of the cell may
then be farther; the box bounds how far.  While the next centre lies beyond all such bounds,
it is the one that a pass of its own would find.  The first centre of a pass always is.

The centres of a pass are written to the shared folder and read again, so their size is
known when the next pass joins them to the points.  Each point's distance to its nearest
centre is written every few passes; in between, it is worked out from the centres since
then, so a lost executor costs one pass at most.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farspark.functions.geometry import cell_index, dist
from farspark.operators.common import stored
from farspark.session import job_dir

#: Passes after which the points are written with their distances.
ROUNDS = 8
CELLS_PER_RADIUS = 64


@dataclass
class Traversal:
    centers: DataFrame   # keys, rank, point_id, x, y
    radii: DataFrame     # keys, rank, radius after ``rank`` centres


def next_centres(cells: pd.DataFrame) -> pd.DataFrame:
    """The centres that follow from the cells of one group.

    Each row has the radius with the centres before it.  The last may be the point at which
    the traversal ends: the one after ``k`` centres, or one at distance 0.
    """
    x, y, ids, dists = (cells[c].to_numpy() for c in ("x", "y", "point_id", "dist"))
    k, rank, several = cells["k"].iloc[0], cells["rank"].iloc[0], cells["n"].to_numpy() > 1
    others, moved, found = dists.copy(), np.zeros(len(cells), bool), []
    with np.errstate(over="ignore"):
        while True:
            radius, unsure = dists.max(), others[moved & several].max(initial=-1.0)
            if found and (unsure >= radius or found[-1][0] > k or found[-1][-1] == 0):
                break
            at = np.flatnonzero(dists == radius)
            at = at[np.argmin(ids[at])]
            rank += 1
            found.append((rank, ids[at], x[at], y[at], k, radius))
            dx, dy = x - x[at], y - y[at]
            near = np.sqrt(dx * dx + dy * dy)
            moved |= near < dists
            dists = np.minimum(dists, near)
            wide, high = (np.maximum(abs(cells[f"min{c}"] - v), abs(cells[f"max{c}"] - v)).to_numpy() for c, v in (("x", x[at]), ("y", y[at])))
            others = np.minimum(others, np.sqrt(wide * wide + high * high))
    return pd.DataFrame(found, columns=["rank", "point_id", "x", "y", "k", "radius"]).assign(limit=max(radius, unsure))


def farthest_first(points: DataFrame, keys, k: str = "k", rounds: int = ROUNDS) -> Traversal:
    """Farthest-first centres of every group of ``points`` (columns keys, point_id, x, y, k)."""
    spark, keys = points.sparkSession, list(keys)
    folder, turn, since = job_dir(spark, "farthest-first"), 0, 0
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.select(keys).schema)
    kinds += ", rank int, point_id long, x double, y double, k int, radius double, limit double"

    def choose(group: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        found = next_centres(cells)
        for place, (name, value) in enumerate(zip(keys, group, strict=True)):
            found.insert(place, name, value)
        return found

    # Of equal coordinates, only the point with the smallest id can become a centre.
    state = stored(points.groupBy(*keys, "x", "y").agg(F.min(F.struct("point_id", "x", "y")).alias("p"), F.max(k).cast("int").alias("k"))
                   .select(*keys, "p.*", "k", F.lit(math.inf).alias("dist")), "traversed-points")
    groups = state.groupBy(*keys).agg(F.lit(0).alias("rank"), F.lit(math.inf).alias("limit"),
                                      F.array().cast("array<struct<x:double,y:double>>").alias("near"))
    while not groups.isEmpty():
        nearest = F.array_min(F.transform("near", lambda c: dist(F.col("x"), F.col("y"), c["x"], c["y"])))
        cur = state.join(groups, keys).withColumn("dist", F.least("dist", nearest)).drop("near")
        if turn - since == rounds:
            state = stored(cur.drop("rank", "limit"), "traversed-points")
            cur, since = state.join(groups.drop("near"), keys), turn
        side = F.col("limit") / CELLS_PER_RADIUS
        cells = (cur.groupBy(*keys, cell_index("x", side).alias("i"), cell_index("y", side).alias("j")).agg(
            F.max(F.struct("dist", F.bitwise_not("point_id").alias("nid"), "point_id", "x", "y")).alias("far"),
            F.count("*").alias("n"), F.max("k").alias("k"), F.max("rank").alias("rank"),
            *[f(c).alias(f"{name}{c}") for c in ("x", "y") for name, f in (("min", F.min), ("max", F.max))])
            .select(*keys, "far.dist", "far.point_id", "far.x", "far.y", "n", "k", "rank", "minx", "maxx", "miny", "maxy"))
        cells.groupBy(*keys).applyInPandas(choose, kinds).write.parquet(f"{folder}/turn={turn}")
        turn += 1
        groups = (spark.read.parquet(*[f"{folder}/turn={t}" for t in range(since, turn)]).groupBy(*keys).agg(
            F.max("rank").alias("rank"), F.min("limit").alias("limit"), F.collect_list(F.struct("x", "y")).alias("near"),
            F.max("k").alias("k"), F.min("radius").alias("radius")).filter("rank <= k and radius > 0").drop("k", "radius"))
    if not turn:
        turns = spark.createDataFrame([], kinds)
    else:
        turns = spark.read.parquet(*[f"{folder}/turn={t}" for t in range(turn)])
    return Traversal(turns.filter("rank <= k and radius > 0").select(*keys, "rank", "point_id", "x", "y"),
                     turns.filter("rank > 1").select(*keys, (F.col("rank") - 1).alias("rank"), "radius"))
