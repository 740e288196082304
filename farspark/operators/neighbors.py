"""Exact distance-based neighbour counts without emitting all pairs.

``n_neighbors(p)`` is the number of points q of p's set, p itself and equal coordinates
included, with ``(xp-xq)^2 + (yp-yq)^2 <= D^2`` in double arithmetic.

Plan, all on Spark:

1. Equal coordinates collapse into one row with a weight ``w`` (repeated readings and
   default readings are common and would otherwise make dense groups quadratic).
2. Coordinates go to grid cells of side D/(2*sqrt 2); each non-empty cell keeps its
   size and the bounding box of its coordinates.
3. Each cell meets the non-empty cells of its 7x7 block (nothing farther can be within
   D).  Using the two bounding boxes, a cell pair is ``full`` (every pair within D),
   ``none`` (no pair within D) or ``partial``.  The box bounds are exact for rounded
   arithmetic because subtraction, squaring and addition are monotone.
4. Each coordinate meets the cells of its cell's non-``none`` pairs.  Full pairs add the
   whole cell size; for partial pairs the coordinate is tested against the other cell's
   box the same way, and only when that is still undecided are coordinates compared one
   by one.  The lower bounds are window sums over the partitioning the joins already
   produce, so they cost no extra shuffle.

Counts of whole sets go by blocks instead (``point_neighbor_counts``): their work must not grow
with the number of pairs.

When only outliers are wanted (at most M neighbours), a cell whose full neighbours
already exceed M is dropped before any per-point work, and so is a coordinate whose
lower bound exceeds M; dense regions therefore never reach the pairwise step.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from farspark.functions.geometry import (box_max_sq, box_min_sq, boxes_max_sq, boxes_min_sq,
                                         cell_index, cell_side, sq_dist)
from farspark.operators.blocks import BLOCK, box_of_rows, in_blocks
from farspark.operators.common import stored
from farspark.operators.grid import with_steps
from farspark.operators.within import count_within

_BOX = ["minx", "maxx", "miny", "maxy"]


@dataclass
class NeighborCounts:
    """Intermediate tables of one neighbour count, reused by several queries.

    ``coords``  keys, params, x, y, w, i, j
    ``full_cells`` cell pairs whose every point pair is within D: keys, i, j, ti, tj
    ``full_links`` coordinate-to-cell pairs decided as fully inside: keys, x, y, ti, tj
    ``checks``  coordinate pairs compared one by one that matched: keys, x, y, qx, qy, qw
    ``counts``  candidate coordinates with exact ``n_neighbors``: keys, params, x, y, w, i, j, n_neighbors
    """
    coords: DataFrame
    full_cells: DataFrame
    full_links: DataFrame
    checks: DataFrame
    counts: DataFrame
    keys: tuple
    params: tuple


def count_neighbors(points: DataFrame, keys, d: str = "d", m: str | None = None) -> NeighborCounts:
    """Exact neighbour counts per distinct coordinate.

    With ``m`` given, only coordinates that can be outliers (n_neighbors <= m) get a row in
    ``counts``; every other coordinate is certainly an inlier.  Without ``m`` every
    coordinate gets its count.
    """
    keys = tuple(keys)
    params = (d,) if m is None else tuple(dict.fromkeys((d, m)))
    dd = F.col(d) * F.col(d)

    coords = (points.groupBy(*keys, *params, "x", "y").agg(F.count(F.lit(1)).alias("w"))
              .withColumns({"i": cell_index("x", cell_side(d)), "j": cell_index("y", cell_side(d))}))
    coords = stored(coords, "coordinates")

    cells = coords.groupBy(*keys, *params, "i", "j").agg(
        F.sum("w").alias("size"),
        F.min("x").alias("minx"), F.max("x").alias("maxx"),
        F.min("y").alias("miny"), F.max("y").alias("maxy"))

    # Cell pairs within the 7x7 block, classified by their bounding boxes.
    src = (with_steps(cells.select(*keys, *params, "i", "j", *_BOX), 3)
           .withColumns({"ti": F.col("i") + F.col("_a"), "tj": F.col("j") + F.col("_b")})
           .drop("_a", "_b"))
    tgt = cells.select(*keys, F.col("i").alias("ti"), F.col("j").alias("tj"),
                       F.col("size").alias("tsize"), *[F.col(b).alias("t" + b) for b in _BOX])
    tb = ["t" + b for b in _BOX]
    upper = boxes_max_sq(*_BOX, *tb)
    lower = boxes_min_sq(*_BOX, *tb)
    pairs = (src.join(tgt, [*keys, "ti", "tj"])
             .withColumn("kind", F.when(upper <= dd, F.lit("full"))
                         .when(lower > dd, F.lit("none")).otherwise(F.lit("partial")))
             .filter(F.col("kind") != "none")
             .drop(*_BOX))
    # Certain neighbours of every point of a cell: the sizes of its fully-inside cells.
    per_cell = Window.partitionBy(*keys, "i", "j")
    pairs = pairs.withColumn("_base", F.sum(F.when(F.col("kind") == "full", F.col("tsize")).otherwise(0))
                             .over(per_cell))
    if m is not None:
        # Whole cells already holding more than m certain neighbours are inliers.
        pairs = pairs.filter(F.col("_base") <= F.col(m))

    # Each coordinate meets the straddling cells around it, plus its own cell, whose
    # row carries the cell-level sum; fully-inside cells need no per-coordinate row.
    own = (F.col("ti") == F.col("i")) & (F.col("tj") == F.col("j"))
    slim = pairs.filter((F.col("kind") == "partial") | own)
    # This join and the pairwise one below emit many rows per input row; their sides are
    # hash-partitioned to the session's shuffle width explicitly so that adaptive
    # execution, which sizes partitions by input bytes, does not squeeze the output into
    # a few tasks.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = coords.select(*keys, "i", "j", "x", "y")
    if m is not None:
        # Coordinates of cells that were ruled out are left behind before anything is shuffled
        # by cell; a cell that is left holds few points, so none of these keys is hot.
        near = near.join(stored(slim.select(*keys, "i", "j").distinct(), "open-cells"), [*keys, "i", "j"], "left_semi")
    links = (near.repartition(parts, *keys, "i", "j")
             .join(slim.repartition(parts, *keys, "i", "j"), [*keys, "i", "j"])
             .withColumn("pkind", F.when(F.col("kind") == "full", F.lit("carrier"))
                         .when(box_max_sq("x", "y", *tb) <= dd, F.lit("full"))
                         .when(box_min_sq("x", "y", *tb) > dd, F.lit("none"))
                         .otherwise(F.lit("partial")))
             .filter(F.col("pkind") != "none"))
    per_coord = Window.partitionBy(*keys, "i", "j", "x", "y")
    links = links.withColumn("_lb", F.max("_base").over(per_coord)
                             + F.sum(F.when(F.col("pkind") == "full", F.col("tsize")).otherwise(0)).over(per_coord))
    if m is not None:
        links = links.filter(F.col("_lb") <= F.col(m))

    decided = links.groupBy(*keys, *params, "i", "j", "x", "y").agg(F.max("_lb").alias("_part"))
    q = coords.select(*keys, F.col("i").alias("ti"), F.col("j").alias("tj"),
                      F.col("x").alias("qx"), F.col("y").alias("qy"), F.col("w").alias("qw"))
    checks = (links.filter(F.col("pkind") == "partial").select(*keys, *params, "i", "j", "x", "y", "ti", "tj")
              .repartition(parts, *keys, "ti", "tj")
              .join(q.repartition(parts, *keys, "ti", "tj"), [*keys, "ti", "tj"])
              .filter(sq_dist("x", "y", "qx", "qy") <= dd))
    summed = (decided.unionByName(checks.select(*keys, *params, "i", "j", "x", "y", F.col("qw").alias("_part")))
              .groupBy(*keys, *params, "i", "j", "x", "y")
              .agg(F.sum("_part").cast("bigint").alias("n_neighbors")))
    counts = summed.join(coords.select(*keys, "x", "y", "w"), [*keys, "x", "y"])
    return NeighborCounts(coords, pairs.filter(F.col("kind") == "full").select(*keys, "i", "j", "ti", "tj"),
                          links.filter(F.col("pkind") == "full").select(*keys, "x", "y", "ti", "tj"),
                          checks.select(*keys, "x", "y", "qx", "qy", "qw"), counts, keys, params)


@F.pandas_udf(ArrayType(LongType()))
def _count_each(x: pd.Series, y: pd.Series, others_x: pd.Series, others_y: pd.Series, weights: pd.Series,
                d: pd.Series, certain: pd.Series) -> pd.Series:
    """For each coordinate of a block, its certain neighbours and those found among the others."""
    return pd.Series([n + count_within(*arrays, reach)
                      for *arrays, reach, n in zip(x, y, others_x, others_y, weights, d, certain)])


def point_neighbor_counts(points: DataFrame, keys, d: str = "d") -> DataFrame:
    """Every point with its exact ``n_neighbors``: ``keys, point_id, x, y, n_neighbors``.

    Blocks of coordinates meet the blocks of their group.  Boxes that lie wholly within D of
    each other add their sizes; only where the circle's edge passes are coordinates looked at.
    """
    keys = list(keys)
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    coords = stored(points.groupBy(*keys, d, "x", "y").agg(F.count(F.lit(1)).alias("w")), "coordinates")
    blocks = stored(in_blocks(coords, keys, BLOCK).groupBy(*keys, "block").agg(
        F.max(d).alias("_d"), F.sum("w").alias("size"), *box_of_rows(),
        *[F.collect_list(c).alias(c) for c in ("x", "y", "w")]), "blocks")

    other = blocks.select(*keys, F.col("block").alias("other"), F.col("size"), *[F.col(b).alias("t" + b) for b in _BOX])
    boxes = [*_BOX, *["t" + b for b in _BOX]]
    dd = F.col("_d") * F.col("_d")
    inside = boxes_max_sq(*boxes) <= dd
    near = stored(blocks.select(*keys, "block", "_d", *_BOX).join(other, keys).filter(boxes_min_sq(*boxes) <= dd)
                  .select(*keys, "block", "other", F.when(inside, F.col("size")).otherwise(0).alias("certain"), inside.alias("inside")),
                  "near-blocks")
    certain = near.groupBy(*keys, "block").agg(F.sum("certain").alias("certain"))
    arrays = ("x", "y", "w")
    others = (near.filter("not inside").join(blocks.select(*keys, F.col("block").alias("other"), *arrays), [*keys, "other"])
              .groupBy(*keys, "block").agg(*[F.flatten(F.collect_list(c)).alias(f"others_{c}") for c in arrays]))
    none = {f"others_{c}": F.coalesce(f"others_{c}", F.array().cast(blocks.schema[c].dataType)) for c in arrays}
    counts = (blocks.select(*keys, "block", "_d", "x", "y").join(certain, [*keys, "block"])
              .join(others, [*keys, "block"], "left").withColumns(none).repartition(parts, *keys, "block")
              .withColumn("n_neighbors", _count_each("x", "y", "others_x", "others_y", "others_w", "_d", "certain"))
              .select(*keys, F.inline(F.arrays_zip("x", "y", "n_neighbors"))))
    return points.join(stored(counts, "neighbour-counts"), [*keys, "x", "y"])


def outlier_points(points: DataFrame, keys, d: str = "d", m: str = "m") -> DataFrame:
    """Points with at most ``m`` neighbours within ``d``, with their exact count."""
    nc = count_neighbors(points, keys, d, m)
    out = nc.counts.filter(F.col("n_neighbors") <= F.col(m)).select(*keys, "x", "y", "n_neighbors")
    return points.join(out, [*keys, "x", "y"])


def outlier_neighbor_pairs(points: DataFrame, keys, d: str = "d", m: str = "m") -> DataFrame:
    """For each outlier p, every other point q within ``d``: ``keys, point_id, neighbor_id, dist``.

    An outlier has at most m neighbours, so this emits at most m rows per outlier.
    """
    nc = count_neighbors(points, keys, d, m)
    keys = list(keys)
    outl = nc.counts.filter(F.col("n_neighbors") <= F.col(m)).select(*keys, "x", "y", "i", "j")
    q = nc.coords.select(*keys, F.col("i").alias("ti"), F.col("j").alias("tj"),
                         F.col("x").alias("qx"), F.col("y").alias("qy"))
    whole_cells = (outl.join(nc.full_cells, [*keys, "i", "j"])
                   .join(q, [*keys, "ti", "tj"]).select(*keys, "x", "y", "qx", "qy"))
    whole = (nc.full_links.join(outl.select(*keys, "x", "y"), [*keys, "x", "y"], "left_semi")
             .join(q, [*keys, "ti", "tj"]).select(*keys, "x", "y", "qx", "qy")).unionByName(whole_cells)
    outl = outl.select(*keys, "x", "y")
    checked = nc.checks.join(outl, [*keys, "x", "y"], "left_semi").select(*keys, "x", "y", "qx", "qy")
    coord_pairs = whole.unionByName(checked)
    p_ids = points.select(*keys, "x", "y", "point_id")
    q_ids = points.select(*keys, F.col("x").alias("qx"), F.col("y").alias("qy"),
                          F.col("point_id").alias("neighbor_id"))
    return (coord_pairs.join(p_ids, [*keys, "x", "y"]).join(q_ids, [*keys, "qx", "qy"])
            .filter(F.col("point_id") != F.col("neighbor_id"))
            .select(*keys, "point_id", "neighbor_id",
                    F.sqrt(sq_dist("x", "y", "qx", "qy")).alias("dist")))
