"""Clusters of inliers linked by steps of at most D, without a table of all linked pairs.

Any two points of a grid cell of side D/(2*sqrt 2), and of cells side by side, are within D.
So cells rather than points are the nodes of a graph:

1. Cells that touch are linked as they are; components of this graph join all that is dense.
2. Only cells of different components that lie one or two cells apart can still be linked.
   Bounding boxes settle most of these pairs, and one link between two components is enough.
   For the rest, only coordinates within D of the other cell's box are compared.
3. The links found join components, which are connected once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farspark.functions.geometry import box_min_sq, boxes_max_sq, boxes_min_sq, sq_dist
from farspark.operators.common import stored
from farspark.operators.components import connected_components
from farspark.operators.grid import assign_cells, with_steps

_BOX = ["minx", "maxx", "miny", "maxy"]


def linked_groups(points: DataFrame, keys, d: str = "d") -> DataFrame:
    """``keys, point_id, cluster_id`` for all ``points``, which carry their group's distance ``d``.

    A cluster is named by its smallest ``point_id``.
    """
    keys, within = list(keys), F.col("d") * F.col("d")
    placed = stored(assign_cells(points.withColumn("d", F.col(d))).select(*keys, "d", "point_id", "x", "y", "i", "j"), "placed-points")
    cells = stored(placed.groupBy(*keys, "d", "i", "j").agg(
        F.min("point_id").alias("cell"), F.min("x").alias("minx"), F.max("x").alias("maxx"),
        F.min("y").alias("miny"), F.max("y").alias("maxy")), "cells")

    def named(links: DataFrame, nodes: DataFrame, node: str) -> DataFrame:
        """``nodes`` with the component that ``links`` (a, b) give them, or themselves where they have none."""
        found = stored(connected_components(links), "components").withColumnRenamed("node", node)
        return nodes.join(found, node, "left").withColumn("component", F.coalesce("component", node))

    def beside(cells: DataFrame, reach: int) -> DataFrame:
        # One direction of each pair is enough.
        return (with_steps(cells, reach).filter((F.col("_a") > 0) | ((F.col("_a") == 0) & (F.col("_b") > 0)))
                .withColumns({"i": F.col("i") + F.col("_a"), "j": F.col("j") + F.col("_b")}).drop("_a", "_b"))

    other = cells.select(*keys, "i", "j", F.col("cell").alias("b"))
    touching = beside(cells.select(*keys, "i", "j", F.col("cell").alias("a")), 1).join(other, [*keys, "i", "j"]).select("a", "b")
    cells = stored(named(touching, cells, "cell"), "joined-cells")

    tb = [f"t{b}" for b in _BOX]
    target = cells.select(*keys, "i", "j", F.col("cell").alias("b"), F.col("component").alias("cb"), *[F.col(x).alias(t) for x, t in zip(_BOX, tb)])
    apart = (beside(cells.select(*keys, "d", "i", "j", F.col("cell").alias("a"), F.col("component").alias("ca"), *_BOX), 3)
             .join(target, [*keys, "i", "j"]).filter("ca <> cb").filter(boxes_min_sq(*_BOX, *tb) <= within)
             .withColumn("sure", boxes_max_sq(*_BOX, *tb) <= within))
    apart = stored(apart.select("d", "a", "b", "ca", "cb", "sure", *_BOX, *tb), "cells-apart")
    spots = placed.join(cells.select(*keys, "i", "j", "cell"), [*keys, "i", "j"]).select("cell", "x", "y").distinct()
    sure = apart.filter("sure").select("ca", "cb").distinct()
    open_pairs = apart.filter("not sure").join(sure, ["ca", "cb"], "left_anti").select("d", "a", "b", "ca", "cb", *_BOX, *tb)
    left = (open_pairs.join(spots.withColumnRenamed("cell", "a"), "a").filter(box_min_sq("x", "y", *tb) <= within)
            .select("d", "a", "b", "ca", "cb", "x", "y"))
    right = (open_pairs.join(spots.withColumnsRenamed({"cell": "b", "x": "qx", "y": "qy"}), "b")
             .filter(box_min_sq("qx", "qy", *_BOX) <= within).select("a", "b", "qx", "qy"))
    met = left.join(right, ["a", "b"]).filter(sq_dist("x", "y", "qx", "qy") <= within).select("ca", "cb")
    links = sure.unionByName(met).distinct().toDF("a", "b")

    joined = named(links, cells.select(*keys, "i", "j", F.col("component").alias("part")), "part")
    clusters = placed.join(joined.select(*keys, "i", "j", "component"), [*keys, "i", "j"])
    # A cell is named by its smallest point and a component by its smallest cell, so the name is the smallest of all.
    return clusters.select(*keys, "point_id", F.col("component").alias("cluster_id"))
