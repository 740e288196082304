"""Distance from every point to its (m+1)-th nearest, in groups of any size and density.

Distinct coordinates, with their multiplicity as weight, are divided into leaves of some ten
thousand that lie together.  Most coordinates find their nearest within their own leaf, in one
task.  Bounding boxes tell where a point of another leaf may be closer: only coordinates near such
an edge are sent to that leaf, and it sends back only its coordinates that are nearest to one of them.

Which leaves can matter to another is found from the whole group down.  Boxes give the largest and
the smallest distance between a leaf and a node of the tree.  The nodes that hold m+1 points within
the smallest such reach bound the search: whatever begins beyond it is dropped, and what is left is
replaced by its parts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructType

from farspark.functions.geometry import boxes_max_sq, boxes_min_sq
from farspark.operators.blocks import BOX, in_blocks
from farspark.operators.closest import Closest, min_sq
from farspark.operators.common import stored

#: Coordinates per leaf.
LEAF = 32_768
#: Coordinates near some of a leaf's beyond which these search in smaller parts.
CROWD = 2_000
_ARRAYS = ["x", "y", "w"]
_DOUBLES = ArrayType(DoubleType())
_ASKED = (StructType().add("node", ArrayType(StringType())).add("x", ArrayType(_DOUBLES)).add("y", ArrayType(_DOUBLES))
          .add("reach", ArrayType(_DOUBLES)))
_FOUND = StructType().add("x", ArrayType(_DOUBLES)).add("y", ArrayType(_DOUBLES)).add("w", ArrayType(ArrayType(LongType())))


def _tree(coords: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame, int]:
    """Nodes (keys, node, inner, size, box), the leaves (keys, node, m, x, y, w) with arrays of coordinates, and the depth.

    A node's name is that of the node it is a part of and one more letter; the root's is empty.
    """
    leaves = stored(in_blocks(coords, keys, LEAF).groupBy(*keys, F.col("block").alias("node")).agg(
        F.max("m").alias("m"), F.sum("w").alias("size"), F.min("x").alias("minx"), F.max("x").alias("maxx"),
        F.min("y").alias("miny"), F.max("y").alias("maxy"), *[F.collect_list(c).alias(c) for c in _ARRAYS]), "leaves")
    length = F.explode(F.sequence(F.lit(0), F.length("node")))
    nodes = (leaves.select(*keys, "node", "size", *BOX, length.alias("length"))
             .groupBy(*keys, F.expr("left(node, length)").alias("node"))
             .agg(F.max(F.length("node") > F.col("length")).alias("inner"), F.sum("size").alias("size"),
                  *[(F.min if b.startswith("min") else F.max)(b).alias(b) for b in BOX]))
    depth = leaves.agg(F.max(F.length("node"))).first()[0]
    return stored(nodes, "nodes"), leaves.select(*keys, "node", "m", *_ARRAYS), depth or 0


def _spread(leaves: DataFrame, by: list[str]) -> DataFrame:
    """``leaves`` in the session's number of tasks, also when joined: searching one takes long for its size."""
    parts = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return leaves.repartition(parts, *by).hint("merge")


def _within_reach(pairs: DataFrame, query: list[str], far) -> DataFrame:
    """Add ``reach``: the smallest ``far`` within which the nodes of ``pairs`` hold more than m points."""
    inside = F.sum("size").over(Window.partitionBy(*query).orderBy("far").rowsBetween(Window.unboundedPreceding, 0))
    return (pairs.withColumn("far", far).withColumn("reach", F.when(inside > F.col("m"), F.col("far")))
            .withColumn("reach", F.min("reach").over(Window.partitionBy(*query))).drop("far"))


@F.pandas_udf(_ASKED)
def _asked_of_each(x: pd.Series, y: pd.Series, w: pd.Series, m: pd.Series, reach: pd.Series, query: pd.Series, nodes: pd.Series,
                   minx: pd.Series, maxx: pd.Series, miny: pd.Series, maxy: pd.Series, crowd: pd.Series) -> pd.DataFrame:
    """Which coordinates of a leaf must ask which leaves; those that need not ask any come with a null."""
    out = []
    with np.errstate(over="ignore"):
        for ax, ay, weights, most, bound, own, names, *boxes, near in zip(x, y, w, m, reach, query, nodes, minx, maxx, miny, maxy, crowd):
            found = Closest(ax, ay, weights, most, near).reach(ax, ay)
            limit, asks, asking = np.minimum(found, bound), {}, np.zeros(len(ax), bool)
            for name, *box in zip(names, *boxes):
                if name != own:
                    edge = min_sq((ax, ax), (ay, ay), *box)
                    who = (edge < found) & (edge <= bound)
                    asking |= who
                    asks[name] = who
            asks = {None: ~asking, own: asking} | asks
            asks = {name: who for name, who in asks.items() if who.any()}
            out.append([list(asks), *[[values[who] for who in asks.values()] for values in (ax, ay)],
                        [(found if name is None else limit)[who] for name, who in asks.items()]])
    return pd.DataFrame(out, columns=["node", "x", "y", "reach"])


def _near_leaves(nodes: DataFrame, held: DataFrame, keys: list[str], depth: int) -> DataFrame:
    """(keys, query, node, x, y, reach): for each leaf, its coordinates that may have one of their m+1 nearest in ``node``.

    ``reach`` bounds the squared distance to the last of them.  It is exact where ``node`` is null: these
    coordinates have all in their own leaf.  The others are found under their own leaf as well.
    """
    own, query = [f"own_{b}" for b in BOX], [*keys, "query"]
    leaves = (nodes.filter("not inner").select(*keys, F.col("node").alias("query"), *[F.col(b).alias(c) for b, c in zip(BOX, own)])
              .join(held.select(*keys, F.col("node").alias("query"), "m"), query))
    tree = nodes.select(*keys, "node", "inner", "size", *BOX)

    def pruned(pairs: DataFrame) -> DataFrame:
        return (_within_reach(pairs, query, boxes_max_sq(*own, *BOX))
                .filter(boxes_min_sq(*own, *BOX) <= F.col("reach")))

    pairs = pruned(leaves.join(tree.filter("node = ''"), keys))
    for _ in range(depth):
        split = (pairs.filter("inner").withColumnRenamed("node", "whole").drop("inner", "size", "reach", *BOX)
                 .join(tree.filter("node <> ''").withColumn("whole", F.expr("left(node, length(node) - 1)")), [*keys, "whole"])
                 .drop("whole"))
        pairs = stored(pruned(pairs.filter("not inner").drop("reach").unionByName(split)), "near-nodes")
    near = pairs.groupBy(*query).agg(F.max("reach").alias("bound"), *[F.collect_list(c).alias(f"all_{c}") for c in ("node", *BOX)])
    asked = _asked_of_each(*_ARRAYS, "m", "bound", "query", "all_node", *[f"all_{b}" for b in BOX], F.lit(CROWD))
    return (_spread(held.withColumnRenamed("node", "query"), query).join(near, query)
            .select(*query, asked.alias("asked"))
            .select(*query, F.inline(F.arrays_zip("asked.node", "asked.x", "asked.y", "asked.reach"))))


@F.pandas_udf(_FOUND)
def _nearest_to_each(x: pd.Series, y: pd.Series, w: pd.Series, m: pd.Series, asked_x: pd.Series, asked_y: pd.Series,
                     reach: pd.Series, crowd: pd.Series) -> pd.DataFrame:
    """For each list of coordinates that a leaf is asked for, those of its own that are nearest to one of them."""
    out = []
    with np.errstate(over="ignore"):
        for *arrays, most, all_x, all_y, limits, near in zip(x, y, w, m, asked_x, asked_y, reach, crowd):
            leaf = Closest(*arrays, most, near)
            found = [leaf.near(*asked) for asked in zip(all_x, all_y, limits)]
            out.append([[values[some] for some in found] for values in arrays])
    return pd.DataFrame(out, columns=_ARRAYS)


@F.pandas_udf(_DOUBLES)
def _reach_of_each(x: pd.Series, y: pd.Series, others_x: pd.Series, others_y: pd.Series, weights: pd.Series, m: pd.Series,
                   crowd: pd.Series) -> pd.Series:
    """For each coordinate, the squared distance within which it has more than m of the others' points."""
    with np.errstate(over="ignore"):
        return pd.Series([Closest(*others, most, near).reach(ax, ay)
                          for ax, ay, *others, most, near in zip(x, y, others_x, others_y, weights, m, crowd)])


def reach_to_neighbours(points: DataFrame, keys, m: str = "m") -> DataFrame:
    """``keys, point_id, min_d``: the (m+1)-th smallest distance from each point to the points of its group.

    The point itself counts with distance 0 and repeats count each.  ``min_d`` is null in groups
    of at most m points.
    """
    keys = list(keys)
    coords = stored(points.groupBy(*keys, "x", "y").agg(F.max(m).alias("m"), F.count("*").alias("w")), "coordinates")
    nodes, held, depth = _tree(coords, keys)
    near = stored(_near_leaves(nodes, held, keys, depth), "near-leaves")

    asked = near.filter("node is not null")
    lists = asked.groupBy(*keys, "node").agg(*[F.collect_list(c).alias(f"asked_{c}") for c in ("query", "x", "y", "reach")])
    answers = (_spread(held, [*keys, "node"]).join(lists, [*keys, "node"])
               .withColumn("found", _nearest_to_each(*_ARRAYS, "m", "asked_x", "asked_y", "asked_reach", F.lit(CROWD)))
               .select(*keys, "m", F.inline(F.arrays_zip(F.col("asked_query").alias("query"), "found.x", "found.y", "found.w"))))
    others = answers.groupBy(*keys, "query").agg(F.max("m").alias("m"), *[F.flatten(F.collect_list(c)).alias(f"others_{c}") for c in _ARRAYS])
    edge = (_spread(asked.filter("node = query").select(*keys, "query", "x", "y"), [*keys, "query"]).join(others, [*keys, "query"])
            .withColumn("reach", _reach_of_each("x", "y", *[f"others_{c}" for c in _ARRAYS], "m", F.lit(CROWD))))
    reach = (near.filter("node is null").select(*keys, "x", "y", "reach").unionByName(edge.select(*keys, "x", "y", "reach"))
             .select(*keys, F.inline(F.arrays_zip("x", "y", "reach"))).withColumn("min_d", F.sqrt("reach")).drop("reach"))
    return points.join(stored(reach, "reach"), [*keys, "x", "y"], "left").select(*keys, "point_id", "min_d")
