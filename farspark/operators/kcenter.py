"""k-center clustering: groups, coresets, final centres and nearest-centre assignment.

The coreset method (Malkomes et al., 2015) runs farthest-first inside each of L groups,
then once more over the union of the group results (at most L*K points per set), which
gives a 4-approximation of the optimal radius with a coreset far smaller than the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farspark.functions.geometry import dist
from farspark.operators.common import stored
from farspark.operators.fft import Traversal, farthest_first


def assign_groups(points: DataFrame, l: str = "l") -> DataFrame:
    """Add ``grp`` in 0..l-1 from a hash of ``point_id``: independent of layout and coordinates."""
    return points.withColumn("grp", F.pmod(F.xxhash64("point_id"), F.col(l)).cast("int"))


def coreset(points: DataFrame, keys, k: str = "k", l: str = "l") -> Traversal:
    """Farthest-first ``k`` centres inside each group: keys, grp, rank, point_id, x, y."""
    grouped = assign_groups(points, l)
    return farthest_first(grouped, [*keys, "grp"], k)


def coreset_centers(points: DataFrame, keys, k: str = "k", l: str = "l") -> DataFrame:
    """Final centres: farthest-first over the union of the group coresets, at most k*l points per set."""
    core = coreset(points, keys, k, l).centers
    limits = points.groupBy(*keys).agg(F.max(k).alias(k))
    union = core.select(*keys, "point_id", "x", "y").join(limits, list(keys))
    return farthest_first(union, keys, k).centers


def nearest_center(points: DataFrame, centers: DataFrame, keys) -> DataFrame:
    """Each point's nearest centre of its group (ties to the lowest rank) and the distance.

    The centres of a group travel as one array.  They are written and read again, so that
    the planner knows their size and, while it is small, does not shuffle the points.
    """
    keys = list(keys)
    arrays = centers.groupBy(*keys).agg(F.collect_list(F.struct("rank", "x", "y")).alias("_cs"))
    arrays = stored(arrays, "centres")
    best = F.array_min(F.transform("_cs", lambda c: F.struct(
        dist(F.col("x"), F.col("y"), c["x"], c["y"]).alias("dist"), c["rank"].alias("rank"))))
    return (points.join(arrays, keys)
            .withColumn("_b", best)
            .select(*keys, "point_id", "x", "y",
                    F.col("_b.rank").alias("center_rank"), F.col("_b.dist")))


def radius(points: DataFrame, centers: DataFrame, keys) -> DataFrame:
    """Largest distance from a point of each group to its nearest centre."""
    return nearest_center(points, centers, keys).groupBy(*keys).agg(F.max("dist").alias("radius"))
