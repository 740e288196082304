"""The grid estimate of distance-based outliers.

Points are placed in square cells of side D/(2*sqrt 2).  Any two points in the 3x3 block
of cells around a cell are within D of each other, and any point outside the 7x7 block
is farther than D.  With N3 and N7 the number of points in those blocks, a cell is
``sure`` (all its points are outliers) when N7 <= M, ``uncertain`` when N3 <= M < N7 and
``inlier`` otherwise.  Hence sure <= exact outliers <= sure + uncertain.

Everything is aggregation: the grid is never collected, so it need not fit anywhere.
Each non-empty cell sends its size to its 49 neighbours (a partial aggregate per task
first), which costs 49 rows per non-empty cell, not per point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farspark.functions.geometry import cell_index, cell_side, has_neighbour_cells

SURE, UNCERTAIN, INLIER = "sure", "uncertain", "inlier"


def _offsets(reach: int):
    return F.array(*[F.struct(F.lit(a).alias("_a"), F.lit(b).alias("_b"))
                     for a in range(-reach, reach + 1) for b in range(-reach, reach + 1)])


def with_steps(cells: DataFrame, reach: int) -> DataFrame:
    """Each cell once for every step (_a, _b) to a cell at most ``reach`` away."""
    return (cells.select("*", F.inline(_offsets(reach)))
            .filter(has_neighbour_cells("i") | (F.col("_a") == 0)).filter(has_neighbour_cells("j") | (F.col("_b") == 0)))


def assign_cells(points: DataFrame, d: str = "d") -> DataFrame:
    """Add the cell ``i, j`` of each point for its row's distance column ``d``."""
    side = cell_side(d)
    return points.withColumns({"i": cell_index("x", side), "j": cell_index("y", side)})


def cell_counts(points: DataFrame, keys, d: str = "d", carry=()) -> DataFrame:
    """Points per non-empty cell: ``keys, i, j, size`` (plus ``carry`` parameter columns)."""
    cells = assign_cells(points, d)
    return cells.groupBy(*keys, *carry, "i", "j").agg(F.count(F.lit(1)).alias("size"))


def neighborhood_counts(cells: DataFrame, keys, carry=()) -> DataFrame:
    """N3 and N7 of every non-empty cell from a ``keys, i, j, size`` table.

    Both include the cell itself; absent cells count 0.
    """
    spread = (with_steps(cells.select(*keys, *carry, "i", "j", "size"), 3)
              .select(*keys, *carry,
                      (F.col("i") + F.col("_a")).alias("i"),
                      (F.col("j") + F.col("_b")).alias("j"),
                      F.col("size"),
                      ((F.abs(F.col("_a")) <= 1) & (F.abs(F.col("_b")) <= 1)).alias("_in3"),
                      ((F.col("_a") == 0) & (F.col("_b") == 0)).alias("_self")))
    agg = spread.groupBy(*keys, *carry, "i", "j").agg(
        F.sum(F.when(F.col("_self"), F.col("size")).otherwise(0)).alias("size"),
        F.sum(F.when(F.col("_in3"), F.col("size")).otherwise(0)).alias("n3"),
        F.sum("size").alias("n7"))
    return agg.filter(F.col("size") > 0)


def status_of(m: str = "m"):
    return (F.when(F.col("n7") <= F.col(m), F.lit(SURE))
            .when(F.col("n3") <= F.col(m), F.lit(UNCERTAIN))
            .otherwise(F.lit(INLIER)))


def classify_cells(points: DataFrame, keys, d: str = "d", m: str = "m", carry=()) -> DataFrame:
    """``keys, i, j, size, n3, n7, status`` for every non-empty cell."""
    carry = tuple(dict.fromkeys((*carry, m)))
    cells = cell_counts(points, keys, d, carry=carry)
    return neighborhood_counts(cells, keys, carry=carry).withColumn("status", status_of(m))


def approx_outlier_counts(classified: DataFrame, keys) -> DataFrame:
    """Total points in sure and in uncertain cells per key, 0 when there are none."""
    return classified.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("status") == SURE, F.col("size"))), F.lit(0)).cast("bigint").alias("n_sure"),
        F.coalesce(F.sum(F.when(F.col("status") == UNCERTAIN, F.col("size"))), F.lit(0)).cast("bigint")
        .alias("n_uncertain"))


def exact_coordinate_cells(points: DataFrame, keys, m: str = "m", carry=()) -> DataFrame:
    """The grid at D = 0: each cell holds exactly equal coordinates and N3 = N7 = size."""
    carry = tuple(dict.fromkeys((*carry, m)))
    cells = (points.groupBy(*keys, *carry, F.when(F.col("x") == 0, 0.0).otherwise(F.col("x")).alias("cx"),
                            F.when(F.col("y") == 0, 0.0).otherwise(F.col("y")).alias("cy"))
             .agg(F.count(F.lit(1)).alias("size")))
    return (cells.withColumns({"n3": F.col("size"), "n7": F.col("size")})
            .withColumn("status", status_of(m)))
