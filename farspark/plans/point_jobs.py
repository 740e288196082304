"""Jobs over the typed ``points`` table and the ``point_sets`` catalog.

Every job keys its work by ``set_id`` and reads each set's parameters (d, m, k, l) from
the catalog.  Sets whose parameters a job cannot use are left out of its result, as
are readings with a null, NaN or infinite coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farspark.functions import params as P
from farspark.functions.geometry import is_finite, valid_xy, zero_normalized
from farspark.operators import clusters, grid, kcenter, lifetimes, nearest, neighbors
from farspark.operators.common import max_param, stored, top_per_group
from farspark.operators.fft import farthest_first
from farspark.sources.points import point_sets, typed_points, valid_points, with_params

KEYS = ["set_id"]


def _points(spark: SparkSession, path: str, usable, cols=("d", "m", "k", "l")):
    sets = point_sets(spark, path)
    pts = with_params(valid_points(typed_points(spark, path)), sets, usable, cols)
    return pts, sets


# ---------------------------------------------------------------- profiling and checks

def point_count(spark: SparkSession, path: str) -> DataFrame:
    """Valid points per set, repeated coordinates included."""
    pts = valid_points(typed_points(spark, path))
    return pts.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_points"))


def point_set_profile(spark: SparkSession, path: str) -> DataFrame:
    """Rows, valid points, unreadable values, distinct coordinates and bounding box per set."""
    pts = typed_points(spark, path)
    valid = is_finite("x") & is_finite("y")
    has_null = F.col("x").isNull() | F.col("y").isNull()
    per_set = pts.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(has_null).alias("n_null"),
        F.count_if(~has_null & ~valid).alias("n_nonfinite"),
        F.min(F.when(valid, F.col("x"))).alias("min_x"),
        F.max(F.when(valid, F.col("x"))).alias("max_x"),
        F.min(F.when(valid, F.col("y"))).alias("min_y"),
        F.max(F.when(valid, F.col("y"))).alias("max_y"))
    distinct = (pts.filter(valid)
                .select("set_id", zero_normalized("x").alias("x"), zero_normalized("y").alias("y"))
                .distinct().groupBy("set_id").agg(F.count(F.lit(1)).alias("n_distinct")))
    return (per_set.join(distinct, "set_id", "left")
            .select("set_id", "n_rows", "n_valid", "n_null", "n_nonfinite",
                    F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
                    "min_x", "max_x", "min_y", "max_y"))


def duplicate_points(spark: SparkSession, path: str) -> DataFrame:
    """Coordinates held by more than one valid point of a set, with multiplicity."""
    pts = valid_points(typed_points(spark, path))
    return (pts.select("set_id", zero_normalized("x").alias("x"), zero_normalized("y").alias("y"), "point_id")
            .groupBy("set_id", "x", "y")
            .agg(F.count(F.lit(1)).alias("n"), F.min("point_id").alias("min_point_id"))
            .filter(F.col("n") > 1))


def point_set_checks(spark: SparkSession, path: str) -> DataFrame:
    """Which jobs may run on each registered set."""
    sets = point_sets(spark, path)
    return sets.select("set_id", P.distance_ok().alias("distance_ok"),
                       P.outlier_ok().alias("outlier_ok"), P.kcenter_ok().alias("kcenter_ok"))


# ---------------------------------------------------------------- grid estimate

def grid_cell_assign(spark: SparkSession, path: str) -> DataFrame:
    pts, _ = _points(spark, path, P.distance_ok(), ("d",))
    return grid.assign_cells(pts).select("set_id", "point_id", "i", "j")


def cell_counts(spark: SparkSession, path: str) -> DataFrame:
    pts, _ = _points(spark, path, P.distance_ok(), ("d",))
    return grid.cell_counts(pts, KEYS).select("set_id", "i", "j", "size")


def cell_neighborhood_counts(spark: SparkSession, path: str) -> DataFrame:
    pts, _ = _points(spark, path, P.distance_ok(), ("d",))
    cells = grid.cell_counts(pts, KEYS)
    return grid.neighborhood_counts(cells, KEYS).select("set_id", "i", "j", "size", "n3", "n7")


def _classified(spark, path):
    pts, _ = _points(spark, path, P.distance_ok() & P.m_ok(), ("d", "m"))
    return grid.classify_cells(pts, KEYS), pts


def classify_cells(spark: SparkSession, path: str) -> DataFrame:
    cells, _ = _classified(spark, path)
    return cells.select("set_id", "i", "j", "size", "n3", "n7", "status")


def approx_outlier_counts(spark: SparkSession, path: str) -> DataFrame:
    """Grid estimate per set: points in sure cells and points in uncertain cells."""
    cells, _ = _classified(spark, path)
    return grid.approx_outlier_counts(cells, KEYS)


def approx_outlier_points(spark: SparkSession, path: str) -> DataFrame:
    cells, pts = _classified(spark, path)
    tagged = grid.assign_cells(pts).join(cells.select("set_id", "i", "j", "status"), ["set_id", "i", "j"])
    return tagged.select("set_id", "point_id", "x", "y", "i", "j", "status")


def cells_by_status(spark: SparkSession, path: str) -> DataFrame:
    cells, _ = _classified(spark, path)
    return cells.groupBy("set_id", "status").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("size").cast("bigint").alias("n_points"))


def smallest_cells(spark: SparkSession, path: str) -> DataFrame:
    """The k least populated non-empty cells of each set, ties by i then j."""
    pts, sets = _points(spark, path, P.distance_ok() & P.k_ok(), ("d", "k"))
    cells = grid.cell_counts(pts, KEYS, carry=("k",))
    k_max = max_param(sets.filter(P.distance_ok() & P.k_ok()), "k")
    top = top_per_group(cells, KEYS, ["size", "i", "j"], "k", k_max)
    return top.select("set_id", F.col("rank").cast("int"), "i", "j", "size")


# ---------------------------------------------------------------- exact outliers

def neighbor_counts(spark: SparkSession, path: str) -> DataFrame:
    pts, _ = _points(spark, path, P.distance_ok(), ("d",))
    return neighbors.point_neighbor_counts(pts, KEYS).select("set_id", "point_id", "x", "y", "n_neighbors")


def _outliers(spark, path, usable=None, cols=("d", "m")):
    usable = P.distance_ok() & P.m_ok() if usable is None else usable
    pts, sets = _points(spark, path, usable, cols)
    return neighbors.outlier_points(pts, KEYS), pts, sets


def exact_outliers(spark: SparkSession, path: str) -> DataFrame:
    out, _, _ = _outliers(spark, path)
    return out.select("set_id", "point_id", "x", "y", "n_neighbors")


def exact_outlier_count(spark: SparkSession, path: str) -> DataFrame:
    out, pts, _ = _outliers(spark, path)
    n = out.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_outliers"))
    present = pts.select("set_id").distinct()
    return (present.join(n, "set_id", "left")
            .select("set_id", F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers")))


def top_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Each set's k outliers with the fewest neighbours, ties by point_id."""
    usable = P.distance_ok() & P.m_ok() & P.k_ok()
    out, _, sets = _outliers(spark, path, usable, ("d", "m", "k"))
    k_max = max_param(sets.filter(usable), "k")
    top = top_per_group(out, KEYS, ["n_neighbors", "point_id"], "k", k_max)
    return top.select("set_id", F.col("rank").cast("int"), "point_id", "x", "y", "n_neighbors")


def neighbor_count_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Points per capped neighbour count c = min(n_neighbors, m + 1)."""
    out, pts, _ = _outliers(spark, path)
    per = out.groupBy("set_id", "n_neighbors").agg(F.count(F.lit(1)).alias("n_points"))
    totals = pts.groupBy("set_id", "m").agg(F.count(F.lit(1)).alias("_n"))
    n_out = out.groupBy("set_id").agg(F.count(F.lit(1)).alias("_o"))
    inl = (totals.join(n_out, "set_id", "left")
           .select("set_id", (F.col("m") + 1).cast("bigint").alias("c"),
                   (F.col("_n") - F.coalesce("_o", F.lit(0))).alias("n_points"))
           .filter(F.col("n_points") > 0))
    return per.select("set_id", F.col("n_neighbors").alias("c"), "n_points").unionByName(inl)


def outlier_neighbor_pairs(spark: SparkSession, path: str) -> DataFrame:
    pts, _ = _points(spark, path, P.distance_ok() & P.m_ok(), ("d", "m"))
    return neighbors.outlier_neighbor_pairs(pts, KEYS).select("set_id", "point_id", "neighbor_id", "dist")


def outlier_lifetimes(spark: SparkSession, path: str) -> DataFrame:
    """Points that were outliers when they were loaded, and when later points cleared them."""
    pts = typed_points(spark, path).filter(valid_xy()).select("set_id", "point_id", "x", "y", "loaded_at")
    pts = with_params(pts, point_sets(spark, path), P.distance_ok() & P.m_ok(), ("d", "m"))
    return lifetimes.outlier_lifetimes(pts, KEYS)


def outlier_summary(spark: SparkSession, path: str) -> DataFrame:
    """Point count, exact outliers and grid estimate per usable set at its d and m."""
    out, pts, _ = _outliers(spark, path)
    n_pts = pts.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_points"))
    n_out = out.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_outliers"))
    approx = grid.approx_outlier_counts(grid.classify_cells(pts, KEYS), KEYS)
    return (n_pts.join(n_out, "set_id", "left").join(approx, "set_id", "left")
            .select("set_id", "n_points",
                    F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"),
                    F.coalesce("n_sure", F.lit(0)).cast("bigint").alias("n_sure"),
                    F.coalesce("n_uncertain", F.lit(0)).cast("bigint").alias("n_uncertain")))


FACTORS = [0.5, 1.0, 2.0]


def outlier_threshold_sweep(spark: SparkSession, path: str) -> DataFrame:
    """Exact and grid outlier counts at D = f*d and M = floor(g*m) for f, g in {0.5, 1, 2}.

    The points are analysed once per distance factor; all three neighbour thresholds
    share one exact count, pruned at the largest of them.
    """
    pts, _ = _points(spark, path, P.distance_ok() & P.m_ok(), ("d", "m"))
    f_arr = F.array(*[F.lit(f) for f in FACTORS])
    per_f = (pts.withColumn("f", F.explode(f_arr))
             .withColumn("dist", F.col("f") * F.col("d"))
             .withColumn("m_top", F.floor(F.lit(max(FACTORS)) * F.col("m")).cast("bigint")))
    keys = ["set_id", "f"]
    nc = neighbors.count_neighbors(per_f, keys, d="dist", m="m_top")
    outl = nc.counts.select(*keys, "n_neighbors", "w")
    combos = (per_f.select(*keys, "dist", "m").distinct()
              .withColumn("g", F.explode(F.array(*[F.lit(g) for g in FACTORS])))
              .withColumn("m_used", F.floor(F.col("g") * F.col("m")).cast("bigint")))
    exact = (combos.join(outl, keys, "left")
             .groupBy(*keys, "g").agg(F.coalesce(F.sum(F.when(F.col("n_neighbors") <= F.col("m_used"),
                                                                F.col("w"))), F.lit(0))
                                      .cast("bigint").alias("n_outliers")))
    cells = grid.neighborhood_counts(grid.cell_counts(per_f, keys, d="dist"), keys)
    per_g = cells.join(combos.select(*keys, "g", "m_used"), keys)
    approx = per_g.withColumn("status", grid.status_of("m_used")).groupBy(*keys, "g").agg(
        F.coalesce(F.sum(F.when(F.col("status") == grid.SURE, F.col("size"))), F.lit(0)).cast("bigint").alias("n_sure"),
        F.coalesce(F.sum(F.when(F.col("status") == grid.UNCERTAIN, F.col("size"))), F.lit(0))
        .cast("bigint").alias("n_uncertain"))
    return (combos.join(exact, [*keys, "g"]).join(approx, [*keys, "g"])
            .select("set_id", "f", "g", "dist", "m_used", "n_outliers", "n_sure", "n_uncertain"))


def grid_estimate_quality(spark: SparkSession, path: str) -> DataFrame:
    """Exact verdicts of points by the grid status of their cell, per set."""
    pts, _ = _points(spark, path, P.distance_ok() & P.m_ok(), ("d", "m"))
    cells = grid.classify_cells(pts, KEYS)
    nc = neighbors.count_neighbors(pts, KEYS, m="m")
    outl = nc.counts.filter(F.col("n_neighbors") <= F.col("m")).select("set_id", "x", "y", F.lit(True).alias("_o"))
    tagged = (grid.assign_cells(pts).join(cells.select("set_id", "i", "j", "status"), ["set_id", "i", "j"])
              .join(outl, ["set_id", "x", "y"], "left"))
    is_out = F.coalesce(F.col("_o"), F.lit(False))
    st = F.col("status")
    return tagged.groupBy("set_id").agg(
        F.count_if((st == grid.SURE) & is_out).alias("sure_outliers"),
        F.count_if((st == grid.UNCERTAIN) & is_out).alias("uncertain_outliers"),
        F.count_if((st == grid.UNCERTAIN) & ~is_out).alias("uncertain_inliers"),
        F.count_if((st == grid.INLIER) & is_out).alias("inlier_cell_outliers"))


# ---------------------------------------------------------------- k-center

def partition_points(spark: SparkSession, path: str) -> DataFrame:
    pts, _ = _points(spark, path, P.l_ok(), ("l",))
    return kcenter.assign_groups(pts).select("set_id", "point_id", "grp")


def _kc_points(spark, path, usable=None):
    usable = P.kcenter_ok() if usable is None else usable
    pts, _ = _points(spark, path, usable, ("m", "k", "l"))
    return pts


def farthest_first_centers(spark: SparkSession, path: str) -> DataFrame:
    pts = _kc_points(spark, path)
    return farthest_first(pts, KEYS).centers.select("set_id", "rank", "point_id", "x", "y")


def fft_radius_curve(spark: SparkSession, path: str) -> DataFrame:
    pts = _kc_points(spark, path)
    return farthest_first(pts, KEYS).radii.select("set_id", "rank", "radius")


def _final_radius(radii: DataFrame) -> DataFrame:
    """The traversal's radius after its last centre, already measured over all points."""
    last = radii.groupBy("set_id").agg(F.max(F.struct("rank", "radius")).alias("_r"))
    return last.select("set_id", F.col("_r.radius").alias("radius"))


def kcenter_radius(spark: SparkSession, path: str) -> DataFrame:
    pts = _kc_points(spark, path)
    return _final_radius(farthest_first(pts, KEYS).radii)


def nearest_center(spark: SparkSession, path: str) -> DataFrame:
    pts = _kc_points(spark, path)
    centers = farthest_first(pts, KEYS).centers
    return kcenter.nearest_center(pts, centers, KEYS).select("set_id", "point_id", "center_rank", "dist")


def kcenter_cluster_sizes(spark: SparkSession, path: str) -> DataFrame:
    pts = _kc_points(spark, path)
    centers = farthest_first(pts, KEYS).centers
    near = kcenter.nearest_center(pts, centers, KEYS)
    sizes = near.groupBy("set_id", "center_rank").agg(
        F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("max_dist"))
    ids = centers.select("set_id", F.col("rank").alias("center_rank"), "point_id")
    return ids.join(sizes, ["set_id", "center_rank"]).select(
        "set_id", "center_rank", "point_id", "n_points", "max_dist")


def kcenter_without_outliers(spark: SparkSession, path: str) -> DataFrame:
    """Farthest-first centres among each set's inliers, with the points that each one serves."""
    pts, _ = _points(spark, path, P.outlier_ok(), ("d", "m", "k"))
    outliers = neighbors.outlier_points(pts, KEYS).select("set_id", "point_id")
    inliers = stored(pts.join(outliers, ["set_id", "point_id"], "left_anti"), "inliers")
    centers = farthest_first(inliers, KEYS).centers
    sizes = kcenter.nearest_center(inliers, centers, KEYS).groupBy("set_id", F.col("center_rank").alias("rank")).agg(
        F.count(F.lit(1)).alias("n_points"), F.max("dist").alias("max_dist"))
    return centers.join(sizes, ["set_id", "rank"]).select("set_id", "rank", "point_id", "x", "y", "n_points", "max_dist")


def kcenter_coreset(spark: SparkSession, path: str) -> DataFrame:
    pts = _kc_points(spark, path, P.k_ok() & P.l_ok())
    return kcenter.coreset(pts, KEYS).centers.select("set_id", "grp", "rank", "point_id", "x", "y")


def kcenter_centers(spark: SparkSession, path: str) -> DataFrame:
    pts = _kc_points(spark, path, P.k_ok() & P.l_ok())
    return kcenter.coreset_centers(pts, KEYS).select("set_id", "rank", "point_id", "x", "y")


SWEEP_GROUPS = [1, 2, 4, 8, 16]


def coreset_radius_sweep(spark: SparkSession, path: str) -> DataFrame:
    """Coreset radius for L in {1, 2, 4, 8, 16} beside the single-pass traversal radius.

    All five group counts run in the same traversal passes, keyed by (set_id, l).
    """
    pts = _kc_points(spark, path, P.k_ok())
    l_arr = F.array(*[F.lit(v).cast("int") for v in SWEEP_GROUPS])
    per_l = pts.drop("l").withColumn("l", F.explode(l_arr))
    keys = ["set_id", "l"]
    centers = kcenter.coreset_centers(per_l, keys)
    rad = kcenter.radius(per_l, centers, keys)
    fft_rad = _final_radius(farthest_first(pts, KEYS).radii).withColumnRenamed("radius", "fft_radius")
    return rad.join(fft_rad, "set_id").select("set_id", F.col("l").cast("int"), "radius", "fft_radius")


def radius_grid_counts(pts: DataFrame, radii: DataFrame, keys) -> DataFrame:
    """Grid counts per group with D = that group's radius (exact coordinates when it is 0)."""
    # Read back from a table, the radii have a known size, and the planner broadcasts them
    # instead of shuffling all points by set.
    with_r = pts.join(stored(radii, "radii"), keys)
    pos = with_r.filter(F.col("radius") > 0)
    zero = with_r.filter(F.col("radius") == 0)
    a = grid.approx_outlier_counts(grid.classify_cells(pos, keys, d="radius"), keys)
    b = grid.approx_outlier_counts(grid.exact_coordinate_cells(zero, keys), keys)
    return a.unionByName(b)


def radius_outlier_summary(spark: SparkSession, path: str) -> DataFrame:
    """Coreset clustering radius per set, then the grid estimate at D = radius."""
    pts = _kc_points(spark, path)
    centers = kcenter.coreset_centers(pts, KEYS)
    rad = kcenter.radius(pts, centers, KEYS)
    counts = radius_grid_counts(pts, rad, KEYS)
    n_pts = pts.groupBy("set_id").agg(F.count(F.lit(1)).alias("n_points"))
    return (n_pts.join(rad, "set_id").join(counts, "set_id")
            .select("set_id", "n_points", "radius", "n_sure", "n_uncertain"))


def _radius_status(pts: DataFrame, radii: DataFrame) -> DataFrame:
    """Each point's cell status in the grid at D = its set's radius (exact coordinates when it is 0)."""
    with_r = pts.join(radii, KEYS)
    pos, zero = with_r.filter(F.col("radius") > 0), with_r.filter(F.col("radius") == 0)
    cells = grid.classify_cells(pos, KEYS, d="radius").select("set_id", "i", "j", "status")
    same = grid.exact_coordinate_cells(zero, KEYS).select("set_id", "cx", "cy", "status")
    at_zero = zero.select("set_id", "point_id", zero_normalized("x").alias("cx"), zero_normalized("y").alias("cy"))
    return (grid.assign_cells(pos, d="radius").join(cells, ["set_id", "i", "j"]).select("set_id", "point_id", "status")
            .unionByName(at_zero.join(same, ["set_id", "cx", "cy"]).select("set_id", "point_id", "status")))


def outliers_by_center(spark: SparkSession, path: str) -> DataFrame:
    """Per centre: the points it serves, the exact outliers among them, and those the radius grid flags."""
    pts, _ = _points(spark, path, P.distance_ok() & P.kcenter_ok())
    run = farthest_first(pts, KEYS)
    served = kcenter.nearest_center(pts, run.centers, KEYS).select("set_id", "point_id", "center_rank")
    exact = neighbors.outlier_points(pts, KEYS).select("set_id", "point_id", F.lit(True).alias("outlier"))
    status = _radius_status(pts, _final_radius(run.radii))
    counts = (served.join(exact, ["set_id", "point_id"], "left").join(status, ["set_id", "point_id"], "left")
              .groupBy("set_id", "center_rank").agg(
                  F.count(F.lit(1)).alias("n_points"), F.count_if("outlier").alias("n_outliers"),
                  F.count_if(F.col("status") == "sure").alias("n_sure"),
                  F.count_if(F.col("status") == "uncertain").alias("n_uncertain")))
    centers = run.centers.select("set_id", F.col("rank").cast("int").alias("center_rank"), "point_id")
    return centers.join(counts, ["set_id", "center_rank"], "left").fillna(0, ["n_points", "n_outliers", "n_sure", "n_uncertain"])


# ---------------------------------------------------------------- choosing a distance

def outlier_distances(spark: SparkSession, path: str) -> DataFrame:
    """For each point, the threshold d from which it is no longer an outlier at its set's m.

    It needs no registered d, so it can tell users which one to register.
    """
    pts, _ = _points(spark, path, P.m_ok(), ("m",))
    return nearest.reach_to_neighbours(pts, KEYS)


def density_clusters(spark: SparkSession, path: str) -> DataFrame:
    """The cluster of each inlier: readings linked by steps of at most d, named by the smallest point_id."""
    pts, _ = _points(spark, path, P.distance_ok() & P.m_ok(), ("d", "m"))
    outliers = neighbors.outlier_points(pts, KEYS).select("set_id", "point_id")
    return clusters.linked_groups(pts.join(outliers, ["set_id", "point_id"], "left_anti"), KEYS)
