"""Point sets: the catalog, typed readings and raw point-file lines.

A *valid* point has non-null, finite x and y.  Invalid readings are ignored by every
point job.  Raw point files are read with a fixed positional schema: field 1 is x,
field 2 is y, further comma-separated fields are ignored and there is no header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farspark.functions.geometry import valid_xy
from farspark.functions.parsing import decimal_to_double, trim_control
from farspark.sources.tables import read_table

SET_PARAMS = ["set_id", "d", "m", "k", "l"]


def point_sets(spark: SparkSession, path: str) -> DataFrame:
    """The catalog of point sets with their registered parameters."""
    return read_table(spark, path, "point_sets").select(*SET_PARAMS)


def typed_points(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "points")


def valid_points(points: DataFrame) -> DataFrame:
    """Readings with finite coordinates, as ``set_id, point_id, x, y``."""
    return points.filter(valid_xy()).select("set_id", "point_id", "x", "y")


def with_params(points: DataFrame, sets: DataFrame, usable, cols=("d", "m", "k", "l")) -> DataFrame:
    """Attach the parameters of each point's set, keeping only sets that pass ``usable``.

    The catalog holds one row per set, so the join adds no rows.
    """
    params = sets.filter(usable).select("set_id", *cols)
    return points.join(params, "set_id")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per stored (file_name, line_no); repeated deliveries are exact copies."""
    return lines.select("file_name", "line_no", "set_id", "text").dropDuplicates(["file_name", "line_no"])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each distinct line into x and y, with ``reason`` null for a well-formed line.

    Reasons: ``too_few_fields`` (fewer than two comma-separated fields), ``bad_x`` (field 1
    is not a finite decimal number after trimming characters at or below U+0020) and
    ``bad_y`` (field 1 is fine and field 2 is not).
    """
    fields = F.split(F.col("text"), ",", -1)
    x = decimal_to_double(trim_control(F.get(fields, 0)))
    y = decimal_to_double(trim_control(F.get(fields, 1)))
    parsed = distinct_lines(lines).select(
        "set_id", "file_name", "line_no", "text",
        F.size(fields).alias("_n_fields"), x.alias("x"), y.alias("y"))
    reason = (F.when(F.col("_n_fields") < 2, F.lit("too_few_fields"))
              .when(F.col("x").isNull(), F.lit("bad_x"))
              .when(F.col("y").isNull(), F.lit("bad_y")))
    return parsed.withColumn("reason", reason).drop("_n_fields")


def read_points(lines: DataFrame) -> DataFrame:
    """Well-formed lines as typed points: ``set_id, file_name, line_no, x, y``."""
    return (parse_lines(lines).filter(F.col("reason").isNull())
            .select("set_id", "file_name", "line_no", "x", "y"))


def malformed_point_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not points, unchanged, with the reason: the quarantine table."""
    return (parse_lines(lines).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "set_id", "text", "reason"))


def point_file_stats(lines: DataFrame) -> DataFrame:
    """Delivery quality per file: stored rows, distinct lines, points and malformed lines."""
    per_file_rows = lines.groupBy("file_name").agg(
        F.first("set_id").alias("set_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("text").endswith("\r").cast("int")).alias("_crlf"))
    per_file_lines = parse_lines(lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_points"))
    return (per_file_rows.join(per_file_lines, "file_name")
            .select("file_name", "set_id", "n_rows", "n_lines", "n_points",
                    (F.col("n_lines") - F.col("n_points")).alias("n_malformed"),
                    (F.col("n_rows") > F.col("n_lines")).alias("delivered_twice"),
                    (F.col("_crlf") == 1).alias("crlf")))


def file_points(lines: DataFrame) -> DataFrame:
    """Points read from files, keyed like typed points: ``point_id`` numbers them per run.

    The id is a hash of (file_name, line_no), unique in practice and stable across runs,
    so it can stand in for a reading id in the clustering and outlier operators.
    """
    pts = read_points(lines)
    return pts.withColumn("point_id", F.xxhash64("file_name", "line_no"))


def read_point_files(spark: SparkSession, paths, set_pattern: str | None = None) -> DataFrame:
    """Raw point files as stored lines: ``file_name, line_no, set_id, text``.

    Lines split at line feeds only, so a carriage return stays at the end of its line,
    as in ``point_lines``.  Line numbers come from each split's byte offset and the row
    order inside it: per (file, split) sizes form a small table whose running sums
    give every split its first line number, so no file is ever read by one task.
    ``set_pattern`` is a regular expression whose first group, taken from the path,
    is the set id (for example ``r"set-(\\d+)"``); without it ``set_id`` is null.
    """
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.input_file_name().alias("file_name"),
                   F.input_file_block_start().alias("_block"),
                   F.spark_partition_id().alias("_part"),
                   F.monotonically_increasing_id().alias("_mid"),
                   F.col("value").alias("text")))
    blocks = raw.groupBy("file_name", "_block", "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    lines = raw.join(blocks.select("file_name", "_block", "_part", "_first", "_before"),
                     ["file_name", "_block", "_part"])
    set_id = (F.regexp_extract("file_name", set_pattern, 1).try_cast("int") if set_pattern
              else F.lit(None).cast("int"))
    return lines.select("file_name",
                        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
                        set_id.alias("set_id"), "text")
