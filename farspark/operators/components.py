"""Connected components of a graph that no machine holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farspark.session import job_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); a component is named by its smallest node.

    Large-star and small-star steps by turns: each node hands its larger, then its smaller
    neighbours to the smallest node it knows, until every edge leads to the smallest node
    of its component.  Each turn is written to the shared folder and read again.
    """
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "components")

    def kept(edges: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        edges.write.parquet(f"{folder}/{name}")
        table = spark.read.parquet(f"{folder}/{name}")
        return table, tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def to_smallest(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        return edges.join(least, "a")

    edges, state = kept(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "0")
    turn, before = 0, None
    while state != before and state[0]:
        turn, before = turn + 1, state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = to_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", "m"))
        edges, state = kept(small.filter("a <> b").distinct(), str(turn))
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))
