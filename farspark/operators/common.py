"""Small planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farspark.session import job_dir

# Largest number of rows sent to every task as a broadcast side.
BROADCAST_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is at most ``max_rows``.

    Beyond that the planner's own choice (a shuffle join) is kept, so a side that grows
    with the data is never forced into every task's memory.
    """
    n = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if n <= max_rows else df


def top_per_group(df: DataFrame, keys, order, limit_col: str, max_limit: int) -> DataFrame:
    """The first ``limit_col`` rows of each group in ``order``, with a 1-based ``rank``.

    Each group is first cut to its limit within many parts, so no task sorts a large group
    whole.  ``max_limit`` is a literal bound of ``limit_col``, which lets Spark drop rows
    beyond it before they are shuffled.
    """
    bound = F.lit(max(int(max_limit), 1))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(rows: DataFrame, *by) -> DataFrame:
        ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
        return ranked.filter(F.col("rank") <= bound).filter(F.col("rank") <= F.col(limit_col))

    salted = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    return cut(cut(salted, *keys, "_part").drop("rank", "_part"), *keys)


def max_param(df: DataFrame, col: str, default: int = 1) -> int:
    """Largest value of a parameter column in a (small) catalog DataFrame."""
    v = df.agg(F.max(col)).first()[0]
    return default if v is None else int(v)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once: written to a new folder below the shared one, and read again.

    The planner then knows its size, and a lost executor takes nothing of it along.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
