"""Running totals within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group: list[str], block: list[str], order: list[Column],
                   value: str, before: str, position: str) -> DataFrame:
    """Add ``before``, the sum of ``value`` over earlier rows of the group, and ``position`` from 0.

    The order within a group is by the ``block`` columns and then by ``order``.  Only the
    totals of blocks are accumulated over a group; rows are sorted within their block.
    Group and block columns must not be null.
    """
    totals = df.groupBy(*group, *block).agg(F.sum(value).alias("_sum"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, *block, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum"),
                            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows"))
    inside = Window.partitionBy(*group, *block).orderBy(*order)
    ranked = df.withColumns({
        before: F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(value),
        position: F.row_number().over(inside) - 1})
    return (ranked.join(offsets, group + block)
            .withColumns({before: F.col(before) + F.col("_sum"), position: F.col(position) + F.col("_rows")})
            .drop("_sum", "_rows"))
