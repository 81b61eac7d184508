"""Ranks over a whole table or very large groups, without one task that sees them all.

Values are counted first, so a frequent value is one row.  Those rows are sorted
into ranges over all tasks.  The totals of the ranges, one row a task and group, tell how
much lies before each range; the rest is counted inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import cut_lineage


def count_below(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """``(*by, value, n, below, total)``: for each distinct value of each group, its rows, those with a
    smaller value, and all rows of the group.  Null is the smallest value."""
    counted = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))
    ranged = cut_lineage(counted.repartitionByRange(*by, value).withColumn("__range", F.spark_partition_id()))

    groups = [F.col(name) for name in by]
    earlier = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy(*by, "__range").agg(F.sum("n").alias("__own"))
    ranges = ranges.select(
        F.struct("__range", *groups).alias("__place"),
        F.coalesce(F.sum("__own").over(earlier), F.lit(0)).alias("__before"),
        F.sum("__own").over(Window.partitionBy(*groups)).alias("total"),
    )
    inside = Window.partitionBy("__range", *groups).orderBy(F.asc_nulls_first(value)).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("__inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    # Groups can be null, and structs with equal nulls are equal.
    joined = placed.join(ranges, F.struct("__range", *groups).eqNullSafe(F.col("__place")))
    return joined.select(*by, value, "n", (F.col("__before") + F.col("__inside")).alias("below"), "total")
