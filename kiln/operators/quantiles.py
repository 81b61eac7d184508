"""Exact quantiles per group without collecting a group's values.

``percentile`` gathers every value of a group into one buffer, which fails
when one group (a currency, a very active account) holds a large share of
the rows.  Here the rows are first counted per ``(group, value)`` with a
partial aggregation, so a group costs as much as its number of distinct
values, and a window over those counts gives each value its rank range.
The order statistics either side of the quantile's position are then picked
by conditional aggregation and interpolated linearly, which is what
``percentile`` (and SQL ``quantile_cont``) returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.ranks import count_below

def exact_quantiles(
    df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float], large_groups: bool = False
) -> DataFrame:
    """Per group of ``by``: ``n`` (non-null values) and one double column per
    entry of ``probs`` (name -> probability), interpolated at position
    ``p * (n - 1)`` of the ascending values, counted from 0.

    With ``large_groups``, the distinct values of one group are ranked by many
    tasks; that suits few groups, such as currencies.
    """
    known = df.where(F.col(value).isNotNull())
    if large_groups:
        ranked = count_below(known, by, value).select(
            *by,
            F.col(value).cast("double").alias("__v"),
            F.col("below").alias("__lo"),
            (F.col("below") + F.col("n") - 1).alias("__hi"),
            F.col("total").alias("__n"),
        )
    else:
        counts = known.groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
        upto = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
        ranked = counts.select(
            *by,
            F.col(value).cast("double").alias("__v"),
            (F.sum("__c").over(upto) - F.col("__c")).alias("__lo"),
            (F.sum("__c").over(upto) - 1).alias("__hi"),
            F.sum("__c").over(Window.partitionBy(*by)).alias("__n"),
        )
    aggs = [F.first("__n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("__n") - 1)
        k = F.floor(pos)
        for tag, at in (("lo", k), ("hi", F.least(k + 1, F.col("__n") - 1))):
            hit = (F.col("__lo") <= at) & (at <= F.col("__hi"))
            aggs.append(F.max(F.when(hit, F.col("__v"))).alias(f"__{name}_{tag}"))
        aggs.append(F.first(pos - k).alias(f"__{name}_f"))
    per = ranked.groupBy(*by).agg(*aggs)
    out = [
        (F.col(f"__{n}_lo") + F.col(f"__{n}_f") * (F.col(f"__{n}_hi") - F.col(f"__{n}_lo"))).alias(n)
        for n in probs
    ]
    return per.select(*by, "n", *out)
