"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key under ``order`` (use ``F.desc`` for latest).

    ``order`` should make the choice total; rows it cannot tell apart must be
    interchangeable (copies).  One hash shuffle on the keys; the window sort
    runs per partition and spills.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def keep_latest(df: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Keep the row with the greatest ``by`` per key (ties must be copies)."""
    return keep_first(df, keys, [F.col(by).desc()])
