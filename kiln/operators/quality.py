"""Row validation: name every rule a row breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules, in rule order.

    Each rule is ``(name, passes)``; a ``passes`` that is null (undecidable
    because of a null) counts as broken.
    """
    flags = [F.when(F.coalesce(ok, F.lit(False)), F.lit(None)).otherwise(F.lit(name)) for name, ok in rules]
    return F.array_compact(F.array(*flags))


def validate_rows(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed_rules`` and ``is_valid`` to every row; no row is dropped."""
    return df.withColumn("failed_rules", failed_rules(rules)).withColumn(
        "is_valid", F.size("failed_rules") == 0
    )


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a validated frame into (valid rows, rejects); together they are the input."""
    return checked.filter(F.col("is_valid")), checked.filter(~F.col("is_valid"))


def key_exists(df: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[on]`` occurs in ``keys[on]`` (null for null).

    The key side is reduced to distinct values before the join, so a key
    repeated in the lookup table never multiplies rows.
    """
    known = keys.select(on).where(F.col(on).isNotNull()).distinct().withColumn(flag, F.lit(True))
    out = df.join(known, on=on, how="left")
    return out.withColumn(
        flag, F.when(F.col(on).isNull(), F.lit(None)).otherwise(F.coalesce(F.col(flag), F.lit(False)))
    )
