"""Columnar table access.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder of files).  Reads go through ``spark.read.parquet`` so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of a dataset folder."""
    return read_columnar(spark, table_path(folder, name))


def read_columnar(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a Parquet or ORC dataset, discovering ``key=value`` partition folders."""
    if fmt not in ("parquet", "orc"):
        raise ValueError(f"unsupported columnar format {fmt!r}")
    return spark.read.options(**options).format(fmt).load(path)


def rebalanced_by(df: DataFrame, column: str) -> DataFrame:
    """Shuffle ``df`` by ``column`` before a write partitioned by it.

    Each writer task then holds few partition values, so a write makes about
    one file per value instead of one per task and value.  The rebalance hint
    lets adaptive execution split a value that is too large for one task
    (a hot date) and merge small ones, so file sizes stay reasonable.
    """
    return df.hint("rebalance", column)
