"""Erasing the personal data of deleted accounts from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import parse_integer_text
from kiln.session import cut_lineage, new_output_dir
from kiln.sources.tables import read_table, table_path

#: Tables that lose the rows of an erased account, and the column that counts them.
ACCOUNT_TABLES = {"account_snapshots": "snapshot_rows", "account_changes": "change_rows", "tracking_events": "event_rows"}


def deleted_accounts(changes: DataFrame) -> DataFrame:
    """Accounts whose last change is a delete."""
    return changes.groupBy("account_id").agg(F.max_by("op", "lsn").alias("op")).where("op = 'D'").select("account_id")


def erase_deleted_accounts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write copies of the raw tables without the deleted accounts below ``target``; one row per erased account.

    Rows of an erased account go from the extracts, the change log and the
    events.  Orders stay for the books: every row of an order that any of its rows ties to
    an erased account loses its account and note.  All other rows stay as they are,
    repeats included, and the input is never written to.
    """
    target = target or new_output_dir(spark, "erased")
    if target.rstrip("/") == folder.rstrip("/"):
        raise ValueError("the copies need a folder of their own")
    erased = cut_lineage(deleted_accounts(read_table(spark, folder, "account_changes")))
    counts = []
    for name, column in ACCOUNT_TABLES.items():
        rows = read_table(spark, folder, name)
        rows.join(erased, "account_id", "left_anti").select(rows.columns).write.parquet(table_path(target, name))
        counts.append(rows.groupBy("account_id").agg(F.count(F.lit(1)).alias(column)).join(erased, "account_id", "left_semi"))

    feed = read_table(spark, folder, "order_feed")
    carried = feed.select("order_ref", parse_integer_text("account_id").alias("account_id"))
    # An order can carry several accounts over time.
    carried = cut_lineage(carried.join(erased, "account_id", "left_semi").distinct())
    tied = carried.select("order_ref", F.lit(True).alias("tied")).distinct()
    cleared = [F.when(F.col("tied"), None).otherwise(F.col(c)).alias(c) if c in ("account_id", "note") else c for c in feed.columns]
    feed.join(tied, "order_ref", "left").select(cleared).write.parquet(table_path(target, "order_feed"))
    sizes = feed.groupBy("order_ref").agg(F.count(F.lit(1)).alias("rows"))
    counts.append(carried.join(sizes, "order_ref").groupBy("account_id").agg(F.sum("rows").alias("order_rows")))

    report = erased
    for counted in counts:
        report = report.join(counted, "account_id", "left")
    columns = ["snapshot_rows", "change_rows", "order_rows", "event_rows"]
    return report.select("account_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in columns))
