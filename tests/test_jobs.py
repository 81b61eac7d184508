"""Job invariants on the small tables and on the odd tables (nulls, repeated
rows, repeated keys): loading in parts equals loading at once, validation
keeps every row, change application equals a brute-force replay, history
versions never overlap."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.plans import accounts, events, order_loads, orders
from kiln.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def same_rows(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_validation_keeps_every_row(spark, folder):
    checked = orders.validate_orders(spark, folder)
    assert checked.count() == read_table(spark, folder, "order_feed").count()
    assert checked.where(F.col("is_valid") != (F.size("failed_rules") == 0)).count() == 0


def test_incremental_order_load_equals_one_load(spark, folder):
    got = order_loads.load_orders_incremental(spark, folder)
    same_rows(got, orders.orders_from(spark, folder))


def test_event_mart_refresh_equals_rebuild(spark, folder):
    got = events.refresh_daily_event_mart(spark, folder)
    same_rows(got, events.daily_event_mart(read_table(spark, folder, "tracking_events")))


def test_change_log_equals_replay(spark, folder):
    got = accounts.apply_account_changes(spark, folder)
    log = read_table(spark, folder, "account_changes")
    w = Window.partitionBy("account_id").orderBy(F.col("lsn").desc())
    last = log.withColumn("rn", F.row_number().over(w)).where("rn = 1 and op != 'D'")
    want = last.select(
        "account_id",
        *accounts.BILLING_VALUES,
        F.col("lsn").alias("last_lsn"),
        F.col("committed_at").alias("changed_at"),
    )
    same_rows(got, want)


def test_next_extract_leaves_closed_versions_alone(spark, folder, tmp_path):
    target = str(tmp_path / "history")
    got = accounts.build_account_history_scd2(spark, folder, target)
    same_rows(got, accounts.account_history(read_table(spark, folder, "account_snapshots")))
    closed = spark.read.parquet(f"{target}/closed")
    assert closed.select("extract").distinct().count() == 2
    assert closed.select("account_id", "version").distinct().count() == closed.count()


def test_history_versions_never_overlap(spark, folder):
    hist = accounts.build_account_history_scd2(spark, folder)
    w = Window.partitionBy("account_id").orderBy("version")
    nxt = hist.withColumn("next_from", F.lead("valid_from").over(w))
    # Versions never overlap: each one that has a successor is closed no later
    # than the successor starts (earlier when the account left the extracts).
    has_next = nxt.where(F.col("next_from").isNotNull())
    assert has_next.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("next_from"))).count() == 0
    assert hist.where(F.col("valid_to") <= F.col("valid_from")).count() == 0
    assert hist.where("is_current").groupBy("account_id").count().where("count > 1").count() == 0
    assert hist.where(F.col("is_current") & F.col("valid_to").isNotNull()).count() == 0
