"""Incremental loads of the order table, partition reloads and the feed
quality scorecard.

The order table is stored as one folder per load window::

    <table>/orders/window=<low>_<high>/order_date=<day>/part-*.parquet
    <table>/rejects/window=<low>_<high>/part-*.parquet
    <table>/cursor/window=<low>_<high>/part-*.parquet   (one row: the high bound)
    <table>/retries/{orders,rejects,finished}/...       (rejects checked again)

A load writes only its own window's folders, so its cost grows with the
window, not with the table; rerunning a window overwrites that window's
folders and never duplicates rows.  Readers take the latest row per
order_ref over all windows (one shuffle on order_ref), which equals one load
over the union of the windows.  The cursor row is written last, after both
data writes have succeeded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.dedupe import keep_latest
from kiln.plans.accounts import extract_of
from kiln.plans.lines import check_lines, line_rules
from kiln.plans.orders import (
    LOADED_ORDER_COLUMNS,
    TYPED_ORDER_COLUMNS,
    check_orders,
    conform_orders,
    extract_window,
    latest_valid_orders,
    order_rules,
)
from kiln.session import cut_lineage, new_output_dir
from kiln.sources.bodies import is_json_object
from kiln.sources.tables import read_table, rebalanced_by
from kiln.streaming.runner import Ledger

UTC = dt.timezone.utc


def _token(t) -> str:
    if t is None:
        return "start"
    if isinstance(t, dt.datetime):
        if t.tzinfo is None:
            t = t.replace(tzinfo=UTC)
        return t.astimezone(UTC).strftime("%Y%m%dT%H%M%S%fZ")
    return str(t)


def instant(micros) -> dt.datetime | None:
    """A UTC datetime from epoch microseconds (None stays None)."""
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=int(micros))


def window_name(low, high) -> str:
    return f"window={_token(low)}_{_token(high)}"


def latest_arrival(feed: DataFrame) -> dt.datetime | None:
    """When the newest row of the order feed arrived."""
    return instant(feed.agg(F.unix_micros(F.max("ingested_at"))).first()[0])


def load_orders_window(
    spark: SparkSession, feed: DataFrame, snapshots: DataFrame, table: str, low, high
) -> None:
    """Load feed rows with ``low < ingested_at <= high`` into the order table.

    Valid rows (latest per order_ref within the window) go to the window's
    order folder partitioned by order_date; every failing row goes to the
    window's quarantine with its rule names; then ``high`` is stored as the
    new cursor.  ``low`` None means a first load.
    """
    name = window_name(low, high)
    checked = check_orders(conform_orders(extract_window(feed, low, high)), snapshots)
    rebalanced_by(latest_valid_orders(checked), "order_date").write.mode("overwrite").partitionBy("order_date").parquet(
        f"{table}/orders/{name}"
    )
    rejects = checked.where(~F.col("is_valid")).select(*TYPED_ORDER_COLUMNS, "failed_rules")
    rejects.write.mode("overwrite").parquet(f"{table}/rejects/{name}")
    cursor = spark.createDataFrame([(high,)], "high timestamp")
    cursor.write.mode("overwrite").parquet(f"{table}/cursor/{name}")


def read_cursor(spark: SparkSession, table: str):
    """The highest stored cursor of an order table, or None before the first load."""
    try:
        return instant(spark.read.parquet(f"{table}/cursor").agg(F.unix_micros(F.max("high"))).first()[0])
    except Exception as exc:  # no load has stored a cursor yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _retries(spark: SparkSession, table: str) -> Ledger:
    """The finished retries of an order table; each names the load windows whose rejects it has checked."""
    return Ledger(spark, f"{table}/retries/finished")


def _last_retry(spark: SparkSession, table: str) -> int | None:
    finished = _retries(spark, table).records()
    return None if finished is None else finished.agg(F.max("batch_id")).first()[0]


def read_orders_table(spark: SparkSession, table: str) -> DataFrame:
    """The order table: the latest row per order_ref over all loaded windows and finished retries."""
    rows, last = spark.read.parquet(f"{table}/orders").drop("window"), _last_retry(spark, table)
    if last is not None:
        recovered = spark.read.parquet(f"{table}/retries/orders").where(F.col("retry") <= last)
        rows = rows.unionByName(recovered.drop("retry"))
    return keep_latest(rows, ["order_ref"], "extracted_at").select(*LOADED_ORDER_COLUMNS)


def _quarantine(spark: SparkSession, table: str) -> DataFrame:
    rejects, last = spark.read.parquet(f"{table}/rejects"), _last_retry(spark, table)
    if last is None:
        return rejects
    checked = spark.read.parquet(_retries(spark, table).path(last)).select("window")
    left = spark.read.parquet(f"{table}/retries/rejects/retry={last}")
    # One row a load window.
    return rejects.join(F.broadcast(checked), "window", "left_anti").unionByName(left)


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """The quarantine: every rejected row with the rules that it still breaks."""
    return _quarantine(spark, table).drop("window")


def retry_rejects(spark: SparkSession, table: str, snapshots: DataFrame) -> DataFrame:
    """Check the quarantine again, load what is valid now, and return the orders that this added or replaced.

    Recovered rows go to the order table unless it holds a later row of their
    order; the quarantine keeps the rest with new rule names.  Readers see
    both changes at once, when the retry is entered as finished.  One that
    breaks off changes nothing, and the next takes its place.  Where no row's
    rules have changed, nothing is written.

    A window that is loaded again after a retry shows the retry's rejects until the next one.
    """
    quarantine = _quarantine(spark, table).withColumnRenamed("failed_rules", "broken")
    checked = cut_lineage(check_orders(quarantine, snapshots, "broken", "window"))
    recovered = latest_valid_orders(checked)
    if checked.where("is_valid or failed_rules != broken").isEmpty():
        return recovered
    last = _last_retry(spark, table)
    number = 0 if last is None else last + 1
    stored = read_orders_table(spark, table).select("order_ref", F.col("extracted_at").alias("stored_at"))
    newer = recovered.join(stored, "order_ref", "left").where("stored_at is null or extracted_at > stored_at")
    newer.select(LOADED_ORDER_COLUMNS).write.mode("overwrite").parquet(f"{table}/retries/orders/retry={number}")
    left = checked.where("not is_valid").select(*TYPED_ORDER_COLUMNS, "failed_rules", "window")
    left.write.mode("overwrite").parquet(f"{table}/retries/rejects/retry={number}")
    windows = spark.read.parquet(f"{table}/rejects").select("window").distinct()
    _retries(spark, table).mark(number, windows)
    return spark.read.parquet(f"{table}/retries/orders/retry={number}")


def retry_rejected_orders(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load all orders while only the first CRM extract is known, then retry the rejects once the others are there."""
    table = table or new_output_dir(spark, "retried_orders")
    feed, snapshots = read_table(spark, folder, "order_feed"), read_table(spark, folder, "account_snapshots")
    _, first = extract_of(snapshots, "earliest")
    load_orders_window(spark, feed, first, table, None, latest_arrival(feed))
    return retry_rejects(spark, table, snapshots)


def load_orders_incremental(
    spark: SparkSession,
    folder: str,
    cut: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=UTC),
    table: str | None = None,
) -> DataFrame:
    """Load the whole order feed as two adjacent windows, (-inf, cut] then
    (cursor, latest arrival], and return the resulting order table."""
    table = table or new_output_dir(spark, "orders_table")
    feed = read_table(spark, folder, "order_feed")
    snapshots = read_table(spark, folder, "account_snapshots")
    latest = latest_arrival(feed)
    load_orders_window(spark, feed, snapshots, table, read_cursor(spark, table), cut)
    load_orders_window(spark, feed, snapshots, table, read_cursor(spark, table), max(latest, cut))
    return read_orders_table(spark, table)


def extract_orders_window(spark: SparkSession, folder: str, low=None, high=None) -> DataFrame:
    """Raw order feed rows with ``low < ingested_at <= high`` (None is open)."""
    return extract_window(read_table(spark, folder, "order_feed"), low, high)


def overwrite_partitions(df: DataFrame, path: str, column: str, values) -> None:
    """Replace exactly the ``column`` partitions listed in ``values`` under ``path``.

    Rows of ``df`` outside ``values`` are ignored.  Partitions that get rows
    are replaced with dynamic partition overwrite; a listed value with no
    rows gets an empty file in its partition folder, so it ends empty.  Other
    partitions are not touched.
    """
    wanted = df.where(F.col(column).isin(list(values)))
    rebalanced_by(wanted, column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    present = {r[0] for r in wanted.select(column).distinct().collect()}
    empty = df.drop(column).limit(0)
    for v in values:
        if v not in present:
            empty.write.mode("overwrite").parquet(f"{path}/{column}={v}")


def overwrite_order_days(
    spark: SparkSession,
    folder: str,
    cut: dt.datetime = dt.datetime(2025, 9, 1, tzinfo=UTC),
    days=(dt.date(2025, 1, 15), dt.date(2025, 8, 31), dt.date(2025, 12, 1), dt.date(2024, 6, 1)),
    table: str | None = None,
) -> DataFrame:
    """Load orders that arrived by ``cut``, then reload the order dates ``days``
    from the whole feed, replacing only those partitions."""
    table = table or new_output_dir(spark, "orders_by_day")
    feed = read_table(spark, folder, "order_feed")
    snapshots = read_table(spark, folder, "account_snapshots")

    def loaded(rows):
        return latest_valid_orders(check_orders(conform_orders(rows), snapshots))

    first = rebalanced_by(loaded(extract_window(feed, None, cut)), "order_date")
    first.write.mode("errorifexists").partitionBy("order_date").parquet(table)
    overwrite_partitions(loaded(feed), table, "order_date", days)
    return spark.read.parquet(table).select(*LOADED_ORDER_COLUMNS)


# ---------------------------------------------------------------- scorecard


def _rule_rows(table_name: str, checked: DataFrame, rules: list[str]) -> DataFrame:
    """One row per rule: rows checked and rows breaking it, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("checked")] + [
        F.count_if(F.array_contains("failed_rules", r)).alias(f"r{i}") for i, r in enumerate(rules)
    ]
    one = checked.agg(*aggs)
    rows = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(r).alias("rule"), F.col("checked"), F.col(f"r{i}").alias("failed"))
        for i, r in enumerate(rules)
    ]
    return one.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def data_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Rows checked and broken per table and rule, over the raw feeds."""
    feed = read_table(spark, folder, "order_feed")
    snaps = read_table(spark, folder, "account_snapshots")
    orders = _rule_rows("order_feed", check_orders(conform_orders(feed), snaps), [n for n, _ in order_rules()])
    lines = _rule_rows(
        "order_line_feed",
        check_lines(read_table(spark, folder, "order_line_feed"), feed, read_table(spark, folder, "products")),
        [n for n, _ in line_rules()],
    )
    ev = read_table(spark, folder, "tracking_events")
    distinct_ids = ev.select("event_id").distinct().agg(F.count(F.lit(1)).alias("ids"))
    ev_counts = ev.agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("payload").isNotNull() & ~is_json_object(F.col("payload"))).alias("bad_payload"),
        F.count_if(F.col("received_at") < F.col("event_time")).alias("clock_skew"),
        F.lit(1).alias("__k"),
    ).join(F.broadcast(distinct_ids.withColumn("__k", F.lit(1))), "__k")
    events = ev_counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit("tracking_events").alias("table_name"), F.lit(r).alias("rule"), F.col("checked"), f.alias("failed"))
                    for r, f in [
                        ("bad_payload", F.col("bad_payload")),
                        ("clock_skew", F.col("clock_skew")),
                        ("redelivered", F.col("checked") - F.col("ids")),
                    ]
                ]
            )
        ).alias("x")
    ).select("x.*")
    out = orders.unionByName(lines).unionByName(events)
    return out.select(
        "table_name",
        "rule",
        "checked",
        "failed",
        F.when(F.col("checked") > 0, F.col("failed") / F.col("checked")).alias("failed_share"),
    )
