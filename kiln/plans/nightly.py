"""The nightly warehouse load: one run over what arrived since the last one.

Order of steps (each keeps its own tables under the warehouse folder):

1. orders: type and validate the new feed rows, load the valid latest ones
   partitioned by order date and quarantine the rest;
2. accounts: fold new billing changes into the buckets of their accounts, and
   load new CRM extracts into the type 2 account dimension;
3. facts: fold new lines and headers into the order line fact, then replace
   the changed order dates of the star's fact and of the daily revenue mart;
4. events: add the first deliveries of new events to the event table, then
   replace the days of the daily event mart that they lie on;
5. partner files: load stock records of files not loaded before;
6. cursors: publish up to which arrival time of every feed this run has read.

The cursors are taken before the first step and published after the last one.
A run that breaks off is done again over the same rows, and every step can
take rows that it has seen before.

The run returns a report with one row per written table and its row count.
No step collects rows to the driver beyond cursors, dates and buckets.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import utc_date
from kiln.plans import accounts, events, line_updates, lines, order_loads, partners
from kiln.plans.event_table import event_table
from kiln.plans.orders import extract_window
from kiln.session import cut_lineage, new_output_dir
from kiln.sources.parts import PartTable
from kiln.sources.tables import read_table, rebalanced_by
from kiln.streaming.runner import exists

UTC = dt.timezone.utc

# Feeds whose arrival time the run publishes as its cursor.
FEED_ARRIVAL = {
    "order_feed": "ingested_at",
    "order_line_feed": "extracted_at",
    "account_changes": "ingested_at",
    "tracking_events": "received_at",
    "partner_files": "received_at",
}


def latest_arrivals(spark: SparkSession, folder: str) -> dict[str, dt.datetime | None]:
    """When the newest row of every feed arrived."""
    highs = [
        read_table(spark, folder, name).agg(F.unix_micros(F.max(column)).alias("high")).select(F.lit(name).alias("feed"), "high")
        for name, column in FEED_ARRIVAL.items()
    ]
    found = highs[0]
    for high in highs[1:]:
        found = found.unionByName(high)
    return {row["feed"]: order_loads.instant(row["high"]) for row in found.collect()}


def published_cursors(spark: SparkSession, target: str) -> dict[str, dt.datetime | None]:
    """Up to which arrival time of every feed the finished runs have read."""
    if not exists(spark, target):
        return {}
    highs = spark.read.schema("feed string, high timestamp").parquet(target).groupBy("feed").agg(F.unix_micros(F.max("high")).alias("high"))
    return {row["feed"]: order_loads.instant(row["high"]) for row in highs.collect()}


def add_new_events(table: PartTable, arrived: DataFrame) -> list[dt.date]:
    """Add the events among ``arrived`` rows that the table lacks; returns the days that ``arrived`` lies on.

    Of the stored events only the ids are read.
    """
    first = cut_lineage(events.first_deliveries(arrived).withColumn(table.part, utc_date("event_time")))
    days = sorted(row[0] for row in first.select(table.part).distinct().collect())
    stored = table.read()
    if stored is not None:
        known = stored.select("event_id").join(first.select("event_id"), "event_id", "left_semi")
        first = first.join(known, "event_id", "left_anti")
    if days:
        table.append(rebalanced_by(first, table.part))
    return days


def refresh_days(mart: PartTable, rows: DataFrame, days: list[dt.date], note: str | None = None) -> None:
    """Replace the given days of a stored mart by ``rows``, which hold those days only."""
    if days:
        mart.replace(rows, note=note, emptied=days)


def nightly_warehouse_load(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load everything that arrived since the last run into ``warehouse``; return the run report."""
    wh = warehouse or new_output_dir(spark, "warehouse")
    run = dt.datetime.now(UTC).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]
    since, upto = published_cursors(spark, f"{wh}/cursors"), latest_arrivals(spark, folder)
    report: list[DataFrame] = []

    def arrived(feed: str) -> DataFrame:
        return extract_window(read_table(spark, folder, feed), since.get(feed), upto[feed], FEED_ARRIVAL[feed])

    def count(step: str, place: str, rows: DataFrame | None = None) -> None:
        rows = spark.read.parquet(place) if rows is None else rows
        report.append(rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(step).alias("step"), F.lit(place).alias("table"), "rows"))

    def count_parts(step: str, table: PartTable) -> None:
        rows = table.read()
        if rows is not None:
            count(step, table.path, rows)

    # 1. orders, incremental from the order table's own cursor
    snapshots, products = read_table(spark, folder, "account_snapshots"), read_table(spark, folder, "products")
    order_table = f"{wh}/orders"
    low, high = order_loads.read_cursor(spark, order_table), upto["order_feed"]
    if high is not None and (low is None or high > low):
        order_loads.load_orders_window(spark, read_table(spark, folder, "order_feed"), snapshots, order_table, low, high)
        count("orders", f"{order_table}/orders")
        count("orders_quarantine", f"{order_table}/rejects")

    # 2. accounts
    billing = PartTable(spark, f"{wh}/billing_accounts", "bucket")
    accounts.fold_billing_changes(billing, arrived("account_changes"))
    count_parts("billing_state", billing)
    history = f"{wh}/dim_account_history"
    accounts.load_account_extracts(spark, snapshots, history)
    count("account_closed_versions", f"{history}/closed")

    # 3. facts and marts; both marts remember the fold that they are built from
    fact = f"{wh}/order_line_fact"
    line_updates.fold_order_lines(spark, folder, fact, upto["order_line_feed"], upto["order_feed"])
    count("order_line_fact", f"{fact}/fact")
    fold, line_fact = line_updates.last_fold(spark, fact), line_updates.read_line_fact(spark, fact, *lines.ORDER_ATTRIBUTES)
    star, mart = PartTable(spark, f"{wh}/order_star/fact_order_line", "order_date"), PartTable(spark, f"{wh}/daily_revenue_mart", "order_date")
    for table, build in ((star, lambda rows: lines.star_fact(rows, "order_date")), (mart, lines.daily_revenue_mart)):
        dates = line_updates.dates_changed(spark, fact, int(table.folders()[1] or 0))
        refresh_days(table, build(line_fact.where(F.col("order_date").isin(dates))), dates, str(fold))
    lines.write_star_dimensions(line_fact, snapshots, products, f"{wh}/order_star/run={run}")
    count_parts("order_star_fact", star)
    count_parts("daily_revenue_mart", mart)

    # 4. events
    stored_events, event_mart = event_table(spark, f"{wh}/events"), PartTable(spark, f"{wh}/daily_event_mart", "event_date")
    days = add_new_events(stored_events, arrived("tracking_events"))
    if days:
        refresh_days(event_mart, events.daily_event_mart(stored_events.read(days)), days)
    count_parts("events", stored_events)
    count_parts("daily_event_mart", event_mart)

    # 5. partner files, skipping files loaded by earlier runs
    stock = f"{wh}/partner_stock"
    partners.ingest_files(spark, arrived("partner_files"), products, stock, run=run)
    count("partner_stock_records", f"{stock}/records/run={run}")
    count("partner_stock_rejects", f"{stock}/rejects/run={run}")

    # 6. cursors, published last
    cursors = spark.createDataFrame(list(upto.items()), "feed string, high timestamp")
    cursors.coalesce(1).write.parquet(f"{wh}/cursors/run={run}")
    count("cursors", f"{wh}/cursors/run={run}")

    out = report[0]
    for r in report[1:]:
        out = out.unionByName(r)
    return out.withColumn("run", F.lit(run))
