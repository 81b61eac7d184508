"""Activity of accounts and devices over time, from orders and tracking events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import utc_date, utc_month
from kiln.operators.ranks import count_below
from kiln.operators.sessions import assign_sessions
from kiln.plans.events import SESSION_GAP_SECONDS
from kiln.plans.fx import eur_orders_from
from kiln.plans.order_loads import instant
from kiln.session import cut_lineage, new_output_dir
from kiln.sources.parts import PartTable
from kiln.sources.tables import read_table

#: log2 of the registers of a sketch of devices; the standard error is 0.8 %.
SKETCH_SIZE = 14
#: Days that each count of active devices looks back, its own day included.
ROLLING_DAYS = {"devices_7d": 7, "devices_28d": 28}

# ---------------------------------------------------------------- accounts by month


def account_activity_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Orders, euro revenue, site sessions and events of each account and month, written to ``target`` and read back.

    Each measure is counted by itself and the results are added up, so no
    account's orders meet its events.  A session is a device's, whoever is
    logged in, and counts for every account seen in it.
    """
    target = target or new_output_dir(spark, "account_activity")
    keys = ["account_id", "month"]
    orders = eur_orders_from(spark, folder).select("account_id", utc_month("order_ts").alias("month"), "amount_eur")
    orders = orders.groupBy(keys).agg(F.count(F.lit(1)).alias("orders"), F.sum("amount_eur").alias("revenue_eur"))

    events = read_table(spark, folder, "tracking_events").select("event_id", "account_id", "anonymous_id", "event_time")
    month = utc_month("event_time").alias("month")
    seen = events.select("account_id", month, "event_id").where("account_id is not null").distinct()
    seen = seen.groupBy(keys).agg(F.count(F.lit(1)).alias("events"))
    # Rows that differ in nothing else are deliveries of one event.
    visits = assign_sessions(events.drop("event_id").distinct(), "anonymous_id", "event_time", SESSION_GAP_SECONDS)
    visits = visits.where("account_id is not null").select("account_id", month, "anonymous_id", "session_start").distinct()
    visits = visits.groupBy(keys).agg(F.count(F.lit(1)).alias("sessions"))

    rows = orders.unionByName(seen, allowMissingColumns=True).unionByName(visits, allowMissingColumns=True)

    def number(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    mart = rows.where("account_id is not null").groupBy(keys).agg(
        number("orders"), F.sum("revenue_eur").cast("decimal(30,2)").alias("revenue_eur"), number("sessions"), number("events")
    )
    mart.write.parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- account scores


def fifths(df: DataFrame, value: str) -> Column:
    """Score 1 to 5 of ``value`` among the rows of ``df``: one more for each fifth of the rows that lies below it.

    Equal values score the same, and null is the smallest.  Only the four
    values where a score begins reach the driver.
    """
    below = count_below(df, [], value)
    begins = [F.min(F.when(5 * F.col("below") >= k * F.col("total"), F.col(value))) for k in range(1, 5)]
    firsts = [least for least in below.agg(*begins).first() if least is not None]
    return sum((F.coalesce(F.col(value) >= F.lit(least), F.lit(False)).cast("int") for least in firsts), F.lit(1))


def score_accounts_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordering account scored 1 to 5 by how recently, how often and for how much it ordered."""
    orders = eur_orders_from(spark, folder).where("account_id is not null")
    accounts = cut_lineage(
        orders.groupBy("account_id").agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("amount_eur").cast("decimal(30,2)").alias("revenue_eur"),
        )
    )
    scores = {"recency": "last_order_date", "frequency": "orders", "monetary": "revenue_eur"}
    return accounts.select("*", *(fifths(accounts, value).alias(name) for name, value in scores.items()))


# ---------------------------------------------------------------- active devices


def fold_devices(spark: SparkSession, events: DataFrame, target: str, before: dt.datetime) -> None:
    """Fold the events that arrived before ``before``, and after the last fold, into the stored days.

    A day is stored as a sketch of its devices.  Sketches can be merged, so
    earlier events are never read again, and the same device counts once
    however often it is folded in.  Only the days of new events are replaced.
    """
    days = PartTable(spark, target, "day")
    folded = days.folders()[1]
    rows = events.where(F.col("received_at") < F.lit(before))
    if folded is not None:
        rows = rows.where(F.col("received_at") >= F.lit(instant(folded)))
    sketch = F.hll_sketch_agg("anonymous_id", F.lit(SKETCH_SIZE)).alias("devices")
    new = cut_lineage(rows.groupBy(utc_date("event_time").alias("day")).agg(sketch))
    stored = days.read([row["day"] for row in new.select("day").collect()])
    if stored is not None:
        new = new.unionByName(stored).groupBy("day").agg(F.hll_union_agg("devices").alias("devices"))
    moment = (before - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    days.replace(new, note=str(max(moment, int(folded or moment))))


def rolling_devices(days: DataFrame) -> DataFrame:
    """Distinct devices of each stored day and the days before it, for all of ``ROLLING_DAYS``."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(ROLLING_DAYS.values()) - 1))).alias("age")
    reached = days.select("day", "devices", ahead).withColumn("day", F.date_add("day", F.col("age")))
    merged = reached.groupBy("day").agg(
        *(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("devices")))).alias(name) for name, n in ROLLING_DAYS.items())
    )
    return merged.join(days.select("day"), "day", "left_semi")


def refresh_rolling_visitors(
    spark: SparkSession,
    folder: str,
    cut: dt.datetime = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc),
    target: str | None = None,
) -> DataFrame:
    """Weekly and monthly active devices of every day: store the days as of ``cut``, then fold in what arrived since."""
    target = target or new_output_dir(spark, "daily_devices")
    events = read_table(spark, folder, "tracking_events")
    fold_devices(spark, events, target, cut)
    last = instant(events.agg(F.unix_micros(F.max("received_at"))).first()[0])
    if last is not None and last >= cut:
        fold_devices(spark, events, target, last + dt.timedelta(microseconds=1))
    days = PartTable(spark, target, "day").read()
    if days is None:
        days = spark.createDataFrame([], "day date, devices binary")
    return rolling_devices(days)
