"""Revenue as it was known at the end of each month.

An order changes when a newer state of it arrives.  Each state counts from the
close after its arrival until the close after the next one's.  So a state enters
the figures once and leaves them at most once, however many closes it spans,
and running totals over the closes give every figure in one pass over the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import utc_date, utc_month
from kiln.plans.fx import orders_in_eur
from kiln.plans.orders import TYPED_ORDER_COLUMNS, check_orders, conform_orders
from kiln.session import new_output_dir
from kiln.sources.tables import read_table


def next_close(arrived: Column | str) -> Column:
    """The first close after an instant: the first day of the next UTC month."""
    return F.add_months(utc_month(arrived), 1)


def order_states(feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every valid state that an order had at some close, with the closes ``known_from`` (included) to ``known_until``.

    ``known_until`` is null for the state that still holds.  A state that
    arrives after a newer one never counts.
    """
    checked = check_orders(conform_orders(feed, "ingested_at"), snapshots, "ingested_at").where("is_valid")
    states = checked.select(*TYPED_ORDER_COLUMNS, next_close("ingested_at").alias("known_from"))
    arrival = Window.partitionBy("order_ref").orderBy("known_from", F.desc("extracted_at"))
    newest = F.max("extracted_at").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    states = states.withColumn("__newest", newest).where("__newest is null or extracted_at > __newest").drop("__newest")
    return states.withColumn("known_until", F.lead("known_from").over(arrival))


def revenue_at_closes(states: DataFrame, last_close: Column) -> DataFrame:
    """Orders and euro revenue of each order month at each close up to ``last_close``, from priced ``states``."""
    known = F.when(F.col("amount_eur").isNotNull(), 1).otherwise(0)
    entry = [F.lit(1).alias("orders"), known.alias("priced"), F.col("amount_eur").alias("revenue")]
    leaving = [F.lit(-1).alias("orders"), (-known).alias("priced"), (-F.col("amount_eur")).cast("decimal(20,2)").alias("revenue")]
    moves = F.array(F.struct(F.col("known_from").alias("close_date"), *entry), F.struct(F.col("known_until").alias("close_date"), *leaving))
    changes = (
        states.select(F.trunc(utc_date("order_ts"), "month").alias("order_month"), F.explode(moves).alias("move"))
        .select("order_month", "move.*")
        .where("close_date is not null")
        .groupBy("order_month", "close_date")
        .agg(*(F.sum(name).alias(name) for name in ("orders", "priced", "revenue")))
    )
    # From here on there is one row for each pair of months.
    months = changes.groupBy("order_month").agg(F.min("close_date").alias("first_close"))
    closes = F.explode(F.sequence("first_close", last_close, F.expr("interval 1 month"))).alias("close_date")
    grid = months.select("order_month", closes).join(changes, ["order_month", "close_date"], "left")

    by_close = Window.partitionBy("order_month").orderBy("close_date")
    so_far = by_close.rowsBetween(Window.unboundedPreceding, 0)
    totals = grid.select("order_month", "close_date", *(F.sum(name).over(so_far).alias(name) for name in ("orders", "priced", "revenue")))
    revenue = F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(30,2)")
    reported = totals.withColumn("revenue_eur", revenue)
    restated = (F.col("revenue_eur") - F.lag("revenue_eur").over(by_close)).cast("decimal(30,2)")
    return reported.withColumn("restated_eur", restated).where("orders > 0").select(
        "close_date", "order_month", "orders", "revenue_eur", "restated_eur"
    )


def close_monthly_revenue(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Euro revenue of each order month as known at every month's close, and how much each close restates.

    The closes are written to ``target`` and read back.  Later rows of the feed
    never alter an earlier close.
    """
    target = target or new_output_dir(spark, "monthly_closes")
    feed = read_table(spark, folder, "order_feed")
    states = order_states(feed, read_table(spark, folder, "account_snapshots"))
    last_close = feed.agg(next_close(F.max("ingested_at"))).first()[0]
    priced = orders_in_eur(states, read_table(spark, folder, "fx_rates"))
    revenue_at_closes(priced, F.lit(last_close).cast("date")).write.parquet(target)
    return spark.read.parquet(target)
