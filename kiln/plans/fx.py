"""Currency conversion: quotes to euro rates, as of an instant or per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import round_half_up, utc_date
from kiln.operators.lookups import lookup_as_of
from kiln.plans.orders import orders_from
from kiln.sources.tables import read_table

BASE_CURRENCY = "EUR"


def usable_quotes(fx: DataFrame) -> DataFrame:
    """One quote per (currency, quoted_at): non-null rates, the largest at a tie."""
    return (
        fx.where(F.col("rate_to_eur").isNotNull())
        .groupBy("currency", "quoted_at")
        .agg(F.max("rate_to_eur").alias("rate"))
    )


def orders_in_eur(orders: DataFrame, fx: DataFrame) -> DataFrame:
    """Add ``rate``, ``rate_quoted_at`` and ``amount_eur`` to loaded orders.

    EUR orders convert at 1.  Others use the latest usable quote of their
    currency at or before ``order_ts``; none (or a null time) gives nulls.
    """
    quotes = usable_quotes(fx).withColumnsRenamed({"quoted_at": "rate_quoted_at", "currency": "__quoted"})
    in_base = F.col("currency") == F.lit(BASE_CURRENCY)
    # EUR orders have no key to look up, so one pass over the orders serves both kinds.
    keyed = orders.withColumn("__quoted", F.when(~in_base, F.col("currency")))
    priced = lookup_as_of(keyed, quotes, "__quoted", "order_ts", "rate_quoted_at", ["rate"]).drop("__quoted")
    priced = priced.withColumn("rate", F.when(in_base, F.lit(1).cast("decimal(18,8)")).otherwise(F.col("rate")))
    return priced.withColumn(
        "amount_eur", round_half_up(F.col("total_amount") * F.col("rate"), 2, "decimal(20,2)")
    )


def eur_orders_from(spark: SparkSession, folder: str) -> DataFrame:
    return orders_in_eur(orders_from(spark, folder), read_table(spark, folder, "fx_rates"))


def convert_orders_to_eur(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded order's total in euros at the latest quote at or before the order time."""
    return eur_orders_from(spark, folder).select(
        "order_ref", "currency", "order_ts", "total_amount", "rate", "rate_quoted_at", "amount_eur"
    )


def daily_reference_rates(fx: DataFrame) -> DataFrame:
    """Per currency and UTC day: the day's last quote, carried over days without one.

    Days run from a currency's first quote day to the last quote day of the
    whole table.  The quote table is small (it grows with the number of
    currencies and days, not with order volume), so the per-currency window
    over its days is cheap.
    """
    quotes = usable_quotes(fx).withColumn("day", utc_date("quoted_at"))
    daily = quotes.groupBy("currency", "day").agg(
        F.max_by(F.struct("quoted_at", "rate"), F.struct("quoted_at", "rate")).alias("q")
    )
    last_day = quotes.agg(F.max("day").alias("last_day"), F.lit(1).alias("__k"))
    spans = (
        quotes.groupBy("currency")
        .agg(F.min("day").alias("first_day"), F.lit(1).alias("__k"))
        .join(F.broadcast(last_day), "__k")
    )
    days = spans.select("currency", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    filled = days.join(daily, ["currency", "day"], "left")
    w = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    carried_q = F.last("q", ignorenulls=True).over(w)
    return filled.select(
        "currency",
        "day",
        carried_q.getField("rate").alias("rate"),
        carried_q.getField("quoted_at").alias("quoted_at"),
        F.col("q").isNull().alias("carried"),
    )


def daily_fx_reference_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily reference rate per currency, carried forward over days without quotes."""
    return daily_reference_rates(read_table(spark, folder, "fx_rates"))


# Expected-result SQL (DuckDB, tables as views under their names) for
# daily_fx_reference_rates; the tests compare the job with it.
DAILY_CARRIED_RATES_SQL = """
WITH q AS (
    SELECT currency, quoted_at, max(rate_to_eur) AS rate
    FROM fx_rates WHERE rate_to_eur IS NOT NULL GROUP BY 1, 2
),
b AS (SELECT currency, min(CAST(quoted_at AT TIME ZONE 'UTC' AS DATE)) AS first_day FROM q GROUP BY 1),
l AS (SELECT max(CAST(quoted_at AT TIME ZONE 'UTC' AS DATE)) AS last_day FROM q),
d AS (
    SELECT currency,
           CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM b, l
)
SELECT d.currency, d.day, q.rate, q.quoted_at,
       CAST(q.quoted_at AT TIME ZONE 'UTC' AS DATE) <> d.day AS carried
FROM d ASOF JOIN q
  ON d.currency = q.currency AND timezone('UTC', CAST(d.day AS TIMESTAMP) + INTERVAL 1 DAY) > q.quoted_at
"""
