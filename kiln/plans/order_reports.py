"""Reports on the loaded order table: calendar, bands, outliers, quantiles,
top accounts, running spend and cohorts.

Every report starts from the loaded orders (latest valid state per order) and,
where money is compared across currencies, from their euro amounts.  Grouped
statistics are computed without gathering a group's rows into one task, since
one account or currency may hold a large share of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import utc_month
from kiln.operators.lookups import band_of
from kiln.operators.quantiles import exact_quantiles
from kiln.operators.running import running_metrics
from kiln.plans.fx import eur_orders_from
from kiln.plans.orders import orders_from
from kiln.sources.tables import read_table

# Euro amount bands as (name, low inclusive, high exclusive); None is open.
AMOUNT_BANDS = [
    ("small", 0, 50),
    ("medium", 50, 200),
    ("large", 200, 1000),
    ("very_large", 1000, None),
]
OUTLIER_IQR_FACTOR = 1.5
APPROX_QUANTILES = [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]
# percentile_approx accuracy: rank error at most n / accuracy.
APPROX_ACCURACY = 1000
TOP_ACCOUNTS = 100


def add_order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded order's UTC order date with year, quarter, month and ISO week date."""
    o = orders_from(spark, folder).select("order_ref", "order_date")
    d = F.col("order_date")
    return o.select(
        "order_ref",
        "order_date",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.expr("extract(YEAROFWEEK FROM order_date)").cast("int").alias("iso_year"),
        F.weekofyear(d).alias("iso_week"),
        F.expr("extract(DAYOFWEEK_ISO FROM order_date)").cast("int").alias("iso_weekday"),
    )


def order_amount_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's euro amount and the half-open band holding it."""
    o = eur_orders_from(spark, folder)
    return o.select("order_ref", "amount_eur", band_of(F.col("amount_eur"), AMOUNT_BANDS).alias("band"))


def flag_order_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose total lies over 1.5 IQR outside their currency's quartiles.

    Quartiles are exact (linear interpolation) and computed from per-value
    counts, so a currency with most of the orders is never gathered whole.
    """
    o = orders_from(spark, folder).select("order_ref", "currency", "total_amount")
    q = exact_quantiles(o, ["currency"], "total_amount", {"q1": 0.25, "q3": 0.75}, large_groups=True).drop("n")
    # One row a currency, so this side always fits.
    j = o.join(F.broadcast(q), "currency", "left")
    iqr = F.col("q3") - F.col("q1")
    amt = F.col("total_amount").cast("double")
    flag = (amt < F.col("q1") - OUTLIER_IQR_FACTOR * iqr) | (amt > F.col("q3") + OUTLIER_IQR_FACTOR * iqr)
    return j.select("order_ref", "currency", "total_amount", "q1", "q3", flag.alias("is_outlier"))


def median_order_value_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median euro order value per account (mean of the middle two at an even count)."""
    o = eur_orders_from(spark, folder).where(F.col("account_id").isNotNull() & F.col("amount_eur").isNotNull())
    m = exact_quantiles(o, ["account_id"], "amount_eur", {"median_eur": 0.5})
    return m.select("account_id", F.col("n").alias("orders"), "median_eur")


def top_accounts_by_revenue(spark: SparkSession, folder: str, k: int = TOP_ACCOUNTS) -> DataFrame:
    """The ``k`` accounts with the highest euro revenue, ranked.

    Partial sums per account combine map-side; ``orderBy().limit()`` plans a
    distributed top-k (each task keeps its best ``k``), so only ``k`` rows are
    ranked at the end.
    """
    o = eur_orders_from(spark, folder).where(F.col("account_id").isNotNull())
    per = o.groupBy("account_id").agg(
        F.sum("amount_eur").cast("decimal(30,2)").alias("revenue_eur"), F.count(F.lit(1)).alias("orders")
    )
    order = [F.col("revenue_eur").desc_nulls_last(), F.col("account_id").asc()]
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "account_id", "revenue_eur", "orders")


def account_running_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, in order time: sequence number, running euro spend, 3-order moving average."""
    o = eur_orders_from(spark, folder).select("account_id", "order_ref", "order_ts", "amount_eur")
    r = running_metrics(o, "account_id", ["order_ts", "order_ref"], "order_ts", "amount_eur")
    return r.select(
        "account_id",
        "order_ref",
        "order_ts",
        F.col("seq").alias("order_seq"),
        "amount_eur",
        F.col("running_sum").alias("running_eur"),
        F.col("moving_avg3").alias("moving_avg_eur"),
    )


def revenue_by_segment_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly euro revenue by the segment that each account had when it ordered (null: not in any extract yet)."""
    orders = eur_orders_from(spark, folder).select("account_id", "order_date", "amount_eur")
    extracts = read_table(spark, folder, "account_snapshots").groupBy("account_id", "snapshot_date").agg(
        F.min(F.struct((-F.unix_micros("updated_at")).alias("newest"), "segment")).alias("latest")
    )
    # An extract holds until the account's next one, so each order meets one period.
    until = F.lead("snapshot_date").over(Window.partitionBy("account_id").orderBy("snapshot_date"))
    periods = extracts.select(F.col("account_id").alias("of"), "snapshot_date", F.col("latest.segment").alias("segment"), until.alias("until"))
    held = (
        (F.col("account_id") == F.col("of"))
        & (F.col("order_date") >= F.col("snapshot_date"))
        & (F.col("until").isNull() | (F.col("order_date") < F.col("until")))
    )
    return (
        orders.join(periods, held, "left")
        .groupBy(F.trunc("order_date", "month").alias("month"), "segment")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("account_id").alias("accounts"),
            F.sum("amount_eur").cast("decimal(30,2)").alias("revenue_eur"),
        )
    )


def monthly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by month of first order, and how many of them order in each later month."""
    o = orders_from(spark, folder).where(F.col("account_id").isNotNull() & F.col("order_ts").isNotNull())
    active = o.select("account_id", utc_month("order_ts").alias("month")).distinct()
    first = active.groupBy("account_id").agg(F.min("month").alias("cohort_month"))
    offsets = active.join(first, "account_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"), "account_id"
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last = active.agg(F.max("month").alias("__last"), F.lit(1).alias("__k"))
    # Cohorts are months, so this grid is at most (months)^2 rows.
    grid = sizes.withColumn("__k", F.lit(1)).join(F.broadcast(last), "__k").select(
        "cohort_month",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between("__last", "cohort_month").cast("int"))).alias("month_offset"),
    )
    out = grid.join(counts, ["cohort_month", "month_offset"], "left")
    act = F.coalesce("active", F.lit(0)).cast("bigint")
    return out.select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        "cohort_size",
        act.alias("active"),
        (act / F.col("cohort_size")).alias("retention"),
    )


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per currency.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks, so its memory does not grow with the number of orders.
    """
    o = orders_from(spark, folder)
    probs = [p for _, p in APPROX_QUANTILES]
    q = o.groupBy("currency").agg(
        F.count("total_amount").alias("orders"),
        F.percentile_approx("total_amount", probs, APPROX_ACCURACY).alias("__q"),
    )
    return q.select(
        "currency",
        "orders",
        *[F.col("__q")[i].cast("decimal(14,2)").alias(n) for i, (n, _) in enumerate(APPROX_QUANTILES)],
    )
