"""Order header jobs: typing, validation, de-duplication and loading of the
text order feed extracted from the shop database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import (
    null_markers,
    parse_decimal_text,
    parse_integer_text,
    parse_order_time,
    trim_ws,
    utc_date,
    utc_text,
)
from kiln.operators.dedupe import keep_latest
from kiln.operators.quality import key_exists, validate_rows
from kiln.session import new_output_dir
from kiln.sources.tables import read_table

# Accepted order currencies and statuses.
ORDER_CURRENCIES = ["EUR", "USD", "GBP", "PLN", "SEK", "CHF"]
ORDER_STATUSES = ["pending", "paid", "shipped", "delivered", "cancelled", "refunded"]

TYPED_ORDER_COLUMNS = [
    "order_ref",
    "account_id",
    "order_ts",
    "status",
    "currency",
    "total_amount",
    "channel",
    "ship_country",
    "extracted_at",
]
LOADED_ORDER_COLUMNS = [
    "order_ref",
    "account_id",
    "order_ts",
    "order_date",
    "status",
    "currency",
    "total_amount",
    "channel",
    "ship_country",
    "extracted_at",
]


# ---------------------------------------------------------------- building blocks


def conform_orders(feed: DataFrame, *kept: str) -> DataFrame:
    """Cast the text order feed to the typed order schema, never failing on a value; columns ``kept`` stay too."""
    return feed.select(
        "order_ref",
        parse_integer_text("account_id").alias("account_id"),
        parse_order_time("order_ts").alias("order_ts"),
        F.lower(trim_ws("status")).alias("status"),
        F.upper(trim_ws("currency")).alias("currency"),
        parse_decimal_text("total_amount", "decimal(14,2)").alias("total_amount"),
        "channel",
        "ship_country",
        "extracted_at",
        *kept,
    )


def known_account_ids(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("account_id").where(F.col("account_id").isNotNull()).distinct()


def order_rules():
    """The order rules, in reporting order, as (name, passes) pairs."""
    return [
        ("missing_account", F.col("account_id").isNotNull()),
        ("unknown_account", F.col("account_id").isNull() | F.col("__known_account")),
        ("bad_order_ts", F.col("order_ts").isNotNull()),
        ("bad_amount", F.col("total_amount") >= 0),
        ("bad_currency", F.col("currency").isin(ORDER_CURRENCIES)),
        ("bad_status", F.col("status").isin(ORDER_STATUSES)),
    ]


def check_orders(typed: DataFrame, snapshots: DataFrame, *kept: str) -> DataFrame:
    """Add ``failed_rules`` and ``is_valid`` to typed orders (one row per input row); columns ``kept`` stay too."""
    flagged = key_exists(typed, known_account_ids(snapshots), "account_id", "__known_account")
    return validate_rows(flagged, order_rules()).select(*TYPED_ORDER_COLUMNS, *kept, "failed_rules", "is_valid")


def extract_window(feed: DataFrame, low, high, column: str = "ingested_at") -> DataFrame:
    """Rows with ``low < column <= high``; a null bound is open.

    Adjacent windows neither lose nor repeat a row.  The comparison is on the
    stored column, so Parquet can skip row groups by their statistics.
    """
    cond = F.lit(True)
    if low is not None:
        cond = cond & (F.col(column) > F.lit(low))
    if high is not None:
        cond = cond & (F.col(column) <= F.lit(high))
    return feed.where(cond)


def latest_valid_orders(checked: DataFrame) -> DataFrame:
    """One row per order_ref: its valid row with the greatest extracted_at."""
    valid = checked.where(F.col("is_valid")).select(*TYPED_ORDER_COLUMNS)
    latest = keep_latest(valid, ["order_ref"], "extracted_at")
    return latest.withColumn("order_date", utc_date("order_ts")).select(*LOADED_ORDER_COLUMNS)


def loaded_orders(feed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The order table that loading every feed row produces (no writes)."""
    return latest_valid_orders(check_orders(conform_orders(feed), snapshots))


def orders_from(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_orders(read_table(spark, folder, "order_feed"), read_table(spark, folder, "account_snapshots"))


# ---------------------------------------------------------------- jobs


def conform_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order feed: one row per feed row, unconvertible values null."""
    return conform_orders(read_table(spark, folder, "order_feed"))


def parse_order_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct order time text with the UTC instant it parses to."""
    texts = read_table(spark, folder, "order_feed").select(F.col("order_ts").alias("order_ts_text")).distinct()
    return texts.select("order_ts_text", parse_order_time("order_ts_text").alias("order_ts"))


def fill_order_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value markers become null, then channel and note get defaults."""
    feed = read_table(spark, folder, "order_feed")
    cols = []
    for field in feed.schema.fields:
        c = F.col(field.name)
        if field.dataType.simpleString() == "string":
            c = null_markers(c)
        if field.name == "channel":
            c = F.coalesce(c, F.lit("unspecified"))
        elif field.name == "note":
            c = F.coalesce(c, F.lit(""))
        cols.append(c.alias(field.name))
    return feed.select(*cols)


def validate_orders(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every typed order row with the names of the order rules it breaks.

    Rows are written below ``target``: valid ones to ``kind=valid``, the others to
    ``kind=rejects``.  The returned frame reads both back.
    """
    target = target or new_output_dir(spark, "checked_orders")
    feed = read_table(spark, folder, "order_feed")
    checked = check_orders(conform_orders(feed), read_table(spark, folder, "account_snapshots"))
    # One write checks each row once and still gives each kind a folder of its own.
    kind = F.when(F.col("is_valid"), "valid").otherwise("rejects")
    checked.withColumn("kind", kind).write.partitionBy("kind").parquet(target)
    return spark.read.parquet(target).select(checked.columns)


def dedupe_order_feed_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest extracted state of each order, raw columns unchanged."""
    return keep_latest(read_table(spark, folder, "order_feed"), ["order_ref"], "extracted_at")


def find_orphan_order_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order account ids that no CRM extract knows, with row and order counts."""
    feed = read_table(spark, folder, "order_feed").select(
        parse_integer_text("account_id").alias("account_id"), "order_ref"
    )
    known = known_account_ids(read_table(spark, folder, "account_snapshots"))
    orphans = feed.where(F.col("account_id").isNotNull()).join(known, "account_id", "left_anti")
    return orphans.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_ref").alias("orders")
    )


def order_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """When each order first and last showed each status, and hours to the next status."""
    typed = conform_orders(read_table(spark, folder, "order_feed")).where(F.col("status").isNotNull())
    spans = typed.groupBy("order_ref", "status").agg(
        F.min("extracted_at").alias("first_seen"), F.max("extracted_at").alias("last_seen")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("order_ref").orderBy("first_seen", "status")
    nxt = F.lead("first_seen").over(w)
    hours = (F.unix_micros(nxt) - F.unix_micros("first_seen")) / F.lit(3_600_000_000.0)
    return spans.select("order_ref", "status", "first_seen", "last_seen", hours.alias("hours_to_next"))


def profile_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of every order feed column in one pass over the table.

    All per-column aggregates are computed by a single aggregation (one scan,
    partial aggregation map-side), then unpivoted to one row per column.
    """
    feed = read_table(spark, folder, "order_feed")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    names = []
    for i, field in enumerate(feed.schema.fields):
        c = F.col(field.name)
        is_ts = field.dataType.simpleString().startswith("timestamp")
        names.append((i, field.name, is_ts))
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.count_distinct(c).alias(f"d{i}"),
            F.min(c).alias(f"mn{i}"),
            F.max(c).alias(f"mx{i}"),
        ]
    one = feed.agg(*aggs)
    rows = []
    for i, name, is_ts in names:
        mn, mx = F.col(f"mn{i}"), F.col(f"mx{i}")
        if is_ts:
            mn, mx = utc_text(mn), utc_text(mx)
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col("__rows").alias("row_count"),
                (F.col("__rows") - F.col(f"nn{i}")).alias("null_count"),
                F.col(f"d{i}").alias("distinct_count"),
                mn.cast("string").alias("min_value"),
                mx.cast("string").alias("max_value"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


# Expected-result SQL (DuckDB, tables as views under their names) for the latest
# extracted state of each order; used by the tests to check the job above.
LATEST_ORDER_STATE_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_ref ORDER BY extracted_at DESC) AS rn
    FROM order_feed
) WHERE rn = 1
"""
