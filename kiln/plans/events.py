"""Tracking event jobs: de-duplication, daily marts, sessions, funnel,
identities and storage of the largest feed.

Delivery is at least once, so most jobs start from ``distinct_events``: one
row per ``event_id``, its first delivery.  One monitoring account sends about
a tenth of all rows from three devices; nothing here orders all rows of one
account or device in a single task (sessions are ordered per device and day,
aggregates are partial first).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions import collapse_whitespace, utc_date, utc_month
from kiln.operators.components import connected_components
from kiln.operators.lookups import lookup_as_of
from kiln.operators.sessions import assign_sessions
from kiln.session import new_output_dir
from kiln.sources.tables import read_table, rebalanced_by

EVENT_COLUMNS = [
    "event_id",
    "account_id",
    "anonymous_id",
    "event_type",
    "event_time",
    "received_at",
    "page_url",
    "product_id",
    "payload",
    "device",
    "tags",
]

# The event types the shop's clients send.
EVENT_TYPES = ["page_view", "product_view", "search", "add_to_cart", "checkout", "purchase", "login", "error"]

MART_COLUMNS = ["event_date", "event_type", "deliveries", "logged_in", "first_event", "last_event"]

WIDE_COLUMNS = {"page_url", "payload", "device", "tags"}

PAYLOAD_FIELDS = ["query", "results", "product_id", "qty", "currency", "code", "message", "referrer"]
TEXT_FIELDS = {"query", "currency", "message", "referrer"}

SESSION_GAP_SECONDS = 30 * 60

# Declared schema of the JSON payload (the union of all event types' fields).
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("query", T.StringType()),
        T.StructField("results", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("currency", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField(
            "items",
            T.ArrayType(
                T.StructType([T.StructField("product_id", T.LongType()), T.StructField("qty", T.IntegerType())])
            ),
        ),
    ]
)


# ---------------------------------------------------------------- building blocks


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest delivery, columns unchanged.

    A grouped minimum rather than a ranking window: the aggregate combines
    map-side and never sorts the whole table.  Of deliveries received at the
    same instant the one with the least columns counts (nulls first), so the
    choice never depends on the row order.
    """
    others = ["received_at", *(c for c in events.columns if c not in ("event_id", "received_at"))]
    first = events.groupBy("event_id").agg(F.min(F.struct(*others)).alias("__e"))
    return first.select(*[c if c == "event_id" else F.col(f"__e.{c}").alias(c) for c in events.columns])


def distinct_events(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The first delivery of every event.

    With ``columns``, the wide columns (page address, payload, device, tags)
    are only read if named.
    """
    events = read_table(spark, folder, "tracking_events")
    if columns:
        events = events.select([c for c in events.columns if c not in WIDE_COLUMNS or c in columns])
    return first_deliveries(events)


def parse_payload(payload: Column) -> Column:
    """Payload JSON text as a struct of ``PAYLOAD_SCHEMA``; bad text gives null."""
    return F.from_json(payload, PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})


def search_term(payload: Column) -> Column:
    """Normalised search term: trimmed, inner spaces collapsed, lower case; empty is null."""
    q = F.get_json_object(payload, "$.query")
    parsed = F.from_json(payload, T.StructType([T.StructField("query", T.StringType())]))
    term = F.lower(collapse_whitespace(F.when(q.isNotNull(), parsed.getField("query"))))
    return F.when(F.length(term) > 0, term)


def event_range(events: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= event_time < end`` (a filter on the stored column)."""
    return events.where((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))


def daily_event_mart(events: DataFrame) -> DataFrame:
    """Per UTC event date and type: deliveries, logged-in deliveries, first and last time."""
    return events.groupBy(utc_date("event_time").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("account_id").alias("logged_in"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def fold_event_mart(mart: DataFrame, delta: DataFrame) -> DataFrame:
    """The mart after adding ``delta`` rows: counts add, first/last take min/max.

    Only the delta is scanned; the stored mart is one row per date and type.
    """
    both = mart.unionByName(daily_event_mart(delta))
    return both.groupBy("event_date", "event_type").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("logged_in").alias("logged_in"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


# ---------------------------------------------------------------- jobs


def dedupe_tracking_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per event_id: its first delivery."""
    return distinct_events(spark, folder)


def daily_event_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per UTC date, one count column per event type plus the total.

    A single aggregation with one conditional count per declared type (what
    ``pivot`` with a value list plans to), so the data is read once.
    """
    ev = distinct_events(spark, folder, "event_time", "event_type").select(
        utc_date("event_time").alias("event_date"), "event_type"
    )
    counts = [F.count_if(F.col("event_type") == F.lit(t)).alias(t) for t in EVENT_TYPES]
    return ev.groupBy("event_date").agg(*counts, F.count(F.lit(1)).alias("total"))


def _published_mart(spark: SparkSession, target: str) -> tuple[str | None, dt.datetime | None]:
    """Current version of a stored mart, and the arrival time up to which rows are folded in; nulls before the first."""
    try:
        published = spark.read.parquet(f"{target}/published").agg(
            F.max(F.struct(F.unix_micros("upto").alias("upto"), "version")).alias("last")
        )
        last = published.first()["last"]
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None, None
        raise
    return last["version"], dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=last["upto"])


def read_event_mart(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a stored mart."""
    version, _ = _published_mart(spark, target)
    return spark.read.parquet(f"{target}/versions/{version}").select(*MART_COLUMNS)


def fold_arrivals(spark: SparkSession, events: DataFrame, target: str, before: dt.datetime) -> None:
    """Fold all rows that arrived before ``before`` and are not in the stored mart yet into it.

    The folded mart becomes the current version only once it is written, and
    its arrival time is stored with it.  So a fold that breaks off changes
    nothing, and folding the same rows again adds nothing.
    """
    _, folded = _published_mart(spark, target)
    if folded is not None and before <= folded:
        return
    delta = events.where(F.col("received_at") < F.lit(before))
    if folded is not None:
        delta = delta.where(F.col("received_at") >= F.lit(folded))
        mart = fold_event_mart(read_event_mart(spark, target), delta)
    else:
        mart = daily_event_mart(delta)
    version = uuid.uuid4().hex
    mart.write.parquet(f"{target}/versions/{version}")
    row = spark.createDataFrame([(version, before)], "version string, upto timestamp")
    row.coalesce(1).write.mode("append").parquet(f"{target}/published")


def refresh_daily_event_mart(
    spark: SparkSession,
    folder: str,
    cut: dt.datetime = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc),
    target: str | None = None,
) -> DataFrame:
    """Store the mart of the rows received before ``cut``, fold in the rest, and return the current version."""
    target = target or new_output_dir(spark, "daily_event_mart")
    events = read_table(spark, folder, "tracking_events")
    fold_arrivals(spark, events, target, cut)
    micros = events.agg(F.unix_micros(F.max("received_at"))).first()[0]
    if micros is not None:
        latest = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros + 1)
        fold_arrivals(spark, events, target, latest)
    return read_event_mart(spark, target)


def sessionize_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct event with its device session (30 minutes of inactivity ends one)."""
    ev = distinct_events(spark, folder, "anonymous_id", "event_time")
    out = assign_sessions(ev, "anonymous_id", "event_time", SESSION_GAP_SECONDS)
    return out.select("event_id", "anonymous_id", "event_time", "session_start", "session_index")


def funnel_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Devices per day that viewed a product, added to cart, checked out and bought.

    Two aggregations: per (day, device) flags first, then sums per day, so no
    distinct count expands the input.
    """
    ev = distinct_events(spark, folder, "event_time", "anonymous_id", "event_type").select(
        utc_date("event_time").alias("day"), "anonymous_id", "event_type"
    )
    steps = ["product_view", "add_to_cart", "checkout", "purchase"]
    per_device = ev.groupBy("day", "anonymous_id").agg(
        *[F.max((F.col("event_type") == F.lit(s)).cast("int")).alias(s) for s in steps]
    )
    daily = per_device.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"),
        *[F.sum(s).cast("bigint").alias(n) for s, n in zip(steps, ["viewers", "carters", "checkouts", "buyers"])],
    )
    return daily.select(
        "day",
        "visitors",
        "viewers",
        "carters",
        "checkouts",
        "buyers",
        F.try_divide(F.col("carters").cast("double"), F.nullif("viewers", F.lit(0))).alias("cart_rate"),
        F.try_divide(F.col("buyers").cast("double"), F.nullif("visitors", F.lit(0))).alias("buy_rate"),
    )


def approx_daily_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct devices and accounts per UTC day (HyperLogLog++, 1% error)."""
    ev = read_table(spark, folder, "tracking_events")
    return ev.groupBy(utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("anonymous_id", 0.01).alias("devices"),
        F.approx_count_distinct("account_id", 0.01).alias("accounts"),
    )


def identity_stitching(spark: SparkSession, folder: str) -> DataFrame:
    """Identity of every device: the least account in its device-account component."""
    ev = read_table(spark, folder, "tracking_events")
    dev = F.concat(F.lit("d:"), F.col("anonymous_id"))
    acct = F.concat(F.lit("a:"), F.lpad(F.col("account_id").cast("string"), 20, "0"))
    links = ev.where(F.col("account_id").isNotNull()).select(dev.alias("u"), acct.alias("v"))
    alone = ev.select(dev.alias("u"), dev.alias("v"))
    comp = connected_components(links.unionByName(alone).distinct())
    is_acct = F.col("node").startswith("a:")
    per = comp.groupBy("component").agg(
        F.min(F.when(is_acct, F.substring("node", 3, 20).cast("bigint"))).alias("identity_id"),
        F.count_if(is_acct).alias("accounts"),
        F.count_if(~is_acct).alias("devices"),
    )
    devices = comp.where(~is_acct).join(per, "component")
    return devices.select(
        F.expr("substring(node, 3)").alias("anonymous_id"), "identity_id", "accounts", "devices"
    )


def attribute_purchases_to_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly purchases and buyers by the last campaign that the buyer's device came through (null: none)."""
    ev = read_table(spark, folder, "tracking_events")
    # A parameter follows "?" or "&"; what follows "#" is no parameter.
    name = F.regexp_extract("page_url", r"^[^#?]*\?(?:[^#]*?&)?utm_campaign=([^&#]*)", 1)
    touches = ev.where(F.col("page_url").contains("utm_campaign=")).select("anonymous_id", F.col("event_time").alias("touched_at"), name.alias("campaign"))
    touches = touches.where("campaign != ''").groupBy("anonymous_id", "touched_at").agg(F.max("campaign").alias("campaign"))
    bought = ev.where("event_type = 'purchase'").select("event_id", "anonymous_id", "event_time").distinct()
    credited = lookup_as_of(bought, touches, "anonymous_id", "event_time", "touched_at", ["campaign"])
    return credited.groupBy(utc_month("event_time").alias("month"), "campaign").agg(
        F.count_distinct("event_id").alias("purchases"), F.count_distinct("anonymous_id").alias("buyers")
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC receive day: rows, rows over 1 h and 24 h late, early rows, worst delay."""
    ev = read_table(spark, folder, "tracking_events")
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    hour = 3_600_000_000
    return (
        ev.select(utc_date("received_at").alias("receive_day"), delay_us.alias("d"))
        .groupBy("receive_day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("d") > F.lit(hour)).alias("late_1h"),
            F.count_if(F.col("d") > F.lit(24 * hour)).alias("late_24h"),
            F.count_if(F.col("d") < 0).alias("early"),
            F.max("d").alias("__max"),
        )
        .select(
            "receive_day",
            "rows",
            "late_1h",
            "late_24h",
            "early",
            (F.when(F.col("__max") >= 0, F.floor(F.col("__max") / F.lit(1_000_000))).otherwise(
                -F.floor(-F.col("__max") / F.lit(1_000_000))
            )).cast("bigint").alias("max_delay_s"),
        )
    )


def top_search_terms(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most searched normalised terms of each UTC month."""
    ev = distinct_events(spark, folder, "event_time", "event_type", "payload", "anonymous_id").where(
        F.col("event_type") == "search"
    )
    terms = ev.select(utc_month("event_time").alias("month"), search_term(F.col("payload")).alias("term"), "anonymous_id")
    per = terms.where(F.col("term").isNotNull()).groupBy("month", "term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("anonymous_id").alias("devices")
    )
    w = Window.partitionBy("month").orderBy(F.col("searches").desc(), F.col("term").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("month", "rank", "term", "searches", "devices")


def daily_activity_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Events per logged-in account and day over its active span, gaps filled with 0."""
    ev = distinct_events(spark, folder, "event_time", "account_id").where(F.col("account_id").isNotNull())
    daily = ev.groupBy("account_id", utc_date("event_time").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    spans = daily.groupBy("account_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    days = spans.select("account_id", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    filled = days.join(daily, ["account_id", "day"], "left")
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "account_id",
        "day",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.last(F.when(F.col("events").isNotNull(), F.col("day")), ignorenulls=True).over(w).alias("last_active_day"),
    )


def profile_events_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and approximate distinct values of every event column, in one pass."""
    ev = read_table(spark, folder, "tracking_events")
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(EVENT_COLUMNS):
        col = F.col(c)
        hashed = F.xxhash64(col) if c in ("device", "tags") else col
        aggs += [F.count(col).alias(f"nn{i}"), F.approx_count_distinct(F.when(col.isNotNull(), hashed), 0.01).alias(f"d{i}")]
    one = ev.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("row_count"),
            (F.col("__rows") - F.col(f"nn{i}")).alias("null_count"),
            F.col(f"d{i}").alias("approx_distinct"),
        )
        for i, c in enumerate(EVENT_COLUMNS)
    ]
    return one.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def flatten_event_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Payload and device fields as columns, one row per purchased item (events without items kept)."""
    ev = distinct_events(spark, folder, "event_type", "payload", "device").select(
        "event_id",
        "event_type",
        parse_payload(F.col("payload")).alias("p"),
        F.try_parse_json("payload").alias("typed"),
        "device",
    )

    def text_field(name: str) -> Column:
        # Spark would turn a number or an object into text.
        kind = F.schema_of_variant(F.try_variant_get("typed", f"$.{name}", "variant"))
        return F.when(kind == "STRING", F.col(f"p.{name}")).alias(name)

    flat = ev.select(
        "event_id",
        "event_type",
        *[text_field(f) if f in TEXT_FIELDS else F.col(f"p.{f}").alias(f) for f in PAYLOAD_FIELDS],
        F.col("device.os").alias("os"),
        F.col("device.app_version").alias("app_version"),
        F.col("device.screen_width").alias("screen_width"),
        F.posexplode_outer("p.items").alias("item_pos", "item"),
    )
    return flat.select(
        *[c for c in flat.columns if c not in ("item_pos", "item")],
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.product_id").alias("item_product_id"),
        F.col("item.qty").alias("item_qty"),
    )


def read_events_range(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Tracking events with ``start <= event_time < end``; the range reaches the scan."""
    return event_range(read_table(spark, folder, "tracking_events"), start, end)


def write_events_partitioned(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write all tracking rows partitioned by UTC event date; return the folder read back.

    Each writer task gets few dates, and a busy date is split over several.
    """
    target = target or new_output_dir(spark, "tracking_events_by_day")
    ev = read_table(spark, folder, "tracking_events").withColumn("event_date", utc_date("event_time"))
    rebalanced_by(ev, "event_date").write.mode("errorifexists").partitionBy("event_date").parquet(target)
    return spark.read.parquet(target).select(*EVENT_COLUMNS, "event_date")


# Expected-result SQL (DuckDB, tables as views under their names) for the event jobs
# above; the tests compare each job with its statement.  Deliveries received at
# the same instant are told apart by their other columns, as in
# ``first_deliveries``.
FIRST_EVENT_DELIVERY_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at, account_id NULLS FIRST, anonymous_id NULLS FIRST, event_type NULLS FIRST,
                 event_time NULLS FIRST, page_url NULLS FIRST, product_id NULLS FIRST, payload NULLS FIRST,
                 device IS NOT NULL, device.os NULLS FIRST, device.app_version NULLS FIRST,
                 device.screen_width NULLS FIRST, tags IS NOT NULL, array_to_string(tags, chr(1)) NULLS FIRST
    ) AS rn
    FROM tracking_events
) WHERE rn = 1
"""

DAILY_EVENT_TYPE_COUNTS_SQL = """
WITH ev AS (""" + FIRST_EVENT_DELIVERY_SQL + """)
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count_if(event_type = 'page_view') AS page_view,
       count_if(event_type = 'product_view') AS product_view,
       count_if(event_type = 'search') AS search,
       count_if(event_type = 'add_to_cart') AS add_to_cart,
       count_if(event_type = 'checkout') AS checkout,
       count_if(event_type = 'purchase') AS purchase,
       count_if(event_type = 'login') AS login,
       count_if(event_type = 'error') AS error,
       count(*) AS total
FROM ev GROUP BY 1
"""

DAILY_FUNNEL_SQL = """
WITH ev AS (""" + FIRST_EVENT_DELIVERY_SQL + """),
d AS (
    SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
           count(DISTINCT anonymous_id) AS visitors,
           count(DISTINCT anonymous_id) FILTER (WHERE event_type = 'product_view') AS viewers,
           count(DISTINCT anonymous_id) FILTER (WHERE event_type = 'add_to_cart') AS carters,
           count(DISTINCT anonymous_id) FILTER (WHERE event_type = 'checkout') AS checkouts,
           count(DISTINCT anonymous_id) FILTER (WHERE event_type = 'purchase') AS buyers
    FROM ev GROUP BY 1
)
SELECT *, CASE WHEN viewers = 0 THEN NULL ELSE carters / viewers END AS cart_rate,
          CASE WHEN visitors = 0 THEN NULL ELSE buyers / visitors END AS buy_rate
FROM d
"""

ARRIVAL_DELAY_BY_DAY_SQL = """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS receive_day,
       count(*) AS rows,
       count_if(received_at - event_time > INTERVAL 1 HOUR) AS late_1h,
       count_if(received_at - event_time > INTERVAL 24 HOUR) AS late_24h,
       count_if(received_at < event_time) AS early,
       CAST(trunc(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_s
FROM tracking_events GROUP BY 1
"""
