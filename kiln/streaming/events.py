"""Streaming tracking-event jobs: the de-duplicated event table and the jobs
that read it as a stream (hourly windows, sliding cart windows, device
sessions, product enrichment).

The event table is the hand-off between streams: one job writes it, partitioned
by ``event_date``, and the others read its files as a stream, each with its
own checkpoint.  Window and session jobs emit final (closed) rows in append
mode, so their state is bounded by the watermark.  A finite input ends with
some windows still open; ``with_open_*`` completes the result for those from
the event table, which makes the returned table the final result after all
input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions import utc_date
from kiln.operators.sessions import assign_sessions
from kiln.plans.events import EVENT_COLUMNS, first_deliveries
from kiln.sources.tables import rebalanced_by
from kiln.streaming.runner import (
    Ledger,
    exists,
    final_watermark,
    once_per_batch,
    part_folders,
    read_file_stream,
    run_available,
)

# Declared schema of the tracking event files.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("anonymous_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("os", T.StringType()),
                    T.StructField("app_version", T.StringType()),
                    T.StructField("screen_width", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

# The event table adds the UTC date of event_time as its partition column.
EVENT_TABLE_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField("event_date", T.DateType())])

WATERMARK_DELAY = "72 hours"
_DELAY_SECONDS = 72 * 3600
SESSION_GAP = "30 minutes"
_GAP_SECONDS = 30 * 60


# ---------------------------------------------------------------- event table


def _dedupe_into(spark: SparkSession, table: str, ledger: Ledger, delay_seconds: int):
    """foreachBatch body: add the batch's new events to the event table.

    Per batch: drop rows more than ``delay_seconds`` behind the largest
    event_time of earlier batches, keep the earliest delivery of each
    event_id within the batch, and drop event_ids the table already holds
    within the watermark's reach.  Only those date partitions are listed and
    read for the check, so the work per batch is bounded by the watermark, not
    by the table.  A batch delivered again finds its own rows in the table and adds
    nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> DataFrame:
        seen = ledger.records()
        before = since = None
        # A key is remembered while its event_time is within the delay of
        # the watermark (largest event_time so far minus the delay).
        reach = F.make_interval(secs=F.lit(2 * delay_seconds))
        if seen is not None:
            newest = seen.agg(F.max("max_event_time").alias("newest"))
            before, since = newest.select("newest", utc_date(F.col("newest") - reach).cast("string")).first()
        rows = batch
        if before is not None:
            rows = rows.where(F.col("event_time") >= F.lit(before) - F.make_interval(secs=F.lit(delay_seconds)))
        fresh = first_deliveries(rows.select(*EVENT_COLUMNS)).withColumn("event_date", utc_date("event_time"))
        days = part_folders(spark, table, "event_date", since or "") if exists(spark, table) else []
        if days:
            have = spark.read.schema(EVENT_TABLE_SCHEMA).option("basePath", table).parquet(*days)
            if before is not None:
                have = have.where(F.col("event_time") >= F.lit(before) - reach)
            fresh = fresh.join(have.select("event_id"), "event_id", "left_anti")
        rebalanced_by(fresh, "event_date").write.mode("append").partitionBy("event_date").parquet(table)
        hi = batch.agg(F.max("event_time")).first()[0]
        if before is not None and (hi is None or hi < before):
            hi = before
        return spark.createDataFrame([(hi,)], "max_event_time timestamp")

    return once_per_batch(ledger, apply)


def ingest_events(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    delay_seconds: int = _DELAY_SECONDS,
) -> None:
    """Stream landed event files into the day-partitioned event table.

    Keeps the first delivery of every event_id within the watermark.  The
    checkpoint remembers which files were read and the table's ledger which
    batches were applied, so stopping and restarting adds and loses nothing.
    """
    stream = read_file_stream(spark, landing, EVENT_SCHEMA, files_per_trigger=files_per_trigger)
    sink = _dedupe_into(spark, table, Ledger(spark, f"{checkpoint}/ledger"), delay_seconds)
    run_available(stream.writeStream.foreachBatch(sink), f"{checkpoint}/stream")


def read_event_table(spark: SparkSession, table: str) -> DataFrame:
    """The event table as a batch DataFrame (all event columns plus event_date)."""
    return spark.read.schema(EVENT_TABLE_SCHEMA).parquet(table)


def event_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """The event table read as a stream of its newly written files."""
    return read_file_stream(spark, table, EVENT_TABLE_SCHEMA)


# ---------------------------------------------------------------- windows


def _window_counts(events: DataFrame, size: str, slide: str | None, by: list[str], measures: list[Column]) -> DataFrame:
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    agg = events.groupBy(w.alias("w"), *by).agg(*measures)
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *by, *[m for m in agg.columns if m not in ("w", *by)]
    )


def stream_window_counts(
    spark: SparkSession,
    table: str,
    out: str,
    checkpoint: str,
    size: str,
    slide: str | None,
    by: list[str],
    measures: list[Column],
    events_filter: Column | None = None,
    delay: str = WATERMARK_DELAY,
) -> DataFrame:
    """Event-time window aggregates over the event table stream.

    Closed windows go to ``out`` in append mode (each exactly once, with
    final values).  Returns closed plus still-open windows, the latter
    computed from the event table from the final watermark back one window
    length, so the result is final for everything read so far.
    """
    events = event_table_stream(spark, table).withWatermark("event_time", delay)
    if events_filter is not None:
        events = events.where(events_filter)
    closed_q = _window_counts(events, size, slide, by, measures)
    query = run_available(closed_q.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    closed = spark.read.parquet(out) if exists(spark, f"{out}/_spark_metadata") else None
    return with_open_windows(spark, table, closed, final_watermark(query), size, slide, by, measures, events_filter)


def with_open_windows(
    spark: SparkSession,
    table: str,
    closed: DataFrame | None,
    watermark: str | None,
    size: str,
    slide: str | None,
    by: list[str],
    measures: list[Column],
    events_filter: Column | None = None,
) -> DataFrame:
    """``closed`` windows plus those the stream has not closed yet."""
    events = read_event_table(spark, table)
    if events_filter is not None:
        events = events.where(events_filter)
    if watermark is not None:
        since = F.to_timestamp(F.lit(watermark)) - F.expr(f"INTERVAL {size}") - F.expr(f"INTERVAL {size}")
        events = events.where((F.col("event_date") >= utc_date(since)) & (F.col("event_time") >= since))
    open_rows = _window_counts(events, size, slide, by, measures)
    if closed is None:
        return open_rows
    cols = open_rows.columns
    keys = ["window_start", *by]
    open_rows = open_rows.join(closed.select(*keys), keys, "left_anti").select(*cols)
    return closed.select(*cols).unionByName(open_rows)


# ---------------------------------------------------------------- sessions


def _session_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "page_view").alias("page_views"),
        F.max("account_id").alias("account_id"),
    ]


def stream_device_sessions(
    spark: SparkSession, table: str, out: str, checkpoint: str, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Device sessions (30 minutes of inactivity ends one) over the event table stream.

    Closed sessions are emitted once by ``session_window`` in append mode;
    sessions still open at the end are completed from the event table.
    """
    # A gap of exactly 30 minutes starts a new session, so the session window
    # is one microsecond shorter and its end is moved back by that microsecond.
    events = event_table_stream(spark, table).withWatermark("event_time", delay)
    sw = F.session_window("event_time", "29 minutes 59.999999 seconds")
    agg = events.groupBy("anonymous_id", sw.alias("s")).agg(*_session_measures())
    flat = agg.select(
        "anonymous_id",
        F.col("s.start").alias("session_start"),
        (F.col("s.end") + F.expr("INTERVAL 0.000001 SECOND")).alias("session_end"),
        "events",
        "page_views",
        "account_id",
    )
    run_available(flat.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    closed = spark.read.parquet(out) if exists(spark, f"{out}/_spark_metadata") else None
    return with_open_sessions(spark, table, closed)


def sessions_of(events: DataFrame) -> DataFrame:
    """Batch sessions of ``events`` with the same columns as the stream."""
    rows = assign_sessions(
        events.select("anonymous_id", "event_time", "event_type", "account_id"), "anonymous_id", "event_time", _GAP_SECONDS
    )
    agg = rows.groupBy("anonymous_id", "session_start").agg(F.max("event_time").alias("__last"), *_session_measures())
    return agg.select(
        "anonymous_id",
        "session_start",
        (F.col("__last") + F.expr(f"INTERVAL {_GAP_SECONDS} SECONDS")).alias("session_end"),
        "events",
        "page_views",
        "account_id",
    )


def with_open_sessions(spark: SparkSession, table: str, closed: DataFrame | None) -> DataFrame:
    """``closed`` sessions plus those that the stream still holds.

    Sessions close in the order of their ends, so every open one ends after the
    last closed one.  The event table is read from one day before that time, and
    further back only as long as an open session may have begun still earlier.
    """
    events = read_event_table(spark, table).select("anonymous_id", "event_time", "event_type", "account_id", "event_date")
    last = None if closed is None else closed.agg(F.unix_micros(F.max("session_end"))).first()[0]
    if last is None:
        return sessions_of(events)
    days = 1
    while True:
        since = F.timestamp_micros(F.lit(last - days * 86_400_000_000))
        recent = events.where((F.col("event_date") >= utc_date(since)) & (F.col("event_time") >= since))
        still_open = sessions_of(recent).where(F.col("session_end") > F.timestamp_micros(F.lit(last)))
        if still_open.where(F.col("session_start") < since + F.expr(f"INTERVAL {_GAP_SECONDS} SECONDS")).isEmpty():
            return closed.select(still_open.columns).unionByName(still_open)
        days *= 4


# ---------------------------------------------------------------- abandoned carts

CART_COLUMNS = ["anonymous_id", "account_id", "product_id", "added_at"]


def _carts_without_purchase(events: DataFrame, hours: int) -> DataFrame:
    """Distinct cart additions that no purchase of the device follows within ``hours``; of a stream or a table."""
    carts = events.where("event_type = 'add_to_cart'").select(*CART_COLUMNS[:3], F.col("event_time").alias("added_at"))
    bought = events.where("event_type = 'purchase'").select(
        F.col("anonymous_id").alias("buyer"), F.col("event_time").alias("bought_at")
    )
    follows = (
        (F.col("anonymous_id") == F.col("buyer"))
        & (F.col("bought_at") >= F.col("added_at"))
        & (F.col("bought_at") < F.col("added_at") + F.expr(f"INTERVAL {hours} HOURS"))
    )
    joined = carts.dropDuplicates(CART_COLUMNS).join(bought, follows, "left_outer")
    return joined.where("buyer is null").select(CART_COLUMNS)


def stream_carts_left(
    spark: SparkSession, table: str, out: str, checkpoint: str, hours: int = 24, delay: str = WATERMARK_DELAY
) -> DataFrame:
    """Products added to a cart without a purchase by the device within ``hours``, over the event table stream.

    An outer join of two streams, bounded in time: additions and purchases are
    held until the watermark has passed them, and an addition goes to ``out``
    once no purchase can still arrive for it.  Additions whose time is not over
    at the end of the input are worked out from the last days of the event table.
    """
    events = event_table_stream(spark, table).withWatermark("event_time", delay)
    left = _carts_without_purchase(events, hours)
    query = run_available(left.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    closed = spark.read.parquet(out) if exists(spark, f"{out}/_spark_metadata") else None
    return with_open_carts(spark, table, closed, final_watermark(query), hours)


def with_open_carts(
    spark: SparkSession, table: str, closed: DataFrame | None, watermark: str | None, hours: int
) -> DataFrame:
    """``closed`` carts plus those that the stream still holds."""
    events = read_event_table(spark, table)
    if closed is None:
        return _carts_without_purchase(events, hours)
    if watermark is not None:
        # The stream holds what was added less than ``hours`` before its watermark; one more hour is no harm.
        since = F.to_timestamp(F.lit(watermark)) - F.expr(f"INTERVAL {hours + 1} HOURS")
        events = events.where((F.col("event_date") >= utc_date(since)) & (F.col("event_time") >= since))
    known = closed.select([F.col(name).alias(f"__{name}") for name in CART_COLUMNS])
    same = [F.col(name).eqNullSafe(F.col(f"__{name}")) for name in CART_COLUMNS]
    still_open = _carts_without_purchase(events, hours).join(known, same, "left_anti")
    return closed.select(CART_COLUMNS).unionByName(still_open)


# ---------------------------------------------------------------- enrichment


def stream_enrich_products(
    spark: SparkSession, table: str, products: DataFrame, out: str, checkpoint: str
) -> DataFrame:
    """Every event of the event table stream with sku, category and list_price
    of its product (null for no or an unknown product_id).

    A stream-static left join: each micro-batch joins its new events to the
    catalog; Spark broadcasts the catalog only when its measured size is
    under the session's broadcast threshold.
    """
    catalog = products.select("product_id", "sku", "category", "list_price")
    events = event_table_stream(spark, table).select("event_id", "event_time", "event_type", "product_id")
    joined = events.join(catalog, "product_id", "left").select(
        "event_id", "event_time", "event_type", "product_id", "sku", "category", "list_price"
    )
    run_available(joined.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)
