"""Streaming loads of the raw feeds: the order feed landing table, order
validation with a quarantine, the billing change log applied to the current
account table, and partner stock files.

Each job is exactly-once end to end: the file sink commits through its own
log, and every ``foreachBatch`` sink either overwrites a folder named by the
batch id or consults a ledger before applying, so a batch that Spark delivers
again after a failure, or a restart from the checkpoint, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.plans.accounts import ACCOUNT_BUCKETS, billing_current, fold_billing_changes
from kiln.plans.orders import TYPED_ORDER_COLUMNS, check_orders, conform_orders
from kiln.plans.partners import LOADED_FILE_COLUMNS, REJECT_COLUMNS, STOCK_COLUMNS, ingest_files
from kiln.sources.parts import PartTable
from kiln.streaming.runner import exists, read_file_stream, run_available

# Declared schema of the order feed files (everything arrives as text but the load times).
ORDER_FEED_SCHEMA = T.StructType(
    [
        *[
            T.StructField(c, T.StringType())
            for c in (
                "order_ref",
                "account_id",
                "order_ts",
                "status",
                "currency",
                "total_amount",
                "channel",
                "ship_country",
                "note",
                "source_file",
            )
        ],
        T.StructField("extracted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Declared schema of the billing change log files.
ACCOUNT_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("lsn", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("credit_limit", T.DecimalType(12, 2)),
        T.StructField("status", T.StringType()),
    ]
)

# Declared schema of the partner file feed (one row per received file).
PARTNER_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("partner_code", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


# ---------------------------------------------------------------- order feed landing


def land_order_feed(spark: SparkSession, landing: str, table: str, checkpoint: str) -> DataFrame:
    """Append every landed order feed row, unchanged plus ``landed_file``, to ``table``.

    A plain file sink: its commit log in ``table/_spark_metadata`` makes each
    micro-batch visible exactly once, and readers of ``table`` see only
    committed files.  Source repeats stay; nothing is added.
    """
    stream = read_file_stream(spark, landing, ORDER_FEED_SCHEMA)
    rows = stream.withColumn("landed_file", F.col("source_file"))
    run_available(rows.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)
    return spark.read.parquet(table)


# ---------------------------------------------------------------- order validation


def _validate_into(snapshots: DataFrame, table: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        checked = check_orders(conform_orders(batch), snapshots).persist()
        part = f"batch_id={batch_id}"
        checked.where("is_valid").drop("is_valid").write.mode("overwrite").parquet(f"{table}/valid/{part}")
        checked.where("not is_valid").drop("is_valid").write.mode("overwrite").parquet(f"{table}/quarantine/{part}")
        checked.unpersist()

    return run


def validate_order_stream(
    spark: SparkSession, landing: str, snapshots: DataFrame, table: str, checkpoint: str
) -> DataFrame:
    """Type and check every streamed order feed row; valid rows go to
    ``table/valid`` and rejects with their rule names to ``table/quarantine``.

    Each micro-batch overwrites its own ``batch_id`` folder in both tables,
    so a repeated batch rewrites the same rows.  Returns both tables as one,
    with ``is_valid``.
    """
    stream = read_file_stream(spark, landing, ORDER_FEED_SCHEMA)
    run_available(stream.writeStream.foreachBatch(_validate_into(snapshots, table)), checkpoint)
    return read_validated(spark, table)


def read_validated(spark: SparkSession, table: str) -> DataFrame:
    cols = [*TYPED_ORDER_COLUMNS, "failed_rules"]
    valid = spark.read.parquet(f"{table}/valid").select(*cols).withColumn("is_valid", F.lit(True))
    bad = spark.read.parquet(f"{table}/quarantine").select(*cols).withColumn("is_valid", F.lit(False))
    return valid.unionByName(bad)


# ---------------------------------------------------------------- billing change log


def _apply_into(table: PartTable, buckets: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        if not table.applied(batch_id):
            fold_billing_changes(table, batch, batch_id, buckets)

    return run


def apply_change_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str, buckets: int = ACCOUNT_BUCKETS
) -> DataFrame:
    """Keep the billing account state in ``table`` current from the streamed change log.

    The state lies in buckets by a hash of the account.  Every micro-batch folds its
    rows into the buckets it touches (tombstones kept, highest lsn wins); the
    others keep their files.  A batch applied before is skipped.  Returns the
    live accounts.
    """
    stream = read_file_stream(spark, landing, ACCOUNT_CHANGE_SCHEMA)
    sink = _apply_into(PartTable(spark, table, "bucket"), buckets)
    run_available(stream.writeStream.foreachBatch(sink), checkpoint)
    return read_current_accounts(spark, table)


def read_current_accounts(spark: SparkSession, table: str) -> DataFrame:
    """The live accounts of a state table that ``apply_change_stream`` keeps."""
    state = PartTable(spark, table, "bucket").read()
    if state is None:
        raise ValueError(f"no change batch has been applied to {table}")
    return billing_current(state)


# ---------------------------------------------------------------- partner files


def partner_file_stream(
    spark: SparkSession, landing: str, products: DataFrame, target: str, checkpoint: str
) -> DataFrame:
    """Load streamed partner files into ``target`` like the batch ingest.

    Each micro-batch is one ingest run named after its batch id, so a repeated
    batch rewrites its own run; the loaded-files table remembers every loaded
    (name, body) across runs and restarts, so a redelivered file is skipped.
    Returns the valid stock records; rejects are in ``target/rejects``.
    """
    stream = read_file_stream(spark, landing, PARTNER_FILE_SCHEMA)

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_files(spark, batch, products, target, run=f"batch-{batch_id:09d}")

    run_available(stream.writeStream.foreachBatch(run), checkpoint)
    return spark.read.parquet(f"{target}/records").select(*STOCK_COLUMNS)


def read_partner_rejects(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/rejects").select(*REJECT_COLUMNS)


def read_loaded_files(spark: SparkSession, target: str) -> DataFrame:
    if not exists(spark, f"{target}/loaded_files"):
        return spark.createDataFrame([], "file_id long, file_name string, body_hash string")
    return spark.read.parquet(f"{target}/loaded_files").select(*LOADED_FILE_COLUMNS)
