"""Keep the order line fact up to date from newly extracted lines and headers.

Each fold works out only the orders that new rows of either feed concern, and
replaces only the order dates those lie on.  The cursors of both feeds are
stored last: a fold that breaks off is done again from the same rows and gives
the same fact.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans.fx import orders_in_eur
from kiln.plans.lines import FACT_COLUMNS, LINE_COLUMNS, ORDER_ATTRIBUTES, checked_fact_lines, fact_from_checked
from kiln.plans.order_loads import instant, overwrite_partitions
from kiln.plans.orders import extract_window, loaded_orders
from kiln.session import cut_lineage, new_output_dir
from kiln.sources.tables import read_table, rebalanced_by
from kiln.streaming.runner import exists

UTC = dt.timezone.utc


def _stored(spark: SparkSession, table: str) -> dict | None:
    """Cursors and quarantine folder of the last finished fold."""
    try:
        folds = spark.read.parquet(f"{table}/folds")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise
    last = folds.agg(F.max_by(F.struct(F.unix_micros("lines").alias("lines"), F.unix_micros("orders").alias("orders"), "rejects"), "number").alias("x"), F.max("number").alias("number")).first()
    return {"lines": instant(last["x"]["lines"]), "orders": instant(last["x"]["orders"]), "rejects": last["x"]["rejects"], "number": last["number"]}


def read_line_fact(spark: SparkSession, table: str, *attributes: str) -> DataFrame:
    """The stored fact; ``attributes`` names what else to read of each line's order (``ORDER_ATTRIBUTES``)."""
    return spark.read.parquet(f"{table}/fact").select(*FACT_COLUMNS, *attributes)


def last_fold(spark: SparkSession, table: str) -> int:
    """Number of the last finished fold, 0 before the first."""
    stored = _stored(spark, table)
    return stored["number"] if stored else 0


def dates_changed(spark: SparkSession, table: str, after: int) -> list[dt.date]:
    """The order dates that folds after number ``after`` have written to, those left empty included."""
    if not exists(spark, f"{table}/changed"):
        return []
    changed = spark.read.schema("order_date date, fold int").parquet(f"{table}/changed").where(F.col("fold") > after)
    return sorted(row[0] for row in changed.select("order_date").distinct().collect())


def read_line_rejects(spark: SparkSession, table: str) -> DataFrame:
    """The lines now in quarantine, with the rules they break."""
    return spark.read.parquet(f"{table}/rejects/{_stored(spark, table)['rejects']}")


def fold_order_lines(
    spark: SparkSession, folder: str, table: str, lines_upto: dt.datetime | None = None, orders_upto: dt.datetime | None = None
) -> None:
    """Fold all feed rows after the stored cursors, up to the given times (default: the latest rows), into ``table``."""
    lines, orders = read_table(spark, folder, "order_line_feed"), read_table(spark, folder, "order_feed")
    products = read_table(spark, folder, "products")
    lines_upto = lines_upto or instant(lines.agg(F.unix_micros(F.max("extracted_at"))).first()[0])
    orders_upto = orders_upto or instant(orders.agg(F.unix_micros(F.max("ingested_at"))).first()[0])
    stored = _stored(spark, table)
    since = (stored["lines"], stored["orders"]) if stored else (None, None)

    new_lines = extract_window(lines, since[0], lines_upto, "extracted_at").select("order_ref")
    new_orders = extract_window(orders, since[1], orders_upto).select("order_ref")
    concerned = cut_lineage(new_lines.unionByName(new_orders).distinct())
    if stored and concerned.isEmpty():
        return
    headers = extract_window(orders, None, orders_upto).join(concerned, "order_ref", "left_semi")
    priced = orders_in_eur(
        loaded_orders(headers, read_table(spark, folder, "account_snapshots")), read_table(spark, folder, "fx_rates")
    )
    current = extract_window(lines, None, lines_upto, "extracted_at").join(concerned, "order_ref", "left_semi")
    checked = cut_lineage(checked_fact_lines(current, priced, products))
    fresh = fact_from_checked(checked)
    rejects = checked.where(~F.col("is_valid")).select(*LINE_COLUMNS, "failed_rules")

    number = stored["number"] + 1 if stored else 1
    if stored:
        fact = read_line_fact(spark, table, *ORDER_ATTRIBUTES)
        moved = fact.join(concerned, "order_ref", "left_semi").select("order_date")
        dates = [row[0] for row in moved.unionByName(fresh.select("order_date")).distinct().collect()]
        # Noted before the write: a fold done again no longer finds the dates that its orders have left.
        noted = spark.createDataFrame([(date,) for date in dates], "order_date date")
        noted.coalesce(1).write.mode("append").parquet(f"{table}/changed/fold={number}")
        others = fact.where(F.col("order_date").isin(dates)).join(concerned, "order_ref", "left_anti")
        # Stored before the write, as it reads the dates that the write replaces.
        overwrite_partitions(cut_lineage(others.unionByName(fresh)), f"{table}/fact", "order_date", dates)
        rejects = read_line_rejects(spark, table).join(concerned, "order_ref", "left_anti").unionByName(rejects)
    else:
        fresh.select("order_date").distinct().write.mode("append").parquet(f"{table}/changed/fold={number}")
        # The first load may follow one that broke off, so it replaces the dates it writes.
        written = rebalanced_by(fresh, "order_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        written.partitionBy("order_date").parquet(f"{table}/fact")
    name = uuid.uuid4().hex
    rejects.write.parquet(f"{table}/rejects/{name}")
    fold = [(number, lines_upto, orders_upto, name)]
    cursor = spark.createDataFrame(fold, "number int, lines timestamp, orders timestamp, rejects string")
    cursor.coalesce(1).write.mode("append").parquet(f"{table}/folds")


def order_line_fact_incremental(
    spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=UTC), table: str | None = None
) -> DataFrame:
    """Load the line fact from the rows up to ``cut``, then fold in all later ones; returns the fact."""
    table = table or new_output_dir(spark, "line_fact")
    fold_order_lines(spark, folder, table, cut, cut)
    fold_order_lines(spark, folder, table)
    return read_line_fact(spark, table)
