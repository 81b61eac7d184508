"""Order line jobs: validation, pricing, the line fact and the marts built on it.

Lines arrive from the same extractor as the order headers.  A line can be sent
again later with a corrected quantity; the copy with the greatest
``extracted_at`` is the current one.  About a fifth of all lines are for one
best-selling product, so nothing here partitions by ``product_id`` alone: joins
to the (small, scale-independent) product catalog are hash joins on the line
side's distribution, and aggregates by product are partial aggregates first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions import round_half_up
from kiln.operators.dedupe import keep_latest
from kiln.operators.lookups import lookup_dimension
from kiln.operators.quality import key_exists, validate_rows
from kiln.plans.fx import eur_orders_from
from kiln.plans.orders import orders_from
from kiln.session import cut_lineage, new_output_dir
from kiln.sources.tables import read_table, rebalanced_by

LINE_COLUMNS = [
    "order_ref",
    "line_no",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "extracted_at",
]

FACT_COLUMNS = [
    "order_ref",
    "line_no",
    "product_id",
    "category",
    "quantity",
    "unit_price",
    "discount_pct",
    "net_amount",
    "currency",
    "order_date",
    "net_amount_eur",
]
# What the stored fact also knows of each line's order.
ORDER_ATTRIBUTES = ["ship_country", "account_id"]


# ---------------------------------------------------------------- building blocks


def net_amount(quantity="quantity", unit_price="unit_price", discount="discount_pct"):
    """quantity * unit_price * (1 - discount / 100), exact decimal, rounded half up.

    The discount percent arrives as a double; it is read as a decimal with four
    places so the product is computed without binary rounding.  A null
    discount counts as 0.
    """
    d = F.coalesce(F.col(discount).try_cast("decimal(9,4)"), F.lit(0).cast("decimal(9,4)"))
    gross = F.col(quantity).cast("decimal(10,0)") * F.col(unit_price)
    return round_half_up(gross * (F.lit(100) - d) / F.lit(100), 2, "decimal(20,2)")


def priceable(discount="discount_pct"):
    """Lines that can be priced: quantity and price known, discount null or in [0, 100]."""
    d = F.col(discount)
    return (
        F.col("quantity").isNotNull()
        & F.col("unit_price").isNotNull()
        & (d.isNull() | ((d >= 0) & (d <= 100)))
    )


def current_lines(lines: DataFrame) -> DataFrame:
    """The latest copy of each (order_ref, line_no)."""
    return keep_latest(lines, ["order_ref", "line_no"], "extracted_at")


def line_rules():
    """Line rules, in reporting order, as (name, passes) pairs."""
    d = F.col("discount_pct")
    return [
        ("unknown_order", F.col("__known_order")),
        ("missing_product", F.col("product_id").isNotNull()),
        ("unknown_product", F.col("product_id").isNull() | F.col("__known_product")),
        ("bad_quantity", F.col("quantity") != 0),
        ("bad_price", F.col("unit_price") >= 0),
        ("bad_discount", d.isNull() | ((d >= 0) & (d <= 100))),
    ]


def check_lines(lines: DataFrame, order_refs: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``is_valid`` to every line (one row per input row).

    ``order_refs`` is any frame with an ``order_ref`` column; it is reduced to
    distinct values first so the lookup never multiplies lines.
    """
    flagged = key_exists(lines, order_refs.select("order_ref"), "order_ref", "__known_order")
    flagged = key_exists(flagged, products.select("product_id"), "product_id", "__known_product")
    flagged = flagged.withColumn("__known_order", F.coalesce("__known_order", F.lit(False)))
    return validate_rows(flagged, line_rules()).select(*LINE_COLUMNS, "failed_rules", "is_valid")


def fact_rules():
    d = F.col("discount_pct")
    return [
        ("unknown_order", F.col("__order_hit")),
        ("unknown_product", F.col("__known_product")),
        ("bad_quantity", F.col("quantity") != 0),
        ("bad_price", F.col("unit_price") >= 0),
        ("bad_discount", d.isNull() | ((d >= 0) & (d <= 100))),
    ]


def checked_fact_lines(lines: DataFrame, eur_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines joined to their loaded order and product, with rule names.

    ``eur_orders`` is the loaded order table with its euro rate (one row per
    order_ref), so the join never multiplies lines.
    """
    cur = current_lines(lines)
    orders = eur_orders.select(
        F.col("order_ref").alias("__oref"),
        "currency",
        "order_date",
        "rate",
        *ORDER_ATTRIBUTES,
        F.lit(True).alias("__order_hit"),
    )
    j = cur.join(orders, cur["order_ref"] == F.col("__oref"), "left").drop("__oref")
    j = j.withColumn("__order_hit", F.coalesce("__order_hit", F.lit(False)))
    cat = products.select(
        F.col("product_id").alias("__pid"), "category", F.lit(True).alias("__known_product")
    )
    j = j.join(cat, j["product_id"] == F.col("__pid"), "left").drop("__pid")
    j = j.withColumn("__known_product", F.coalesce("__known_product", F.lit(False)))
    return validate_rows(j, fact_rules())


def fact_from_checked(checked: DataFrame) -> DataFrame:
    """The valid lines, priced, with the country and account of their order."""
    valid = checked.where("is_valid").withColumn("net_amount", net_amount())
    valid = valid.withColumn(
        "net_amount_eur", round_half_up(F.col("net_amount") * F.col("rate"), 2, "decimal(20,2)")
    )
    return valid.select(*FACT_COLUMNS, *ORDER_ATTRIBUTES)


def line_fact_from(spark: SparkSession, folder: str) -> DataFrame:
    """The order line fact with the country and account of each line's order (no writes)."""
    checked = checked_fact_lines(
        read_table(spark, folder, "order_line_feed"),
        eur_orders_from(spark, folder),
        read_table(spark, folder, "products"),
    )
    return fact_from_checked(checked)


# ---------------------------------------------------------------- jobs


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order line with the names of the line rules it breaks."""
    return check_lines(
        read_table(spark, folder, "order_line_feed"),
        read_table(spark, folder, "order_feed"),
        read_table(spark, folder, "products"),
    )


def order_line_net_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines that can be priced, with their net amount in order currency."""
    lines = read_table(spark, folder, "order_line_feed")
    return lines.where(priceable()).select(*LINE_COLUMNS, net_amount().alias("net_amount"))


def load_order_lines_fact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build and write the order line fact, partitioned by order date.

    Rejected lines go to a quarantine table beside it with their rule names.
    The checked lines are materialised once (``cut_lineage``) so the fact and the
    rejects come from the same computation.  Returns the written fact.
    """
    target = target or new_output_dir(spark, "order_line_fact")
    checked = checked_fact_lines(
        read_table(spark, folder, "order_line_feed"),
        eur_orders_from(spark, folder),
        read_table(spark, folder, "products"),
    )
    checked = cut_lineage(checked)
    fact = fact_from_checked(checked)
    rebalanced_by(fact, "order_date").write.mode("overwrite").partitionBy("order_date").parquet(f"{target}/fact")
    rejects = checked.where(~F.col("is_valid")).select(*LINE_COLUMNS, "failed_rules")
    rejects.write.mode("overwrite").parquet(f"{target}/rejects")
    return spark.read.parquet(f"{target}/fact").select(*FACT_COLUMNS)


def unpivot_line_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric line measures in long form, one row per line and measure, nulls kept."""
    lines = read_table(spark, folder, "order_line_feed").select(
        "order_ref",
        "line_no",
        "extracted_at",
        F.col("quantity").cast("double").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("discount_pct").cast("double").alias("discount_pct"),
    )
    return lines.unpivot(
        ["order_ref", "line_no", "extracted_at"],
        ["quantity", "unit_price", "discount_pct"],
        "measure",
        "value",
    )


def enrich_lines_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line with catalog attributes; defaults for missing or unknown products."""
    lines = read_table(spark, folder, "order_line_feed")
    products = read_table(spark, folder, "products")
    out = lookup_dimension(
        lines,
        products,
        "product_id",
        ["sku", "product_name", "category", "brand"],
        defaults={
            "product_name": F.lit("unknown product"),
            "category": F.lit("unknown"),
            "sku": F.lit(None).cast("string"),
            "brand": F.lit(None).cast("string"),
        },
    )
    return out.select(*LINE_COLUMNS, "sku", "product_name", "category", "brand")


def nest_order_lines_json(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines of each order as one JSON array sorted by line number.

    ``collect_list`` runs per order after a shuffle on order_ref; an order's
    lines are few, so no group approaches task memory.
    """
    cur = current_lines(read_table(spark, folder, "order_line_feed"))
    item = F.struct(
        "line_no",
        "product_id",
        "quantity",
        F.col("unit_price").cast("double").alias("unit_price"),
        "discount_pct",
    )
    grouped = cur.groupBy("order_ref").agg(
        F.count(F.lit(1)).alias("line_count"), F.array_sort(F.collect_list(item)).alias("__items")
    )
    return grouped.select("order_ref", "line_count", F.to_json("__items").alias("lines_json"))


def order_line_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Header and line row counts per order_ref, labelled both, header_only or lines_only.

    Each side is aggregated to one row per order_ref before the full outer
    join, so the join is one-to-one.
    """
    h = read_table(spark, folder, "order_feed").groupBy("order_ref").agg(F.count(F.lit(1)).alias("header_rows"))
    li = read_table(spark, folder, "order_line_feed").groupBy("order_ref").agg(
        F.count(F.lit(1)).alias("line_rows")
    )
    j = h.join(li, "order_ref", "full")
    return j.select(
        "order_ref",
        F.coalesce("header_rows", F.lit(0)).alias("header_rows"),
        F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
        F.when(F.col("header_rows").isNotNull() & F.col("line_rows").isNotNull(), "both")
        .when(F.col("header_rows").isNotNull(), "header_only")
        .otherwise("lines_only")
        .alias("coverage"),
    )


def order_total_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded orders whose total differs by more than 0.05 from their priced lines."""
    orders = orders_from(spark, folder).select("order_ref", "total_amount")
    cur = current_lines(read_table(spark, folder, "order_line_feed")).where(priceable())
    totals = cur.groupBy("order_ref").agg(F.sum(net_amount()).alias("lines_total"))
    j = orders.join(totals, "order_ref", "left")
    diff = (F.col("total_amount") - F.col("lines_total")).cast("decimal(30,2)")
    return j.where(F.col("lines_total").isNull() | (F.abs(diff) > F.lit(0.05))).select(
        "order_ref",
        "total_amount",
        F.col("lines_total").cast("decimal(30,2)").alias("lines_total"),
        diff.alias("difference"),
    )


def revenue_rollup_country_category(spark: SparkSession, folder: str) -> DataFrame:
    """Euro revenue by ship country and category, with country subtotals and a grand total.

    One ``rollup`` (an Expand plus one partial/final aggregation); the level
    marker is ``grouping_id``, so a null category group is told apart from
    a subtotal.
    """
    f = line_fact_from(spark, folder)
    r = f.rollup("ship_country", "category").agg(
        F.grouping_id().alias("level"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("net_amount_eur").cast("decimal(30,2)").alias("revenue_eur"),
    )
    return r.select(
        "ship_country", "category", F.col("level").cast("int").alias("level"), "lines", "units", "revenue_eur"
    )


def top_products_per_category(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units in each category.

    Units are summed per (category, product) first, so the ranking window sees
    one row per product; the best seller's many lines are reduced map-side.
    """
    f = line_fact_from(spark, folder)
    per = f.groupBy("category", "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("net_amount_eur").cast("decimal(30,2)").alias("revenue_eur"),
    )
    w = Window.partitionBy("category").orderBy(F.col("units").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("category", "rank", "product_id", "units", "revenue_eur")


def daily_revenue_mart(fact: DataFrame) -> DataFrame:
    return fact.groupBy("order_date", "ship_country", "category").agg(
        F.count_distinct("order_ref").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum("net_amount_eur").cast("decimal(30,2)").alias("revenue_eur"),
        F.count_if(F.col("net_amount_eur").isNull()).alias("lines_without_rate"),
        F.max("net_amount_eur").alias("max_line_eur"),
    )


def build_daily_revenue_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Daily revenue mart by ship country and category, written partitioned by date."""
    target = target or new_output_dir(spark, "daily_revenue_mart")
    mart = daily_revenue_mart(line_fact_from(spark, folder))
    rebalanced_by(mart, "order_date").write.mode("overwrite").partitionBy("order_date").parquet(target)
    return spark.read.parquet(target).select(
        "order_date",
        "ship_country",
        "category",
        "orders",
        "lines",
        "units",
        "revenue_eur",
        "lines_without_rate",
        "max_line_eur",
    )


UNKNOWN_KEY = "unknown"


def surrogate_key(*cols) -> Column:
    """Stable surrogate key: SHA-256 of the natural key's JSON text.

    Equal natural keys give equal keys in every run and on every executor,
    with no sequence to coordinate; distinct keys collide with negligible
    probability.
    """
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def build_order_star(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Split loaded orders and lines into account, product and date dimensions and a fact.

    Dimensions and fact are written under ``target``; the fact is returned.
    """
    target = target or new_output_dir(spark, "order_star")
    fact = cut_lineage(line_fact_from(spark, folder))
    write_star_dimensions(fact, read_table(spark, folder, "account_snapshots"), read_table(spark, folder, "products"), target)
    star_fact(fact).write.mode("overwrite").parquet(f"{target}/fact_order_line")
    return spark.read.parquet(f"{target}/fact_order_line")


def account_key() -> Column:
    return F.when(F.col("account_id").isNull(), F.lit(UNKNOWN_KEY)).otherwise(surrogate_key(F.col("account_id")))


def date_key() -> Column:
    return (F.year("order_date") * 10000 + F.month("order_date") * 100 + F.dayofmonth("order_date")).cast("int")


def star_fact(fact: DataFrame, *kept: str) -> DataFrame:
    """The lines of a line fact by the keys of their dimensions; ``kept`` names further columns to keep."""
    return fact.select(
        "order_ref",
        "line_no",
        account_key().alias("account_key"),
        surrogate_key(F.col("product_id")).alias("product_key"),
        date_key().alias("date_key"),
        "quantity",
        "net_amount",
        "net_amount_eur",
        *kept,
    )


def write_star_dimensions(fact: DataFrame, snaps: DataFrame, products: DataFrame, target: str) -> None:
    """Write the accounts, products and dates that a line fact refers to under ``target``.

    Each dimension reads one column of the fact.
    """
    latest = snaps.groupBy("account_id").agg(
        F.max_by(F.struct(*[c for c in snaps.columns]), F.struct("snapshot_date", "updated_at")).alias("s")
    )
    ids = fact.select("account_id").distinct()
    accounts = ids.join(latest, "account_id", "left").select(
        account_key().alias("account_key"),
        "account_id",
        F.col("s.email").alias("email"),
        F.col("s.country_code").alias("country_code"),
        F.col("s.segment").alias("segment"),
        F.col("s.snapshot_date").alias("snapshot_date"),
    )
    pdim = (
        fact.select("product_id")
        .distinct()
        .join(products, "product_id", "left")
        .select(surrogate_key(F.col("product_id")).alias("product_key"), "product_id", "sku", "product_name", "category", "brand")
    )
    ddim = fact.select("order_date").distinct().select(
        date_key().alias("date_key"),
        "order_date",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.dayofmonth("order_date").alias("day"),
    )
    accounts.write.mode("overwrite").parquet(f"{target}/dim_account")
    pdim.write.mode("overwrite").parquet(f"{target}/dim_product")
    ddim.write.mode("overwrite").parquet(f"{target}/dim_date")


# Expected-result SQL (DuckDB, tables as views under their names) for the line jobs
# above; the tests compare each job with its statement.
HEADER_LINE_COVERAGE_SQL = """
WITH h AS (SELECT order_ref, count(*) AS header_rows FROM order_feed GROUP BY 1),
     l AS (SELECT order_ref, count(*) AS line_rows FROM order_line_feed GROUP BY 1)
SELECT coalesce(h.order_ref, l.order_ref) AS order_ref,
       coalesce(header_rows, 0) AS header_rows,
       coalesce(line_rows, 0) AS line_rows,
       CASE WHEN h.order_ref IS NULL THEN 'lines_only'
            WHEN l.order_ref IS NULL THEN 'header_only' ELSE 'both' END AS coverage
FROM h FULL OUTER JOIN l ON h.order_ref = l.order_ref
"""

LINE_MEASURES_LONG_SQL = """
SELECT order_ref, line_no, extracted_at, 'quantity' AS measure, CAST(quantity AS DOUBLE) AS value FROM order_line_feed
UNION ALL
SELECT order_ref, line_no, extracted_at, 'unit_price', CAST(unit_price AS DOUBLE) FROM order_line_feed
UNION ALL
SELECT order_ref, line_no, extracted_at, 'discount_pct', CAST(discount_pct AS DOUBLE) FROM order_line_feed
"""
