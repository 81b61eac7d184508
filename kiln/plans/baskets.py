"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans.lines import line_fact_from
from kiln.session import cut_lineage


def pairs_in_common(baskets: DataFrame, basket: str, item: str) -> DataFrame:
    """``(a, b, both, n_a, n_b, lift)`` for every pair of items, ``a < b``, that share a basket.

    ``lift`` is how many times more often the two meet than if each were put
    into baskets by chance.  Repeated rows count once.  Items meet
    only inside their own basket, and pairs are counted before they are
    shuffled, so a best seller's pairs lie in no single task.
    """
    # Stored by basket, so that each pair's two sides and the totals are read, not computed again.
    rows = cut_lineage(baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct())
    n = rows.agg(F.count_distinct("basket")).first()[0]
    sizes = rows.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    one, other = (rows.select("basket", F.col("item").alias(name)) for name in "ab")
    pairs = one.join(other, "basket").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    for name in "ab":
        pairs = pairs.join(sizes.select(F.col("item").alias(name), F.col("n").alias(f"n_{name}")), name)
    lift = F.col("both").cast("double") * F.lit(n) / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("a", "b", "both", "n_a", "n_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that were ordered together, with the orders of both, of each, and their lift."""
    bought = line_fact_from(spark, folder).where("quantity > 0")
    return pairs_in_common(bought, "order_ref", "product_id").select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("both").alias("orders_both"),
        F.col("n_a").alias("orders_a"),
        F.col("n_b").alias("orders_b"),
        "lift",
    )
