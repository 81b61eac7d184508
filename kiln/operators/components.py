"""Connected components of a large undirected graph with DataFrame joins.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is
a grouped minimum plus a join on the edge list, so no node's neighbour list
is ever collected into one row and a node of very high degree is handled by
partial aggregation.  The rounds stop when every edge points from a node to
its component's least node; the number of rounds grows with the logarithm
of the component size, not with the length of the longest chain.  Each
round's edges are checkpointed, so lineage stays short and a lost executor
only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the least node of u's neighbourhood."""
    both = _both_ways(edges)
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    larger = both.where(F.col("v") > F.col("u")).join(least, "u")
    return larger.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the least of them."""
    both = _both_ways(edges)
    smaller = both.where(F.col("v") <= F.col("u"))
    least = smaller.groupBy("u").agg(F.min("v").alias("m"))
    linked = smaller.join(least, "u").select(F.col("v").alias("u"), "m")
    linked = linked.unionByName(least.select("u", "m"))
    return linked.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every source has one target and no target is a source (all stars)."""
    parents = edges.select(F.col("v").alias("u")).distinct()
    if edges.select("u").join(parents, "u", "left_semi").limit(1).count() > 0:
        return False
    return edges.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(1).count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the undirected graph ``edges(u, v)`` to its component.

    ``u`` and ``v`` must be of one orderable type; self-loops give isolated
    nodes.  Returns ``(node, component)`` where ``component`` is the least
    node of the component, one row per node.
    """
    e = edges.where(F.col("u").isNotNull() & F.col("v").isNotNull()).select("u", "v").distinct()
    nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct()
    e = e.where(F.col("u") != F.col("v"))
    e = cut_lineage(e.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    while not _is_star_forest(e):
        e = cut_lineage(_small_star(_large_star(e)))
    # Every edge now points from a node to its component's least node.
    labels = e.groupBy("u").agg(F.min("v").alias("component"))
    out = nodes.join(labels, nodes["node"] == labels["u"], "left")
    return out.select("node", F.coalesce("component", "node").alias("component"))
