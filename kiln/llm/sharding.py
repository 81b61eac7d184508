"""Shards of near-equal size through a fixed set of virtual slots.

Records hash into thousands of slots that never change.  Only the small map
from slots to shards does: it is dealt by the bytes in each slot, stored with a
version, and edited when shards are added, so a rebalance moves whole slots and
leaves every other record where it is.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.session import cut_lineage

SLOTS = 4096


def place_in_slots(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = SLOTS
) -> DataFrame:
    """``(id, size, text_crc32, slot_id)`` for every row.

    ``size`` is the text's UTF-8 bytes plus one for the record's end; a null
    text is empty.  The slot depends on the id alone, or on the text where the
    id is null, so rows without ids spread as well.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.when(F.col(id_column).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(F.col(id_column).cast("string")))
    return docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(key, F.lit(slots)).cast("int").alias("slot_id"),
    )


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of each slot in use; one row per slot, however many records there are."""
    return records.groupBy("slot_id").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def deal_slots(sizes: DataFrame, shards: int) -> DataFrame:
    """A map ``(slot_id, shard)``: the largest slots first, each to the shard with the fewest bytes so far."""

    def give(state: Column, slot: Column) -> Column:
        least = (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int")
        loads = F.transform(state["loads"], lambda load, i: load + F.when(i == least, slot["bytes"]).otherwise(0))
        return F.struct(loads.alias("loads"), F.concat(state["given"], F.array(least)).alias("given"))

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("given")
    )
    queue = sizes.agg(F.sort_array(F.collect_list(F.struct("bytes", "slot_id")), asc=False).alias("queue"))
    dealt = queue.select("queue", F.aggregate("queue", start, give)["given"].alias("given"))
    return dealt.select(F.explode(F.arrays_zip("queue", "given")).alias("slot")).select(
        F.col("slot.queue.slot_id").alias("slot_id"), F.col("slot.given").alias("shard")
    )


def add_shard(slot_map: DataFrame, sizes: DataFrame) -> DataFrame:
    """The map with one more shard.

    Every shard gives up slots until it is down to the new average.  Slots
    move to the new shard only, never between the old ones.
    """
    held = slot_map.join(sizes, "slot_id").withColumn("new_shard", F.max("shard").over(Window.partitionBy()) + 1)
    share = F.sum("bytes").over(Window.partitionBy()) / (F.col("new_shard") + 1)
    surplus = F.sum("bytes").over(Window.partitionBy("shard")) - share
    order = Window.partitionBy("shard").orderBy("bytes", "slot_id").rowsBetween(Window.unboundedPreceding, 0)
    moves = F.sum("bytes").over(order) <= surplus
    return held.select(
        "slot_id",
        F.when(moves, F.col("new_shard")).otherwise(F.col("shard")).cast("int").alias("shard"),
    )


def publish_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store one version of the map beside the earlier ones.  A version is never replaced."""
    slot_map.select("slot_id", "shard").coalesce(1).write.parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of the map: ``slot_id, shard``."""
    return spark.read.schema("slot_id int, shard int").parquet(f"{path}/version={version}")


def shard_documents(
    docs: DataFrame,
    map_path: str,
    shards: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    slots: int = SLOTS,
) -> DataFrame:
    """Shard and place in the shard of every row, after publishing two versions of the slot map.

    Version 1 deals the slots to ``shards`` shards, version 2 adds one more;
    ``map_path`` must hold neither yet.
    Returns ``id, size, text_crc32, slot_id, shard, position, next_shard``:
    positions count from 0 in each shard without gaps, and ``next_shard`` is
    the shard under version 2.  Rows are numbered slot by slot, so no task
    orders a whole shard.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    records = cut_lineage(place_in_slots(docs, id_column, text_column, slots))
    sizes = cut_lineage(slot_sizes(records))
    publish_map(deal_slots(sizes, shards), map_path, 1)
    publish_map(add_shard(read_map(spark, map_path, 1), sizes), map_path, 2)

    earlier = Window.partitionBy("shard").orderBy("slot_id").rowsBetween(Window.unboundedPreceding, -1)
    grown = read_map(spark, map_path, 2).select("slot_id", F.col("shard").alias("next_shard"))
    places = (
        read_map(spark, map_path, 1)
        .join(sizes, "slot_id")
        .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
        .join(grown, "slot_id")
        .select("slot_id", "shard", "before", "next_shard")
    )
    in_slot = F.row_number().over(Window.partitionBy("slot_id").orderBy("id", "text_crc32"))
    numbered = records.withColumn("in_slot", in_slot)
    return numbered.join(F.broadcast(places), "slot_id").select(
        "id",
        "size",
        "text_crc32",
        "slot_id",
        "shard",
        (F.col("before") + F.col("in_slot") - 1).alias("position"),
        "next_shard",
    )
