"""Purchases of the devices that met an experiment, next to those that did not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import cut_lineage
from kiln.sources.tables import read_table


def report_experiment_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """For each experiment flag: devices that met it and purchased then or later, and devices that never met it.

    A device converts if its last purchase is not before it first met the flag.
    So two times a device are enough, and redelivered events change nothing.
    """
    events = read_table(spark, folder, "tracking_events")
    purchased = F.max(F.when(F.col("event_type") == "purchase", F.col("event_time")))
    devices = cut_lineage(events.groupBy("anonymous_id").agg(purchased.alias("last_purchase")))
    everyone = devices.agg(F.count(F.lit(1)).alias("devices"), F.count("last_purchase").alias("buyers")).first()

    tagged = events.select("anonymous_id", "event_time", F.explode("tags").alias("flag")).where("flag is not null")
    met = tagged.groupBy("anonymous_id", "flag").agg(F.min("event_time").alias("met_at"))
    flags = met.join(devices, "anonymous_id").groupBy("flag").agg(
        F.count(F.lit(1)).alias("exposed"),
        F.count_if(F.coalesce(F.col("last_purchase") >= F.col("met_at"), F.lit(False))).alias("converted"),
        (F.lit(everyone["devices"]) - F.count(F.lit(1))).alias("others"),
        (F.lit(everyone["buyers"]) - F.count("last_purchase")).alias("others_converted"),
    )

    def rate(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))

    return flags.select(
        "flag",
        "exposed",
        "converted",
        rate("converted", "exposed").alias("conversion_rate"),
        F.col("others").cast("long").alias("others"),
        F.col("others_converted").cast("long").alias("others_converted"),
        rate("others_converted", "others").alias("others_rate"),
    )
