"""Lookups against large tables of versions or intervals, where some keys hold a large share of the rows.

``kiln.operators.lookups`` has the forms for small tables, which need no stored stage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import cut_lineage


def lookup_latest(
    facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time: str, values: Sequence[str]
) -> DataFrame:
    """Add ``version_time`` and ``values`` of the latest version at or before each fact's time.

    Facts and versions are sorted together and cut into ranges of like size, so
    one key's rows may fill many tasks.  Inside a range each fact takes the last
    version before it.  A border splits one key at most; that key's last version
    is carried across.  Facts without a version, a key or a time get nulls, and
    no fact is lost or repeated.  ``versions`` has one row for each key and time.
    """
    found = F.struct(version_time, *values).alias("__version")
    dated = versions.where(F.col(key).isNotNull() & F.col(version_time).isNotNull())
    known = dated.select(key, F.col(version_time).alias("__time"), F.lit(False).alias("__fact"), found)
    asked = facts.withColumn("__time", F.col(fact_time)).withColumn("__fact", F.lit(True))
    rows = asked.unionByName(known, allowMissingColumns=True).repartitionByRange(key, "__time", "__fact")
    ranged = cut_lineage(rows.withColumn("__range", F.spark_partition_id()))

    # One row for each key and range; after the filter, one for each border inside a key.
    newest = F.max_by("__version", F.when(~F.col("__fact"), F.col("__time"))).alias("__newest")
    earlier = Window.partitionBy(key).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(key, "__range").agg(newest).withColumn("__carried", F.last("__newest", ignorenulls=True).over(earlier))
    carried = carried.where(F.col("__carried").isNotNull()).drop("__newest")

    inside = Window.partitionBy("__range", key).orderBy("__time", "__fact").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("__version", F.last("__version", ignorenulls=True).over(inside)).where("__fact")
    placed = placed.join(F.broadcast(carried), ["__range", key], "left")
    version = F.coalesce("__version", "__carried")
    added = [version_time, *values]
    return placed.select(*(name for name in facts.columns if name not in added), *(version[name].alias(name) for name in added))


def lookup_intervals(facts: DataFrame, intervals: DataFrame, value: str, low: str, high: str) -> DataFrame:
    """Join each fact with every interval ``low <= value < high``; a null bound is open, and intervals may overlap.

    Each interval lies in bins about as wide as itself, so it lies in two or three,
    and a fact looks into one bin of each width in use.  Both sides then meet in
    an equality join.  Facts that no interval holds do not appear.  The two
    tables share no column name; all columns are numeric where compared.
    """
    lows, highs = F.col(low).cast("double"), F.col(high).cast("double")
    some = intervals.where(F.col(low).isNull() | F.col(high).isNull() | (F.col(low) < F.col(high)))
    ends = some.agg(F.least(F.min(lows), F.min(highs)), F.greatest(F.max(lows), F.max(highs))).first()
    # Beyond the outermost bounds nothing changes, so open ends and far values are drawn in to just outside them.
    first, last = (0.0, 0.0) if ends[0] is None else ends
    margin = max(1.0, abs(first), abs(last)) * 1e-9
    first, last = first - margin, last + margin
    finest = math.ceil(math.log2(max(abs(first), abs(last)))) - 50

    def bin_of(number: Column, width: Column) -> Column:
        return F.floor(number / F.pow(F.lit(2.0), width)).cast("long")

    start, end = F.coalesce(lows, F.lit(first)), F.coalesce(highs, F.lit(last))
    width = F.greatest(F.ceil(F.log2(end - start)), F.lit(finest)).cast("int")
    binned = some.withColumn("__width", F.coalesce(width, F.lit(finest)))
    widths = [row[0] for row in binned.select("__width").distinct().collect()]
    binned = binned.withColumn("__bin", F.explode(F.sequence(bin_of(start, F.col("__width")), bin_of(end, F.col("__width")))))

    near = F.least(F.greatest(F.col(value).cast("double"), F.lit(first)), F.lit(last))
    asked = facts.where(F.col(value).isNotNull()).withColumn("__width", F.explode(F.array(*map(F.lit, widths)).cast("array<int>")))
    met = asked.withColumn("__bin", bin_of(near, F.col("__width"))).join(binned, ["__width", "__bin"])
    holds = (F.col(low).isNull() | (F.col(value) >= F.col(low))) & (F.col(high).isNull() | (F.col(value) < F.col(high)))
    return met.where(holds).drop("__width", "__bin")
