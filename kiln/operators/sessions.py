"""Gap-based sessions that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(time)`` puts every row of a key in
one task; a monitoring device that sends a third of all events would then
be sorted by a single core.  Here the per-row windows run per ``(key, UTC
day)`` instead, and only a one-row-per-key-and-day summary is ordered per
key to carry sessions across midnight.  A hot key is therefore spread over
as many tasks as it has days, and the per-key pass sees only its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions import utc_date


def assign_sessions(df: DataFrame, key: str, time: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` and ``session_index`` to every row of ``df``.

    Rows of a key are taken in ``time`` order; the first row starts a session
    and so does every row at least ``gap_seconds`` after the previous one
    (equal times never split).  ``session_start`` is the time of the
    session's first row and ``session_index`` counts sessions 1, 2, ... per
    key.  Rows with a null key or time are dropped.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    base = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("__day", utc_date(time))

    day_w = Window.partitionBy(key, "__day").orderBy(time)
    prev = F.lag(time).over(day_w)
    rows = base.withColumn("__inner_start", prev.isNotNull() & ((F.unix_micros(time) - F.unix_micros(prev)) >= gap))
    rows = rows.withColumn("__first_of_day", prev.isNull())

    # One row per key and day: its first and last time, sessions that start
    # strictly inside the day and the last of those starts.
    days = rows.groupBy(key, "__day").agg(
        F.min(time).alias("__first_t"),
        F.max(time).alias("__last_t"),
        F.count_if("__inner_start").alias("__inner_starts"),
        F.max(F.when(F.col("__inner_start"), F.col(time))).alias("__last_inner_start"),
    )
    key_w = Window.partitionBy(key).orderBy("__day")
    prev_last = F.lag("__last_t").over(key_w)
    days = days.withColumn(
        "__day_starts_new",
        prev_last.isNull() | ((F.unix_micros("__first_t") - F.unix_micros(prev_last)) >= gap),
    )
    days = days.withColumn(
        "__starts", F.col("__inner_starts") + F.col("__day_starts_new").cast("long")
    ).withColumn(
        "__open_at_end",
        F.coalesce("__last_inner_start", F.when(F.col("__day_starts_new"), F.col("__first_t"))),
    )
    before = key_w.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        key,
        "__day",
        "__day_starts_new",
        F.coalesce(F.sum("__starts").over(before), F.lit(0)).alias("__index_before"),
        F.last("__open_at_end", ignorenulls=True).over(before).alias("__inherited_start"),
    )

    joined = rows.join(days, [key, "__day"], "inner")
    is_start = F.col("__inner_start") | (F.col("__first_of_day") & F.col("__day_starts_new"))
    joined = joined.withColumn("__is_start", is_start)
    # A range frame takes rows with an equal time together, so the result does
    # not depend on how the two window passes happen to order such ties.
    upto = day_w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.coalesce(
        F.last(F.when(F.col("__is_start"), F.col(time)), ignorenulls=True).over(upto),
        F.col("__inherited_start"),
    )
    index = F.col("__index_before") + F.sum(F.col("__is_start").cast("long")).over(upto)
    out = joined.withColumn("session_start", start).withColumn("session_index", index.cast("int"))
    return out.drop(
        "__day",
        "__inner_start",
        "__first_of_day",
        "__day_starts_new",
        "__index_before",
        "__inherited_start",
        "__is_start",
    )
