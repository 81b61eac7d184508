"""Running totals and short moving averages per key that stay balanced when
one key is very hot.

``Window.partitionBy(key).orderBy(time)`` sorts all rows of a key in one
task.  Here rows are windowed per ``(key, UTC day)``; a per-key pass over the
small one-row-per-day summary supplies what each day needs from earlier
days: the count and sum before it and the last two values before it.  A key
holding a third of all rows is spread over as many tasks as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions import utc_date


def running_metrics(
    df: DataFrame, key: str, order: Sequence[str], time: str, value: str, sum_type: str = "decimal(30,2)"
) -> DataFrame:
    """Add ``seq``, ``running_sum`` and ``moving_avg3`` to each row of ``df``.

    Rows of a key are taken in ``order`` (whose first column is the instant
    ``time``; the columns must make the order total).  ``seq`` numbers them
    1, 2, ...; ``running_sum`` adds ``value`` over this and all earlier rows,
    skipping nulls (null while all are null); ``moving_avg3`` averages the
    non-null values of this row and the two before it (null if none).
    Rows with a null key or time are dropped.
    """
    base = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("__day", utc_date(time))
    day_w = Window.partitionBy(key, "__day").orderBy(*order)
    upto = day_w.rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        base.withColumn("__rn", F.row_number().over(day_w))
        .withColumn("__p1", F.lag(value, 1).over(day_w))
        .withColumn("__p2", F.lag(value, 2).over(day_w))
        .withColumn("__rsum", F.sum(value).over(upto))
        .withColumn("__rnn", F.count(value).over(upto))
    )

    # One row per key and day: counts, sum and the day's last two values.  A
    # key's days are few (one per active day), so the per-key pass is small.
    at = F.struct(*order)
    days = rows.groupBy(key, "__day").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(value).alias("__s"),
        F.count(value).alias("__nn"),
        F.max_by(value, at).alias("__last"),
        F.max_by("__p1", at).alias("__second"),
    )
    key_w = Window.partitionBy(key).orderBy("__day")
    before = key_w.rowsBetween(Window.unboundedPreceding, -1)
    # Where the day before has one row only, the second value is that of the day before it.
    second = F.when(F.lag("__n").over(key_w) >= 2, F.lag("__second").over(key_w)).otherwise(F.lag("__last", 2).over(key_w))
    days = days.select(
        key,
        "__day",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__n_before"),
        F.sum("__s").over(before).alias("__s_before"),
        F.coalesce(F.sum("__nn").over(before), F.lit(0)).alias("__nn_before"),
        F.lag("__last").over(key_w).alias("__last1"),
        second.alias("__last2"),
    )
    j = rows.join(days, [key, "__day"], "inner")
    last1, last2 = F.col("__last1"), F.col("__last2")
    prev1 = F.when(F.col("__rn") >= 2, F.col("__p1")).otherwise(last1)
    prev2 = (
        F.when(F.col("__rn") >= 3, F.col("__p2")).when(F.col("__rn") == 2, last1).otherwise(last2)
    )
    window3 = [F.col(value), prev1, prev2]
    nn3 = sum((c.isNotNull().cast("int") for c in window3), F.lit(0))
    s3 = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in window3), F.lit(0.0))
    any_before = (F.col("__nn_before") + F.col("__rnn")) > 0
    running = F.coalesce(F.col("__s_before"), F.lit(0)) + F.coalesce(F.col("__rsum"), F.lit(0))
    out = j.select(
        *df.columns,
        (F.col("__n_before") + F.col("__rn")).cast("int").alias("seq"),
        F.when(any_before, running).cast(sum_type).alias("running_sum"),
        F.when(nn3 > 0, s3 / nn3).alias("moving_avg3"),
    )
    return out
