"""Lookups that Spark has no dedicated physical operator for: as-of and
range (band) joins, plus defaulted dimension lookups.

Both range-style lookups are rewritten as equi-joins so the planner can use
a hash join (broadcast when AQE measures the small side under
``spark.sql.autoBroadcastJoinThreshold``, sort-merge otherwise) instead of a
nested-loop join:

* as-of: each version's validity interval ``[t_i, t_{i+1})`` is expanded into
  the UTC days it overlaps, and facts join on ``(key, day)`` plus the interval
  test.  Each fact meets only the few intervals of its own day, and exactly one
  of them passes.  The open interval after a key's last version is matched by a
  separate one-row-per-key tail table.
* bands: a small, fixed band table with half-open ``[low, high)`` ranges is
  matched with a CASE expression built from its rows, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions import utc_date


def lookup_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    values: Sequence[str],
) -> DataFrame:
    """Add, to every fact, ``values`` of the latest version with time <= fact time.

    ``versions`` must hold at most one row per ``(key, version_time)``.  Facts
    without such a version (or with a null time or key) get nulls; the row count
    of ``facts`` never changes.  ``version_time`` is added as ``<version_time>``
    column of the matched version.
    """
    w = Window.partitionBy(key).orderBy(version_time)
    iv = versions.select(key, version_time, *values).withColumn("__to", F.lead(version_time).over(w))
    first_day = utc_date(version_time)
    last_day = F.coalesce(utc_date("__to"), first_day)
    iv = iv.withColumn("__day", F.explode(F.sequence(first_day, last_day)))

    tail = (
        versions.groupBy(key)
        .agg(F.max_by(F.struct(version_time, *values), F.col(version_time)).alias("__t"))
        .select(F.col(key).alias("__tk"), "__t")
    )

    f = facts.withColumn("__fday", utc_date(fact_time))
    vcols = [version_time, *values]
    matched = f.join(
        iv.select(
            F.col(key).alias("__ik"),
            "__day",
            "__to",
            *[F.col(c).alias(f"__m_{c}") for c in vcols],
        ),
        on=(
            (f[key] == F.col("__ik"))
            & (f["__fday"] == F.col("__day"))
            & (f[fact_time] >= F.col(f"__m_{version_time}"))
            & (F.col("__to").isNull() | (f[fact_time] < F.col("__to")))
        ),
        how="left",
    )
    out = matched.join(tail, on=(matched[key] == F.col("__tk")), how="left")
    use_tail = F.col(f"__m_{version_time}").isNull() & (out[fact_time] >= F.col(f"__t.{version_time}"))
    for c in vcols:
        out = out.withColumn(c, F.when(use_tail, F.col(f"__t.{c}")).otherwise(F.col(f"__m_{c}")))
    drop = ["__fday", "__ik", "__day", "__to", "__tk", "__t"] + [f"__m_{c}" for c in vcols]
    return out.drop(*drop)


def band_of(value: Column, bands: Sequence[tuple[str, float | None, float | None]]) -> Column:
    """Name of the half-open band ``[low, high)`` holding ``value``; null outside all.

    ``bands`` is a short, fixed list of ``(name, low, high)``; a null bound is
    open.  A value equal to a boundary belongs to the higher band.
    """
    out = None
    for name, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= F.lit(low))
        if high is not None:
            cond = cond & (value < F.lit(high))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def lookup_dimension(
    facts: DataFrame,
    dim: DataFrame,
    on: str,
    attributes: Sequence[str],
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Left-join attributes of a unique-keyed dimension; misses get ``defaults``.

    A fact whose key is null or absent from ``dim`` keeps its row and gets the
    default (or null) for each attribute; a found row keeps its own values,
    nulls included.  The row count of ``facts`` never changes because ``dim``
    is keyed uniquely.
    """
    defaults = defaults or {}
    d = dim.select(F.col(on).alias("__dk"), *attributes).withColumn("__hit", F.lit(True))
    out = facts.join(d, facts[on] == F.col("__dk"), "left")
    for a in attributes:
        if a in defaults:
            out = out.withColumn(a, F.when(F.col("__hit"), F.col(a)).otherwise(defaults[a]))
    return out.drop("__dk", "__hit")
