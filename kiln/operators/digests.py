"""Keep a stored copy of a table current by comparing digests of key ranges.

The copy lies in parts, one for each range of keys, and every row carries the
digest of its range.  A new extract is reduced to one digest a range first.  Only
ranges whose digest differs are read from the copy, compared and replaced.
This pays where changes cluster by key: new keys at the end, old keys at rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.changes import changed_columns
from kiln.session import cut_lineage
from kiln.sources.parts import PartTable

DIGEST = "range_digest"


def rows_digest(columns: Sequence[str]) -> Column:
    """An aggregate that tells two sets of rows apart, repeats included, in whatever order they come."""
    # Hashes pass over nulls, so the places of nulls are hashed too.
    values = [*map(F.col, columns), *(F.col(c).isNull() for c in columns)]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    return F.concat_ws("/", F.count(F.lit(1)), *sums)


def key_range(key: str, width: int) -> Column:
    """The number of the range of ``width`` integer keys that a key lies in."""
    return F.floor(F.col(key) / F.lit(width)).cast("long")


def refresh_copy(copy: PartTable, rows: DataFrame, key: str, width: int) -> DataFrame:
    """Make ``copy`` hold ``rows`` (one row per key), and return what changed.

    Returns ``key, change, changed_columns``: ``inserted``, ``deleted`` or
    ``updated``, with the names of updated columns in their order.  Rows that
    stay as they are do not appear.  ``width`` is fixed by the first refresh;
    the copy keeps it as its note.
    """
    columns = [c for c in rows.columns if c != key]
    width = int(copy.folders()[1] or width)
    new = rows.withColumn(copy.part, key_range(key, width))
    digests = cut_lineage(new.groupBy(copy.part).agg(rows_digest(rows.columns).alias(DIGEST)))
    stored = copy.read()
    old_digests = digests.limit(0) if stored is None else stored.select(copy.part, DIGEST).distinct()
    both = digests.join(old_digests.withColumnRenamed(DIGEST, "__old"), copy.part, "full")
    # At most one value a part, as in the copy's own list of parts.
    changed = [row[0] for row in both.where(~F.col(DIGEST).eqNullSafe(F.col("__old"))).select(copy.part).collect()]

    new = cut_lineage(new.where(F.col(copy.part).isin(changed)))
    old = copy.read(changed)
    old = new.limit(0) if old is None else old
    after = new.select(key, F.struct(*columns).alias("new"))
    pairs = old.select(key, F.struct(*columns).alias("old")).join(after, key, "full")
    names = changed_columns("old", "new", columns)
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").otherwise("updated")
    updated = F.when(change == "updated", names).otherwise(F.array().cast("array<string>"))
    moves = pairs.select(key, change.alias("change"), updated.alias("changed_columns"))
    # Stored before the copy changes, as it compares with the old rows.
    moves = cut_lineage(moves.where("change != 'updated' or size(changed_columns) > 0"))
    if changed:
        # One row a part, no more than the copy's list of parts.
        copy.replace(new.join(F.broadcast(digests), copy.part), note=str(width), emptied=changed)
    return moves
