"""Merging small files and arranging rows so that lookups by several columns skip most of a table.

Parquet keeps the least and greatest value of each column in a file and its row
groups.  Sorted by one column, only lookups by that column can skip anything.
Here each column is cut into ranges, and the bits of the range numbers take
turns in one sort key.  Rows near each other in that order are near in every
column, so a lookup by any one of them meets few files.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.session import cut_lineage
from kiln.sources.parts import PartTable

#: Bits of each column's range number: 31 ranges, and one for null.
RANGE_BITS = 5
_SPREAD = 1 << 20


def range_number(rows: DataFrame, column: str, bits: int = RANGE_BITS) -> Column:
    """Number of the range that ``column`` lies in: ranges hold about as many distinct values each, null is 0."""
    values = rows.select(F.col(column).alias("value")).dropna().distinct().repartitionByRange((1 << bits) - 1, "value")
    # One value a range reaches the driver.
    starts = [row["start"] for row in values.groupBy(F.spark_partition_id()).agg(F.min("value").alias("start")).collect()]
    return F.coalesce(sum(((F.col(column) >= F.lit(start)).cast("int") for start in starts), F.lit(0)), F.lit(0))


def interleaved(numbers: Sequence[Column], bits: int = RANGE_BITS) -> Column:
    """One number from the bits of several, the highest of each first."""
    places = [
        F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), bit * len(numbers) + place)
        for bit in range(bits)
        for place, number in enumerate(reversed(numbers))
    ]
    return reduce(Column.bitwiseOR, places)


def count_files(rows: DataFrame, part: str) -> DataFrame:
    """``(part, rows, files, bytes)`` of stored ``rows``; only file footers are read."""
    files = rows.groupBy(part, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    return files.agg(F.count(F.lit(1)).alias("n")).groupBy(part).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")
    )


def arrange(rows: DataFrame, part: str, files: dict, by: Sequence[str]) -> DataFrame:
    """``rows`` with each part cut into its number of ``files``, one a task, and sorted by the columns ``by`` in turn.

    A part's files hold about equally many rows.  Many rows with one value of
    every column are spread over as many files as they need.
    """
    columns = rows.columns
    rows = rows.withColumn("__cell", interleaved([range_number(rows, column) for column in by]))
    starts, tasks = [], 0
    for value, count in files.items():
        starts.append((value, count, tasks))
        tasks += count
    plan = rows.sparkSession.createDataFrame(starts, f"`{part}` {dict(rows.dtypes)[part]}, __files int, __first int")

    in_order = Window.partitionBy(part).orderBy("__cell")
    cells = rows.groupBy(part, "__cell").agg(F.count(F.lit(1)).alias("__n")).select(
        part,
        "__cell",
        "__n",
        (F.sum("__n").over(in_order) - F.col("__n")).alias("__before"),
        F.sum("__n").over(Window.partitionBy(part)).alias("__total"),
    )
    # A row's place depends on its values alone, so a repeated task puts it into the same file.
    share = F.pmod(F.xxhash64(*columns), F.lit(_SPREAD)) / F.lit(_SPREAD)
    place = F.floor((F.col("__before") + share * F.col("__n")) * F.col("__files") / F.col("__total"))
    task = F.col("__first") + F.least(place, F.col("__files") - 1)
    placed = rows.join(cells.join(F.broadcast(plan), part), [part, "__cell"]).withColumn("__task", task.cast("int"))
    return placed.repartitionById(tasks, "__task").sortWithinPartitions(part, "__cell", *by).select(*columns)


def compact(table: PartTable, by: Sequence[str], target_bytes: int) -> DataFrame:
    """Rewrite the parts of ``table`` that have more files than their size needs; return what became of each part.

    Returns ``(part, rows, files_before, files_after)``.  A rewritten part has a
    file for each ``target_bytes`` begun, arranged for lookups by each column of
    ``by``.  It is left alone until rows are appended to it.  Readers see all
    rewritten parts change at once.  Rows without a part stay as they are.
    """
    part = table.part
    before = cut_lineage(count_files(table.read(), part))
    held, note = table.places()
    arranged = set(json.loads(note or "[]"))
    needed = F.greatest(F.ceil(F.col("bytes") / F.lit(target_bytes)), F.lit(1)).cast("int")
    crowded = before.select(part, needed.alias("needed")).where(F.col(part).isNotNull() & (F.col("files") > F.col("needed")))
    due = {row[part]: row["needed"] for row in crowded.collect()}
    due = {value: count for value, count in due.items() if not arranged.issuperset(held[str(value)])}
    if due:
        version = table.version() + 1
        rows = arrange(table.read(due), part, due, by)
        table.replace(rows, version, json.dumps(sorted(arranged | {version})), arranged=True)
    after = count_files(table.read(), part).select(F.col(part).alias("__part"), "rows", F.col("files").alias("files_after"))
    both = before.select(part, F.col("files").alias("files_before")).join(after, F.col(part).eqNullSafe(F.col("__part")))
    return both.select(part, "rows", "files_before", "files_after")
