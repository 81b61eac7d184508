"""The stored event table: appended to as events arrive, compacted for lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.functions import utc_date
from kiln.sources.layout import compact
from kiln.sources.parts import PartTable

#: Columns that events are looked up by.
LOOKUP_COLUMNS = ["anonymous_id", "product_id"]
FILE_BYTES = 128 * 1024 * 1024


def event_table(spark: SparkSession, path: str) -> PartTable:
    """The event table at ``path``, stored by the UTC date of the event."""
    return PartTable(spark, path, "event_date")


def append_events(table: PartTable, events: DataFrame) -> None:
    """Add ``events`` to their days, repeats included."""
    table.append(events.withColumn(table.part, utc_date("event_time")))


def compact_events(table: PartTable, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the small files of each day; a lookup of one device or product then skips most of a large day.

    Returns each day's rows and its number of files before and after.
    """
    return compact(table, LOOKUP_COLUMNS, file_bytes)
