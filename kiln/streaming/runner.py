"""Starting streams, running them to the end of the landed input, and the
per-table ledger that makes ``foreachBatch`` sinks idempotent.

``foreachBatch`` is at-least-once: after a failure Spark may call it again
with the same batch id.  Sinks here either overwrite a folder named by the
batch id, or check the ledger before applying a batch, so a repeated call
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files that land in ``path`` with a declared ``schema``.

    Files are taken oldest first (by modification time); each file is read
    once, and the checkpoint remembers which ones were.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; return the finished query."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    query = w.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def final_watermark(query: StreamingQuery):
    """The event-time watermark after the last batch, as a string, or None."""
    progress = query.lastProgress or {}
    wm = (progress.get("eventTime") or {}).get("watermark")
    if wm is None:
        for p in reversed(query.recentProgress or []):
            wm = (p.get("eventTime") or {}).get("watermark")
            if wm is not None:
                break
    return wm


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


class Ledger:
    """Batches already applied to a table, with one small record each.

    Each applied batch writes ``<folder>/batch_id=<id>`` after its data; a
    batch whose record exists is skipped when Spark delivers it again.
    Reading the folder gives ``batch_id`` as a partition column.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/batch_id={batch_id}"

    def applied(self, batch_id: int) -> bool:
        return _exists(self.spark, f"{self.path(batch_id)}/_SUCCESS")

    def mark(self, batch_id: int, record: DataFrame) -> None:
        record.coalesce(1).write.mode("overwrite").parquet(self.path(batch_id))

    def records(self) -> DataFrame | None:
        if not _exists(self.spark, self.folder):
            return None
        return self.spark.read.parquet(self.folder)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system."""
    return _exists(spark, path)


def part_folders(spark: SparkSession, path: str, column: str, least: str) -> list[str]:
    """Folders ``column=value`` of the table at ``path`` whose value is ``least`` or sorts after it as text."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return [f"{path}/{name}" for name in sorted(names) if name.startswith(f"{column}=") and name >= f"{column}={least}"]


def once_per_batch(ledger: Ledger, apply: Callable[[DataFrame, int], DataFrame]):
    """Wrap ``apply(batch, id) -> record`` so an applied batch id is skipped."""

    def run(batch: DataFrame, batch_id: int) -> None:
        if ledger.applied(batch_id):
            return
        record = apply(batch, batch_id)
        ledger.mark(batch_id, record)

    return run
