"""Tables stored in parts that are replaced one by one.

Replacing some parts writes only those, into a new folder, and then a list of
the folders that hold each part.  Readers go by the newest list.  So they see a
part's old or new rows but never both, and a replacement that breaks off changes
nothing.  A part is a value of one column, such as a day or a bucket of keys; the
list has a row for each, and one more for each load appended to it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import rebalanced_by
from kiln.streaming.runner import Ledger, exists


class PartTable:
    """The table at ``path``, whose parts are the values of the column ``part``."""

    def __init__(self, spark: SparkSession, path: str, part: str):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part
        self._lists = Ledger(spark, f"{self.path}/_lists")

    def version(self) -> int | None:
        """Number of the newest list, None before the first."""
        lists = self._lists.records()
        return None if lists is None else lists.agg(F.max("batch_id")).first()[0]

    def applied(self, version: int) -> bool:
        return self._lists.applied(version)

    def places(self) -> tuple[dict[str, list[int]], str | None]:
        """The versions that hold each part's rows, oldest first, and the note stored with the newest list."""
        last = self.version()
        if last is None:
            return {}, None
        rows = self.spark.read.parquet(self._lists.path(last)).collect()
        held: dict[str, list[int]] = {}
        for row in sorted((row for row in rows if row["part"] is not None), key=lambda row: row["version"]):
            held.setdefault(row["part"], []).append(row["version"])
        return held, rows[0]["note"]

    def folders(self) -> tuple[dict[str, int], str | None]:
        """The version that wrote to each part last, and the note stored with the newest list."""
        held, note = self.places()
        return {part: versions[-1] for part, versions in held.items()}, note

    def read(self, parts: Iterable | None = None) -> DataFrame | None:
        """The current rows, of the named parts only if given; None if there are none."""
        held, _ = self.places()
        wanted = held if parts is None else {str(p) for p in parts} & held.keys()
        paths = [f"{self.path}/version={version}/{self.part}={p}" for p in sorted(wanted) for version in held[p]]
        return self.spark.read.option("basePath", self.path).parquet(*paths).drop("version") if paths else None

    def replace(
        self,
        rows: DataFrame,
        version: int | None = None,
        note: str | None = None,
        arranged: bool = False,
        emptied: Iterable = (),
    ) -> None:
        """Replace every part that ``rows`` hold rows of; the other parts keep their files.

        Parts named in ``emptied`` are replaced too, also where ``rows`` hold none of them.

        A ``version`` that has been applied before is skipped, so a load that
        runs again changes nothing.  Rows that are ``arranged`` are written as
        they lie: one file for each task and part.
        """
        rows = rows if arranged else rebalanced_by(rows, self.part)
        self._store(rows, version, note, {}, {str(part) for part in emptied})

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Add ``rows`` to their parts, in files of their own: one for each task and part.  The note stays."""
        held, note = self.places()
        self._store(rows, version, note, held)

    def _store(
        self,
        rows: DataFrame,
        version: int | None,
        note: str | None,
        kept: dict[str, list[int]],
        emptied: set[str] = frozenset(),
    ) -> None:
        """Write ``rows`` as ``version``; the parts they are in then hold them after the versions in ``kept``."""
        last = self.version()
        version = version if version is not None else (0 if last is None else last + 1)
        if self.applied(version):
            return
        folder = f"{self.path}/version={version}"
        rows.write.mode("overwrite").partitionBy(self.part).parquet(folder)
        held = {part: versions for part, versions in self.places()[0].items() if part not in emptied}
        if exists(self.spark, folder):
            written = self.spark.read.option("recursiveFileLookup", "true").schema("none int").parquet(folder).inputFiles()
            named = (re.search(rf"/version={version}/{self.part}=([^/]+)/", file) for file in written)
            held |= {part: [*kept.get(part, []), version] for part in {unquote(found[1]) for found in named if found}}
        listed = [(part, own, note) for part, versions in held.items() for own in versions] or [(None, None, note)]
        self._lists.mark(version, self.spark.createDataFrame(listed, "part string, version long, note string"))
