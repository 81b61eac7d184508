"""Copies kept current by digests of key ranges: only changed ranges are compared and written."""

import os
import random

import pytest
from pyspark.sql import functions as F

from kiln.operators.digests import refresh_copy, rows_digest
from kiln.plans import accounts
from kiln.sources.parts import PartTable

TYPES = "k long, a string, b string"


def test_only_changed_ranges_are_replaced(spark, tmp_path):
    chance = random.Random(3)
    copy, held = PartTable(spark, str(tmp_path / "copy"), "part"), {}
    new = {k: (chance.choice("xyz"), None) for k in range(-5, 95)}
    touched = None
    for changes in ({}, {}, {12: None, 13: ("new", "y"), 95: ("x", "x"), 17: (None, "x")}, dict.fromkeys(range(30, 40))):
        new = {k: v for k, v in {**new, **changes}.items() if v is not None}
        before = copy.folders()[0]
        rows = spark.createDataFrame([(k, *v) for k, v in new.items()], TYPES)
        found = {row["k"]: (row["change"], row["changed_columns"]) for row in refresh_copy(copy, rows, "k", 10).collect()}
        wanted = {}
        for k in held.keys() | new.keys():
            if k not in held or k not in new:
                wanted[k] = ("deleted" if k in held else "inserted", [])
            elif held[k] != new[k]:
                wanted[k] = ("updated", [name for name, old, now in zip("ab", held[k], new[k], strict=True) if old != now])
        assert found == wanted
        held = new
        assert {row["k"]: (row["a"], row["b"]) for row in copy.read().collect()} == held
        after = copy.folders()[0]
        touched = {part for part in before.keys() | after.keys() if before.get(part) != after.get(part)}
        assert touched == {str(k // 10) for k in wanted}
    assert touched == {"3"}


def test_digests_tell_nulls_and_repeats_apart(spark):
    groups = [
        [("x", None)],
        [(None, "x")],
        [("x", None)] * 2,
        [("y", None)] * 2,
        [("x", "y"), ("y", "x")],
        [("x", "x"), ("y", "y")],
    ]
    rows = [(n, *row) for n, group in enumerate(groups) for row in group]
    digests = spark.createDataFrame(rows, TYPES).groupBy("k").agg(rows_digest(["a", "b"]).alias("d"))
    assert digests.select("d").distinct().count() == len(groups)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_account_copy_finds_the_changes_of_the_last_extract(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    found = accounts.refresh_account_copy(spark, folder, str(tmp_path / "copy"), ids_per_part=8)
    every = accounts.diff_account_snapshots(spark, folder).where("change != 'unchanged'")
    last = every.agg(F.max("snapshot_date")).first()[0]
    wanted = every.where(F.col("snapshot_date") == last).select(*found.columns)
    assert found.count() > 0
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
