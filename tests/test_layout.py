"""Compacting stored tables: same rows, fewer files, lookups that skip most of them."""

import datetime as dt
import glob
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from kiln.plans.event_table import append_events, compact_events, event_table
from kiln.streaming.runner import Ledger

START = dt.datetime(2025, 5, 1, 12, tzinfo=dt.timezone.utc)


def made_up_events(spark, seed, n, days=1):
    chance = random.Random(seed)
    rows = [
        (f"e{i}", f"dv-{chance.randrange(3000):05}" if i % 3 else "dv-hot", chance.choice([None, chance.randrange(1000)]), START + dt.timedelta(days=i % days))
        for i in range(n)
    ]
    return spark.createDataFrame(rows + rows[:5], "event_id string, anonymous_id string, product_id long, event_time timestamp").repartition(4)


def content(table):
    return Counter(map(tuple, table.read().select("event_id", "anonymous_id", "product_id", "event_time", "event_date").collect()))


def counts(report):
    return {str(r["event_date"]): (r["rows"], r["files_before"], r["files_after"]) for r in report.collect()}


def test_small_files_are_merged_once(spark, tmp_path, monkeypatch):
    table = event_table(spark, str(tmp_path / "events"))
    append_events(table, made_up_events(spark, 1, 300, days=3))
    append_events(table, made_up_events(spark, 2, 100, days=2))
    rows = content(table)
    assert sum(rows.values()) == 410

    def broken(*_):
        raise OSError("stopped before the new files are listed")

    with monkeypatch.context() as patched:
        patched.setattr(Ledger, "mark", broken)
        with pytest.raises(OSError):
            compact_events(table)
    assert content(table) == rows

    found = counts(compact_events(table))
    assert found.keys() == {"2025-05-01", "2025-05-02", "2025-05-03"}
    assert all(before > after == 1 for _, before, after in found.values())
    assert sum(n for n, _, _ in found.values()) == 410 and content(table) == rows
    version = table.version()
    assert all(before == after == 1 for _, before, after in counts(compact_events(table)).values())
    assert table.version() == version

    # Only the day that gets new rows is rewritten.
    append_events(table, made_up_events(spark, 3, 50))
    compact_events(table)
    assert {day: versions for day, versions in table.places()[0].items()} == {
        "2025-05-01": [version + 2], "2025-05-02": [version], "2025-05-03": [version]
    }


def test_lookups_skip_most_files_of_a_large_day(spark, tmp_path):
    table = event_table(spark, str(tmp_path / "events"))
    for seed in range(12):
        append_events(table, made_up_events(spark, seed, 3000))
    rows = content(table)
    size = sum(len(open(file, "rb").read()) for file in glob.glob(f"{tmp_path}/events/version=*/event_date=*/*.parquet"))
    ((_, before, after),) = counts(compact_events(table, size // 30)).values()
    assert before == 48 and 25 <= after <= 31 and content(table) == rows
    files = [pq.ParquetFile(f).metadata for f in glob.glob(f"{tmp_path}/events/version={table.version()}/*/*.parquet")]
    assert max(f.num_rows for f in files) < 2 * sum(f.num_rows for f in files) / len(files)

    def read_for(column, value):
        own = [f.row_group(g).column(f.schema.names.index(column)).statistics for f in files for g in range(f.num_row_groups)]
        return sum(s.has_min_max and s.min <= value <= s.max for s in own) / len(own)

    devices = [read_for("anonymous_id", f"dv-{n:05}") for n in range(50, 3000, 100)]
    products = [read_for("product_id", n) for n in range(20, 1000, 50)]
    assert sum(devices) / len(devices) < 0.4 and sum(products) / len(products) < 0.4
    # Nothing is rewritten although the arranged files may be smaller than their target.
    version = table.version()
    compact_events(table, size // 30)
    assert table.version() == version
