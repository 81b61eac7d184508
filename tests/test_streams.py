"""Streams over small made-up feeds, stopped and started again between deliveries."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from kiln.plans import accounts
from kiln.sources.parts import PartTable
from kiln.streaming import events as stream_events
from kiln.streaming import loads
from kiln.streaming.runner import part_folders

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    """Full event rows from ``(event_id, account, device, type, hour, product)``."""
    full = [
        (i, account, device, kind, START + dt.timedelta(hours=hour), START + dt.timedelta(hours=hour), "u", product, None, None, None)
        for i, account, device, kind, hour, product in rows
    ]
    return spark.createDataFrame(full, stream_events.EVENT_SCHEMA)


def test_carts_left_over_restarts(spark, tmp_path):
    chance = random.Random(4)
    rows = []
    for n in range(400):
        kind = chance.choice(["add_to_cart", "add_to_cart", "purchase", "page_view"])
        hour = chance.randrange(0, 24 * 20)
        rows.append((f"e{n}", chance.choice([None, 1, 2]), f"d{chance.randrange(12)}", kind, hour, chance.choice([None, 5, 6])))
    # A purchase at the very time counts, one exactly a day later does not.
    rows += [("a", 1, "x", "add_to_cart", 50, 5), ("b", 2, "x", "purchase", 50, 9), ("c", 1, "y", "add_to_cart", 50, 5)]
    rows += [("d", 1, "y", "purchase", 74, 5), ("e", 1, "y", "add_to_cart", 50, 5)]
    rows.sort(key=lambda row: row[4])

    base = str(tmp_path)
    emitted = []
    for start in range(0, len(rows), 81):
        _events(spark, rows[start : start + 81]).write.mode("append").parquet(f"{base}/landing")
        stream_events.ingest_events(spark, f"{base}/landing", f"{base}/table", f"{base}/ingest")
        found = stream_events.stream_carts_left(spark, f"{base}/table", f"{base}/out", f"{base}/carts")
        emitted.append(spark.read.parquet(f"{base}/out").count() if os.path.isdir(f"{base}/out/_spark_metadata") else 0)
    bought = {(device, hour) for _, _, device, kind, hour, _ in rows if kind == "purchase"}
    wanted = {
        (device, account, product, START + dt.timedelta(hours=hour))
        for _, account, device, kind, hour, product in rows
        if kind == "add_to_cart" and not any((device, h) in bought for h in range(hour, hour + 24))
    }
    got = [(r[0], r[1], r[2], r[3].astimezone(dt.timezone.utc)) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == wanted
    # The stream itself reports carts once their time is over, not only the last look at the table.
    assert 0 < emitted[-2] <= emitted[-1] < len(got)


def test_open_sessions_are_read_from_the_last_days_only(spark, tmp_path):
    base = str(tmp_path)
    rows = [(f"a{day}", None, "a", "page_view", 24 * day, None) for day in range(30)]
    # One session of six days, which is open at the end.
    rows += [(f"b{n}", 7, "b", "search", 24 * 23 + n / 3, None) for n in range(6 * 72)]
    _events(spark, rows).write.parquet(f"{base}/landing")
    stream_events.ingest_events(spark, f"{base}/landing", f"{base}/table", f"{base}/ingest")
    args = spark, f"{base}/table", f"{base}/out", f"{base}/sessions"
    stream_events.stream_device_sessions(*args)
    # Old days are made unreadable for the test: whoever reads them fails.
    for file in (tmp_path / "table").glob("event_date=2025-03-0*/part-*"):
        file.write_bytes(b"not a table")
    found = stream_events.stream_device_sessions(*args).collect()
    assert len(found) == 31
    (long,) = [row for row in found if row["anonymous_id"] == "b"]
    assert (long["events"], long["page_views"], long["account_id"]) == (432, 0, 7)
    assert long["session_end"] - long["session_start"] == dt.timedelta(minutes=20 * 431 + 30)


def test_part_folders_leave_out_earlier_days(spark, tmp_path):
    for name in ("event_date=2025-02-28", "event_date=2025-03-01", "event_date=2025-03-02", "_SUCCESS"):
        (tmp_path / name).mkdir()
    found = part_folders(spark, str(tmp_path), "event_date", "2025-03-01")
    assert [os.path.basename(path) for path in found] == ["event_date=2025-03-01", "event_date=2025-03-02"]


def _changes(spark, rows):
    full = [(lsn, account, op, START, START, f"{lsn}@x", "n", "DE", "s", None, "active") for lsn, account, op in rows]
    return spark.createDataFrame(full, loads.ACCOUNT_CHANGE_SCHEMA)


def test_a_batch_of_changes_rewrites_only_its_buckets(spark, tmp_path):
    base = str(tmp_path)
    first = [(n, n, "I") for n in range(200)]
    later = [(300, 7, "U"), (301, 11, "D"), (200, 7, "D")]
    _changes(spark, first).write.mode("append").parquet(f"{base}/landing")
    loads.apply_change_stream(spark, f"{base}/landing", f"{base}/table", f"{base}/ckpt", buckets=16)
    before, note = PartTable(spark, f"{base}/table", "bucket").folders()
    assert len(before) == 16 and note == "16"
    _changes(spark, later).write.mode("append").parquet(f"{base}/landing")
    # The number of buckets is the table's own, whatever a later run asks for.
    found = loads.apply_change_stream(spark, f"{base}/landing", f"{base}/table", f"{base}/ckpt", buckets=5)
    after, _ = PartTable(spark, f"{base}/table", "bucket").folders()
    keys = spark.createDataFrame([(7,), (11,)], "k long").select(F.pmod(F.xxhash64("k"), F.lit(16)).cast("string"))
    assert {part for part in after if after[part] != before[part]} == {row[0] for row in keys.collect()}
    wanted = accounts.billing_current(accounts.billing_state(_changes(spark, first + later)))
    assert found.count() == 199
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
