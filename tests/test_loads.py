"""Loads that break off or run again, and values that look valid but are not."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from kiln.functions.time import iso_instant, parse_order_time
from kiln.operators.running import running_metrics
from kiln.plans import accounts, events
from kiln.sources.parts import PartTable
from kiln.sources.tables import read_table

UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_running_metrics_over_days_with_one_two_and_many_rows(spark):
    chance = random.Random(8)
    start = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = []
    for account in range(12):
        for day in range(8):
            for n in range(chance.choice([0, 1, 1, 2, 5])):
                when = start + dt.timedelta(days=day, minutes=chance.randint(0, 1400))
                rows.append((account, when, f"r{len(rows)}", chance.choice([None, 1.5, 2.25, 10.0])))
    df = spark.createDataFrame(rows, "k int, t timestamp, r string, v double").withColumn("v", F.col("v").cast("decimal(20,2)"))
    found = {x["r"]: x for x in running_metrics(df, "k", ["t", "r"], "t", "v").collect()}
    assert len(found) == len(rows)
    for account in range(12):
        own = sorted((r for r in rows if r[0] == account), key=lambda r: r[1:3])
        for i, (_, _, ref, _) in enumerate(own):
            before = [r[3] for r in own[: i + 1] if r[3] is not None]
            last = [r[3] for r in own[max(0, i - 2) : i + 1] if r[3] is not None]
            got = found[ref]
            assert got["seq"] == i + 1
            assert (None if got["running_sum"] is None else float(got["running_sum"])) == (sum(before) if before else None)
            assert got["moving_avg3"] == pytest.approx(sum(last) / len(last) if last else None)


def test_second_sixty_is_no_time(spark):
    texts = ["2025-03-01 10:00:59", "2025-03-01 10:00:60", "2025-03-01T10:00:60Z", "2025-03-01T10:00:59Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select(parse_order_time("t").isNotNull().alias("a"), iso_instant("t").isNotNull().alias("b")).collect()
    assert [tuple(r) for r in found] == [(True, False), (False, False), (False, False), (True, True)]


def test_payload_fields_of_another_type_are_null(spark, tmp_path):
    when = dt.datetime(2025, 1, 1, tzinfo=UTC)
    rows = [("a", '{"query":5}'), ("b", '{"query":"5"}'), ("c", '{"message":{"x":1},"code":7}')]
    schema = "event_id string, account_id long, anonymous_id string, event_type string, event_time timestamp, received_at timestamp, "
    schema += "page_url string, product_id long, payload string, "
    schema += "device struct<os: string, app_version: string, screen_width: int>, tags array<string>"
    table = [(i, 1, "d", "search", when, when, "u", None, payload, None, None) for i, payload in rows]
    spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/tracking_events.parquet")
    found = {r["event_id"]: r for r in events.flatten_event_payload(spark, str(tmp_path)).collect()}
    assert [found[i]["query"] for i in "abc"] == [None, "5", None]
    assert found["c"]["message"] is None and found["c"]["code"] == 7


def test_funnel_reads_no_wide_columns(spark, sf0001):
    plan = events.funnel_daily(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("ReadSchema") :]
    assert "event_type" in read and "page_url" not in read and "payload" not in read


def test_a_delta_is_folded_once(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "tracking_events")
    target, cuts = str(tmp_path / "mart"), [dt.datetime(2025, month, 1, tzinfo=UTC) for month in (4, 8, 8, 4)]
    for cut in cuts:
        events.fold_arrivals(spark, rows, target, cut)
    wanted = events.daily_event_mart(rows.where(F.col("received_at") < F.lit(cuts[1])))
    found = events.read_event_mart(spark, target)
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0


def equal(found, wanted):
    wanted = wanted.select(*found.columns)
    return found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0


def test_account_extracts_load_one_by_one(spark, folder, tmp_path):
    snapshots, target = read_table(spark, folder, "account_snapshots"), str(tmp_path / "history")
    for upto in ("2025-03-31", "2025-05-31", "2025-05-31", "2025-12-31"):
        accounts.load_account_extracts(spark, snapshots.where(F.col("snapshot_date") <= upto), target)
    assert equal(accounts.read_account_history(spark, target), accounts.account_history(snapshots))


def test_a_part_that_loses_all_rows_is_gone(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "parts"), "day")
    table.replace(spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "n int, day string"))
    table.replace(spark.createDataFrame([(4, "b")], "n int, day string"), emptied=["a", "b"])
    assert sorted(map(tuple, table.read().collect())) == [(3, "c"), (4, "b")]
    table.replace(spark.createDataFrame([], "n int, day string"), emptied=["b", "c"])
    assert table.read() is None
