"""Jobs on retried orders, activity, erasure and archives against plain Python over the same rows."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kiln.operators import ranks
from kiln.operators.quantiles import exact_quantiles
from kiln.plans import accounts, activity, archives, erasure, fx, order_loads
from kiln.plans.orders import orders_from
from kiln.sources.parts import PartTable
from kiln.sources.tables import read_table
from kiln.streaming.runner import Ledger


def same_rows(found, wanted):
    wanted = wanted.select(found.columns)
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0


def _files(folder):
    return {os.path.join(place, name): os.stat(os.path.join(place, name)).st_mtime_ns for place, _, names in os.walk(folder) for name in names}


def test_retry_after_an_interruption(spark, sf0001, tmp_path, monkeypatch):
    table = str(tmp_path / "orders")
    snapshots = read_table(spark, sf0001, "account_snapshots")

    def broken(*_):
        raise OSError("stopped before the retry is entered as finished")

    with monkeypatch.context() as patched:
        patched.setattr(Ledger, "mark", broken)
        with pytest.raises(OSError):
            order_loads.retry_rejected_orders(spark, sf0001, table)
    # Nothing shows yet.
    before = order_loads.read_orders_table(spark, table)
    assert before.count() == spark.read.parquet(f"{table}/orders").select("order_ref").distinct().count()
    rejects = order_loads.read_rejects(spark, table).count()

    found = order_loads.retry_rejects(spark, table, snapshots)
    once = str(tmp_path / "once")
    same_rows(order_loads.read_orders_table(spark, table), order_loads.load_orders_incremental(spark, sf0001, table=once))
    same_rows(order_loads.read_rejects(spark, table), order_loads.read_rejects(spark, once))
    assert found.count() > 0 and rejects > order_loads.read_rejects(spark, table).count()

    files = _files(table)
    assert order_loads.retry_rejects(spark, table, snapshots).count() == 0
    assert _files(table) == files


def test_activity_of_accounts(spark, sf0001):
    orders = orders_from(spark, sf0001)
    euros = {r["order_ref"]: r["amount_eur"] for r in fx.convert_orders_to_eur(spark, sf0001).collect()}
    counts, revenue = Counter(), defaultdict(list)
    for r in orders.collect():
        key = (r["account_id"], r["order_date"].replace(day=1))
        counts[key] += 1
        revenue[key] += [euros[r["order_ref"]]] if euros[r["order_ref"]] is not None else []
    rows = read_table(spark, sf0001, "tracking_events").select(
        "anonymous_id", F.unix_micros("event_time").alias("t"), "account_id", "event_id", F.to_date("event_time").alias("day")
    ).collect()
    events, sessions, last, number = defaultdict(set), defaultdict(set), {}, Counter()
    for r in sorted(rows, key=lambda r: (r["anonymous_id"], r["t"])):
        device = r["anonymous_id"]
        if device not in last or r["t"] - last[device] >= 1800 * 10**6:
            number[device] += 1
        last[device] = r["t"]
        if r["account_id"] is not None:
            key = (r["account_id"], r["day"].replace(day=1))
            events[key].add(r["event_id"])
            sessions[key].add((device, number[device]))
    wanted = {
        key: (counts[key], sum(revenue[key]) if revenue.get(key) else None, len(sessions.get(key, ())), len(events.get(key, ())))
        for key in counts.keys() | events.keys()
    }
    found = {(r[0], r[1]): tuple(r[2:]) for r in activity.account_activity_mart(spark, sf0001).collect()}
    assert found == wanted


def test_ranks_of_large_groups(spark, monkeypatch):
    chance = random.Random(3)
    rows = [(chance.choice(["a", "a", "a", None, "b"]), chance.choice([None, *range(40)])) for _ in range(600)] + [("a", 7)] * 400
    df = spark.createDataFrame(rows, "g string, v int")
    stored = []
    cut = ranks.cut_lineage
    monkeypatch.setattr(ranks, "cut_lineage", lambda table: stored.append(cut(table)) or stored[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = {(r["g"], r["v"]): (r["n"], r["below"], r["total"]) for r in ranks.count_below(df, ["g"], "v").collect()}
    least = {None: -1}
    for g, v in set(rows):
        own = [least.get(x, x) for group, x in rows if group == g]
        assert found[g, v] == (own.count(least.get(v, v)), sum(x < least.get(v, v) for x in own), len(own))
    assert len(found) == len(set(rows))
    probs = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    same_rows(exact_quantiles(df, ["g"], "v", probs, large_groups=True), exact_quantiles(df, ["g"], "v", probs))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # One group's values lie in several tasks.
    assert stored[0].where("g = 'a'").select("__range").distinct().count() > 1


def test_scores_of_accounts(spark, sf0001):
    rows = activity.score_accounts_rfm(spark, sf0001).collect()
    assert len(rows) > 20
    for value, score in (("last_order_date", "recency"), ("orders", "frequency"), ("revenue_eur", "monetary")):
        lower = [sum(other[value] is not None and False if row[value] is None else (other[value] is None or other[value] < row[value]) for other in rows) for row in rows]
        assert [row[score] for row in rows] == [1 + 5 * n // len(rows) for n in lower]


def test_rolling_visitors_for_any_cut(spark, sf0001, tmp_path):
    seen = defaultdict(set)
    for r in read_table(spark, sf0001, "tracking_events").select(F.to_date("event_time"), "anonymous_id").distinct().collect():
        seen[r[0]].add(r[1])
    exact = {
        day: tuple(len(set().union(*(seen.get(day - dt.timedelta(days=k), ()) for k in range(n)))) for n in (7, 28)) for day in seen
    }
    cut = dt.datetime(2025, 11, 20, tzinfo=dt.timezone.utc)
    target = str(tmp_path / "devices")
    found = {r[0]: tuple(r[1:]) for r in activity.refresh_rolling_visitors(spark, sf0001, cut, target).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(a - b) <= 0.05 * b for day in exact for a, b in zip(found[day], exact[day], strict=True))
    # The second fold replaced only days that late or new rows concern.
    versions = PartTable(spark, target, "day").folders()[0]
    late = read_table(spark, sf0001, "tracking_events").where(F.col("received_at") >= F.lit(cut))
    touched = {str(r[0]) for r in late.select(F.to_date("event_time")).distinct().collect()}
    assert {day for day, version in versions.items() if version == 1} == touched != versions.keys()


def test_erased_accounts_leave_no_trace(spark, sf0001, tmp_path):
    target = str(tmp_path / "copies")
    report = {r["account_id"]: r for r in erasure.erase_deleted_accounts(spark, sf0001, target).collect()}
    last = {}
    for r in read_table(spark, sf0001, "account_changes").select("account_id", "lsn", "op").collect():
        last[r[0]] = max(last.get(r[0], (-1, "")), (r[1], r[2]))
    gone = {account for account, (_, op) in last.items() if op == "D"}
    assert report.keys() == gone and gone
    for name, column in erasure.ACCOUNT_TABLES.items():
        rows = read_table(spark, sf0001, name)
        times = Counter(r[0] for r in rows.select("account_id").collect())
        assert {account: report[account][column] for account in gone} == {account: times[account] for account in gone}
        kept = rows.where(F.col("account_id").isNull() | ~F.col("account_id").isin(list(gone)))
        assert read_table(spark, target, name).count() == kept.count()
    feed = read_table(spark, sf0001, "order_feed").select("order_ref", F.trim("account_id").alias("a"), "note").collect()
    orders = defaultdict(set)
    for r in feed:
        if r["a"] is not None and r["a"].isdigit() and int(r["a"]) in gone:
            orders[int(r["a"])].add(r["order_ref"])
    size = Counter(r["order_ref"] for r in feed)
    assert all(report[a]["order_rows"] == sum(size[ref] for ref in orders[a]) for a in gone)
    tied = set().union(*orders.values())
    copy = read_table(spark, target, "order_feed").select("order_ref", F.trim("account_id").alias("a"), "note").collect()
    cleared = Counter((r["order_ref"], None, None) if r["order_ref"] in tied else tuple(r) for r in feed)
    assert Counter(map(tuple, copy)) == cleared
    assert erasure.erase_deleted_accounts(spark, target, str(tmp_path / "again")).count() == 0


def test_moves_between_segments(spark, sf0001):
    versions = defaultdict(list)
    for r in accounts.build_account_history_scd2(spark, sf0001).collect():
        versions[r["account_id"]].append((r["version"], r["valid_from"].replace(day=1), r["segment"]))
    moves = defaultdict(set)
    for account, own in versions.items():
        own.sort()
        for (_, _, one), (_, month, other) in zip(own, own[1:]):
            if one != other:
                moves[month, one, other].add(account)
    found = {tuple(r[:3]): r[3] for r in accounts.account_segment_changes(spark, sf0001).collect()}
    assert found == {key: len(own) for key, own in moves.items()} and found


def test_repeated_pages_by_host(spark, tmp_path):
    when = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up captures: record, type, url, minutes, referred record, payload.
    rows = [
        (1, "response", "http://User@A.com:80/x", 5, None, "same"),
        (2, "response", "http://b.com?x", 5, None, "same"),
        (3, "response", "http://b.com#x", 1, None, "same"),
        (4, "response", "https://a.com/", 9, None, ""),
        (5, "response", "https://a.com/y", 9, None, None),
        (6, "revisit", "https://a.com/z", 9, 3, None),
        (7, "revisit", "https://c.com", 9, 99, None),
        (8, "revisit", "no-address", 9, 5, None),
        (9, "warcinfo", None, 0, None, None),
        (10, "revisit", None, 9, 1, None),
        (11, "response", "http://c.com:8080", 9, None, "é"),
        (12, "revisit", "http://c.com:/", 9, 11, None),
    ]
    table = [(i, kind, url, when + dt.timedelta(minutes=m), refers, payload) for i, kind, url, m, refers, payload in rows]
    schema = "record_id long, record_type string, target_uri string, captured_at timestamp, refers_to long, payload string"
    spark.createDataFrame(table, schema).write.parquet(f"{tmp_path}/archive_records.parquet")
    found = {r[0]: tuple(r[1:]) for r in archives.duplicate_page_report(spark, str(tmp_path)).collect()}
    assert found == {"a.com": (4, 2, 4), "b.com": (2, 1, 0), "c.com": (3, 2, 2), None: (2, 2, 4)}
