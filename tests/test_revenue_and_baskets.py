"""Monthly closes, products bought together and experiments against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kiln.plans import baskets, closes, experiments, order_reports
from kiln.plans.fx import orders_in_eur
from kiln.plans.lines import line_fact_from
from kiln.plans.orders import loaded_orders
from kiln.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_closes_equal_loads_of_the_rows_known_then(spark, folder):
    found = defaultdict(dict)
    for r in closes.close_monthly_revenue(spark, folder).collect():
        found[r["close_date"]][r["order_month"]] = (r["orders"], r["revenue_eur"], r["restated_eur"])
    feed, snapshots, fx = (read_table(spark, folder, name) for name in ("order_feed", "account_snapshots", "fx_rates"))
    dates = sorted(found)
    assert all(day.day == 1 for day in dates) and len(dates) > 3
    for close in (dates[1], dates[len(dates) // 2], dates[-1]):
        moment = dt.datetime(close.year, close.month, 1, tzinfo=dt.timezone.utc)
        orders = orders_in_eur(loaded_orders(feed.where(F.col("ingested_at") < F.lit(moment)), snapshots), fx)
        counts, revenue = Counter(), defaultdict(list)
        for r in orders.select("order_date", "amount_eur").collect():
            month = r["order_date"].replace(day=1)
            counts[month] += 1
            revenue[month] += [r["amount_eur"]] if r["amount_eur"] is not None else []
        assert {m: own[:2] for m, own in found[close].items()} == {m: (counts[m], sum(revenue[m]) if revenue[m] else None) for m in counts}
    for before, close in zip([None, *dates], dates):
        for month, (_, revenue, restated) in found[close].items():
            earlier = found[before].get(month, (0, None))[1] if before else None
            assert restated == (None if revenue is None or earlier is None else revenue - earlier)
    last = defaultdict(int)
    for r in order_reports.revenue_by_segment_at_order(spark, folder).collect():
        last[r["month"]] += r["orders"]
    assert last == {month: own[0] for month, own in found[dates[-1]].items()}


def test_a_late_old_state_restates_nothing(spark):
    def at(text):
        return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)

    # Made-up feed rows: order, amount, extracted, arrived.
    rows = [
        ("a", "10", "2025-01-05", "2025-01-06"),
        ("a", "12", "2025-02-05", "2025-02-06"),
        ("a", "11", "2025-01-20", "2025-03-02"),
        ("a", "12", "2025-02-05", "2025-04-01"),
        ("b", "5", "2025-01-31", "2025-02-01"),
        ("b", "x", "2025-03-01", "2025-03-01"),
    ]
    feed = spark.createDataFrame(
        [(ref, "1", "2025-01-05 10:00:00", "paid", "EUR", amount, "web", "DE", at(out), at(arrived)) for ref, amount, out, arrived in rows],
        "order_ref string, account_id string, order_ts string, status string, currency string, total_amount string,"
        " channel string, ship_country string, extracted_at timestamp, ingested_at timestamp",
    )
    accounts = spark.createDataFrame([(1,)], "account_id long")
    found = {(r["order_ref"], str(r["known_from"]), str(r["known_until"]), str(r["total_amount"])) for r in closes.order_states(feed, accounts).collect()}
    assert found == {
        ("a", "2025-02-01", "2025-03-01", "10.00"),
        ("a", "2025-03-01", "None", "12.00"),
        ("b", "2025-03-01", "None", "5.00"),
    }


def test_products_of_one_order(spark, folder):
    orders = defaultdict(set)
    for r in line_fact_from(spark, folder).where("quantity > 0").select("order_ref", "product_id").collect():
        orders[r[0]].add(r[1])
    single = Counter(p for own in orders.values() for p in own)
    both = Counter(pair for own in orders.values() for pair in combinations(sorted(own), 2))
    found = {tuple(r[:2]): r[2:] for r in baskets.products_bought_together(spark, folder).collect()}
    assert found.keys() == both.keys() and found
    for (a, b), (n, n_a, n_b, lift) in found.items():
        assert (n, n_a, n_b) == (both[a, b], single[a], single[b])
        assert lift == pytest.approx(n * len(orders) / (n_a * n_b))


def test_experiments(spark, folder):
    rows = read_table(spark, folder, "tracking_events").select("anonymous_id", F.unix_micros("event_time"), "event_type", "tags").collect()
    devices, bought, met = {r[0] for r in rows}, defaultdict(list), defaultdict(dict)
    for device, when, kind, tags in rows:
        if kind == "purchase":
            bought[device].append(when)
        for flag in {t for t in tags or () if t is not None}:
            met[flag][device] = min(when, met[flag].get(device, when))
    wanted = {}
    for flag, own in met.items():
        converted = sum(any(t >= first for t in bought.get(device, ())) for device, first in own.items())
        others = devices - own.keys()
        buyers = sum(device in bought for device in others)
        wanted[flag] = (len(own), converted, converted / len(own), len(others), buyers, buyers / len(others) if others else None)
    assert {r[0]: tuple(r[1:]) for r in experiments.report_experiment_conversions(spark, folder).collect()} == wanted and wanted
