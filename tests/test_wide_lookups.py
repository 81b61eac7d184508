"""Lookups in large tables of versions and intervals against brute force."""

import datetime as dt
import random
from bisect import bisect_right
from collections import Counter

from kiln.operators import wide_lookups

START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_latest_version_of_a_hot_key(spark, monkeypatch):
    chance = random.Random(5)

    def moment():
        return chance.choice([None, *(START + dt.timedelta(hours=chance.randrange(5000)) for _ in range(20))])

    versions = {(chance.choice(["hot", "hot", "b", "c", None]), moment()): i for i in range(150)}
    facts = [(i, "hot" if i % 3 else chance.choice(["b", "c", "d", None]), moment()) for i in range(4000)]
    facts += [(7, *next((k, t) for k, t in versions if k and t))] * 3
    stored, cut = [], wide_lookups.cut_lineage
    monkeypatch.setattr(wide_lookups, "cut_lineage", lambda rows: stored.append(cut(rows)) or stored[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = wide_lookups.lookup_latest(
        spark.createDataFrame(facts, "id long, k string, at timestamp"),
        spark.createDataFrame([(k, t, n) for (k, t), n in versions.items()], "k string, since timestamp, n long"),
        "k", "at", "since", ["n"],
    )
    assert found.columns == ["id", "k", "at", "since", "n"]
    rows = Counter((r["id"], r["k"], r["n"]) for r in found.collect())
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    wanted = Counter()
    for i, key, at in facts:
        own = [(t, n) for (k, t), n in versions.items() if at and key and k == key and t and t <= at]
        wanted[i, key, max(own)[1] if own else None] += 1
    assert rows == wanted
    assert stored[0].where("k = 'hot'").select("__range").distinct().count() > 3


def test_many_bands_without_a_nested_loop(spark):
    chance = random.Random(6)
    edges = sorted(chance.sample(range(10**9), 100_001))
    bands = spark.createDataFrame([(i, edges[i] / 100, edges[i + 1] / 100) for i in range(100_000)], "band long, lo double, hi double")
    values = [chance.randrange(-(10**6), 10**9 + 10**6) / 100 for _ in range(3000)] + [edges[0] / 100, edges[500] / 100, edges[-1] / 100]
    found = wide_lookups.lookup_intervals(spark.createDataFrame([(v,) for v in values], "v double"), bands, "v", "lo", "hi")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    scaled = [e / 100 for e in edges]
    places = [(v, bisect_right(scaled, v) - 1) for v in values]
    assert Counter((r["v"], r["band"]) for r in found.collect()) == Counter((v, b) for v, b in places if 0 <= b < 100_000)


def test_overlapping_and_open_intervals(spark):
    chance = random.Random(7)
    bounds = [None, *range(-50, 50, 7), 10**6, 10**12]
    intervals = [(i, chance.choice(bounds), chance.choice(bounds)) for i in range(300)]
    values = [None, -(10**15), 10**15, *range(-60, 60), 10**6 - 1, 10**6, 10**12 - 1, 10**12]
    facts = spark.createDataFrame([(v,) for v in values + [3, 3]], "v long")
    table = spark.createDataFrame(intervals, "i long, lo long, hi long")
    found = Counter((r["v"], r["i"]) for r in wide_lookups.lookup_intervals(facts, table, "v", "lo", "hi").collect())
    wanted = Counter(
        (v, i) for v in values + [3, 3] if v is not None for i, lo, hi in intervals if (lo is None or lo <= v) and (hi is None or v < hi)
    )
    assert found == wanted
    assert wide_lookups.lookup_intervals(facts, table.limit(0), "v", "lo", "hi").count() == 0
    everything = spark.createDataFrame([(1, None, None)], "i long, lo long, hi long")
    assert wide_lookups.lookup_intervals(facts, everything, "v", "lo", "hi").count() == len(values) + 1
