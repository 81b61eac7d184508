"""Operators on small hand-built rows (with nulls, repeats and ties), each
checked against a brute-force Python version."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from kiln.operators.components import connected_components
from kiln.operators.dedupe import keep_first, keep_latest
from kiln.operators.lookups import band_of, lookup_as_of
from kiln.operators.quality import split_valid, validate_rows
from kiln.operators.quantiles import exact_quantiles
from kiln.operators.sessions import assign_sessions

UTC = dt.timezone.utc


def ts(day, h=0, m=0, s=0, us=0):
    return dt.datetime(2025, 1, day, h, m, s, us, tzinfo=UTC)


def test_keep_latest_one_row_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 1, "w"), (None, 5, "n"), (None, 7, "m")],
        "k string, t int, v string",
    )
    got = {(r.k, r.v) for r in keep_latest(df, ["k"], "t").collect()}
    assert got == {("a", "y"), ("b", "w"), (None, "m")}


def test_keep_first_with_ascending_order(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), ("b", 9)], "k string, t int")
    got = sorted((r.k, r.t) for r in keep_first(df, ["k"], ["t"]).collect())
    assert got == [("a", 1), ("b", 9)]


def _apply_log(log):
    """Brute force: per key the highest-lsn row wins; a winning delete hides the key."""
    best = {}
    for lsn, key, op, val in log:
        if key not in best or lsn > best[key][0]:
            best[key] = (lsn, op, val)
    return {k: (v[2], v[0]) for k, v in best.items() if v[1] != "D"}


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in list(parent)}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    edges = [(rnd.randint(0, 60), rnd.randint(0, 60)) for _ in range(50)]
    edges += [(i, i + 1) for i in range(100, 130)]  # a long chain
    edges += [(200, 200)]  # a self-loop: an isolated node
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == _components(edges)


def _sessions(rows, gap):
    out = {}
    by_key = {}
    for eid, key, t in rows:
        by_key.setdefault(key, []).append((t, eid))
    for key, items in by_key.items():
        items.sort()
        start, prev, index = None, None, 0
        for t, eid in items:
            if prev is None or (t - prev).total_seconds() >= gap:
                start, index = t, index + 1
            out[eid] = (start.replace(tzinfo=None), index)
            prev = t
    return out


def test_sessions_match_brute_force_across_midnight(spark):
    rnd = random.Random(3)
    rows = []
    n = 0
    for key in ["hot", "a", "b"]:
        t = ts(1, 22)
        for _ in range(400 if key == "hot" else 30):
            t = t + dt.timedelta(seconds=rnd.choice([60, 600, 1799, 1800, 1801, 7200]))
            n += 1
            rows.append((f"e{n}", key, t))
    # Equal times never split, whichever of them comes first.
    rows += [(f"same{i}", key, t) for i, (_, key, t) in enumerate(rows[5:200:7])]
    df = spark.createDataFrame(rows, "event_id string, k string, t timestamp")
    got = {r.event_id: (r.session_start, r.session_index) for r in assign_sessions(df, "k", "t", 1800).collect()}
    assert got == _sessions(rows, 1800)


def test_as_of_lookup_picks_latest_version_at_or_before(spark):
    versions = spark.createDataFrame(
        [("USD", ts(1, 10), 0.9), ("USD", ts(3, 12), 0.8), ("GBP", ts(2), 1.2)], "c string, at timestamp, rate double"
    )
    facts = spark.createDataFrame(
        [(1, "USD", ts(1, 9)), (2, "USD", ts(1, 10)), (3, "USD", ts(3, 11)), (4, "USD", ts(9)), (5, "GBP", ts(2)), (6, None, ts(2)), (7, "XXX", ts(5))],
        "id int, c string, t timestamp",
    )
    got = {r.id: r.rate for r in lookup_as_of(facts, versions, "c", "t", "at", ["rate"]).collect()}
    assert got == {1: None, 2: 0.9, 3: 0.9, 4: 0.8, 5: 1.2, 6: None, 7: None}


def test_band_of_half_open(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (99.99,), (100.0,), (None,), (-1.0,)], "x double")
    bands = [("small", 0, 10), ("mid", 10, 100), ("large", 100, None)]
    got = [r.b for r in df.select(band_of(F.col("x"), bands).alias("b")).collect()]
    assert got == ["small", "mid", "mid", "large", None, None]


def test_validate_rows_names_rules_and_keeps_all(spark):
    df = spark.createDataFrame([(1, "a"), (-1, None), (None, "b")], "n int, s string")
    rules = [("negative", F.col("n") >= 0), ("no_s", F.col("s").isNotNull())]
    checked = validate_rows(df, rules)
    got = {r.n: r.failed_rules for r in checked.collect()}
    assert got[1] == [] and got[-1] == ["negative", "no_s"] and got[None] == ["negative"]
    ok, bad = split_valid(checked)
    assert ok.count() + bad.count() == df.count()


def test_exact_quantiles_interpolate(spark):
    vals = [("a", float(v)) for v in [5, 1, 3, 2, 4]] + [("b", 7.0), ("b", None)]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in exact_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    assert got["a"] == (5, 3.0, pytest.approx(4.6))
    assert got["b"] == (1, 7.0, 7.0)
