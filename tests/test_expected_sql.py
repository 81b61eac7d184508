"""Jobs compared with SQL that states their expected result, run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from kiln.plans import events, fx, lines, orders

CASES = [
    (orders.dedupe_order_feed_latest, orders.LATEST_ORDER_STATE_SQL),
    (events.dedupe_tracking_events, events.FIRST_EVENT_DELIVERY_SQL),
    (events.daily_event_type_pivot, events.DAILY_EVENT_TYPE_COUNTS_SQL),
    (events.funnel_daily, events.DAILY_FUNNEL_SQL),
    (events.late_arrival_report, events.ARRIVAL_DELAY_BY_DAY_SQL),
    (lines.order_line_coverage, lines.HEADER_LINE_COVERAGE_SQL),
    (lines.unpivot_line_measures, lines.LINE_MEASURES_LONG_SQL),
    (fx.daily_fx_reference_rates, fx.DAILY_CARRIED_RATES_SQL),
]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_key(r):
    return tuple((x is None, str(x)) for x in r)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_equals_reference_sql(spark, data_root, job, sql, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    got_df = job(spark, folder)
    cols = got_df.columns
    got = sorted((tuple(norm(x) for x in r) for r in got_df.collect()), key=rows_key)
    con = duck(folder)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols]
    want = sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=rows_key)
    assert len(got) == len(want)
    assert got == want
