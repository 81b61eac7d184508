"""Reports held against DuckDB over the same tables, or over the stored tables they start from."""

import datetime as dt
import os

import duckdb
import pytest

from kiln.plans import accounts, events, fx, line_updates, lines, order_reports
from kiln.plans.orders import orders_from

UTC = dt.timezone.utc


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def plain(rows):
    def value(v):
        return v.astimezone(UTC).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v

    return sorted(str(tuple(value(v) for v in row)) for row in rows)


def check(found, sql, tmp_path, folder, **inputs):
    """Compare with ``sql``; ``inputs`` are Spark tables, all others are read from the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("tracking_events", "account_snapshots", "partner_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    for name, table in inputs.items():
        table.write.parquet(f"{tmp_path}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}/*.parquet')")
    wanted = con.execute(sql).fetchall()
    assert wanted
    assert plain(found.collect()) == plain(wanted)


def test_purchases_are_credited_to_the_last_campaign(spark, folder, tmp_path):
    sql = r"""
    WITH touches AS (
        SELECT anonymous_id, event_time AS t, max(regexp_extract(page_url, '[?&]utm_campaign=([^&#]*)', 1)) AS campaign
        FROM tracking_events WHERE regexp_extract(page_url, '[?&]utm_campaign=([^&#]*)', 1) <> '' GROUP BY 1, 2
    ), bought AS (SELECT DISTINCT event_id, anonymous_id, event_time FROM tracking_events WHERE event_type = 'purchase')
    SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE), campaign,
           count(DISTINCT event_id), count(DISTINCT b.anonymous_id)
    FROM bought b ASOF LEFT JOIN touches t ON b.anonymous_id = t.anonymous_id AND b.event_time >= t.t
    GROUP BY 1, 2
    """
    check(events.attribute_purchases_to_campaigns(spark, folder), sql, tmp_path, folder)


def test_revenue_counts_for_the_segment_at_order_time(spark, folder, tmp_path):
    sql = """
    WITH held AS (
        SELECT o.order_ref, o.account_id, o.order_date, e.amount_eur,
               (SELECT s.segment FROM account_snapshots s
                WHERE s.account_id = o.account_id AND s.snapshot_date <= o.order_date
                ORDER BY s.snapshot_date DESC, s.updated_at DESC, s.segment LIMIT 1) AS segment
        FROM orders o JOIN eur e USING (order_ref)
    )
    SELECT CAST(date_trunc('month', order_date) AS DATE), segment, count(*), count(DISTINCT account_id),
           CAST(sum(amount_eur) AS DECIMAL(30, 2))
    FROM held GROUP BY 1, 2
    """
    inputs = {"orders": orders_from(spark, folder), "eur": fx.convert_orders_to_eur(spark, folder)}
    check(order_reports.revenue_by_segment_at_order(spark, folder), sql, tmp_path, folder, **inputs)


def test_master_accounts_take_the_newest_known_value(spark, folder, tmp_path):
    columns = ["email", "full_name", "phone", "country_code", "city", "segment", "credit_limit", "status"]
    newest = [f"(list(v.{c} ORDER BY known_at DESC, v.{c}) FILTER (v.{c} IS NOT NULL))[1]" for c in columns]
    clean = r"lower(trim(email)) AS email, trim(regexp_replace(full_name, '\s+', ' ', 'g')) AS full_name"
    sql = rf"""
    WITH v AS (
        SELECT account_id, {clean}, phone, country_code, city, segment, credit_limit, NULL AS status,
               updated_at AS known_at, true AS crm
        FROM account_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM account_snapshots)
        UNION ALL
        SELECT account_id, {clean}, NULL, country_code, NULL, segment, credit_limit, status, changed_at, false FROM billing
    )
    SELECT account_id, {", ".join(newest)}, bool_or(crm), bool_or(NOT crm) FROM v GROUP BY account_id
    """
    billing = accounts.apply_account_changes(spark, folder)
    check(accounts.build_master_accounts(spark, folder), sql, tmp_path, folder, billing=billing)


@pytest.mark.parametrize("cut", [dt.datetime(2025, 2, 1, tzinfo=UTC), dt.datetime(2025, 10, 1, tzinfo=UTC)])
def test_folded_line_fact_equals_a_full_load(spark, folder, tmp_path, cut):
    table = str(tmp_path / "fact")
    found = line_updates.order_line_fact_incremental(spark, folder, cut, table)
    full = str(tmp_path / "full")
    wanted = lines.load_order_lines_fact(spark, folder, full)
    assert found.count() > 0
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
    rejects, all_rejects = line_updates.read_line_rejects(spark, table), spark.read.parquet(f"{full}/rejects")
    assert rejects.exceptAll(all_rejects).count() == all_rejects.exceptAll(rejects).count() == 0
    # The same rows again change nothing.
    line_updates.fold_order_lines(spark, folder, table)
    assert line_updates.read_line_fact(spark, table).exceptAll(wanted).count() == 0
