"""Order, line and partner jobs on a few made-up rows whose results are worked out by hand."""

import datetime as dt
import json
import os
from decimal import Decimal as D

import pytest

from kiln.plans import accounts, fx, lines, orders
from kiln.sources.tables import read_table

UTC = dt.timezone.utc
MARCH = [dt.datetime(2025, 3, day, 12, tzinfo=UTC) for day in range(1, 10)]
DAYS = [dt.date(2025, 3, day) for day in range(1, 10)]


def order(ref, **values):
    usual = {"account_id": "1", "order_ts": "2025-03-01T12:00:00Z", "status": "Paid ", "currency": "EUR", "total_amount": "10.00"}
    return {"order_ref": ref, **usual, "ship_country": "DE", "source_file": "f", "extracted_at": MARCH[0], "ingested_at": MARCH[0], **values}


def line(ref, number, product, quantity, price, discount=None, day=0):
    price = None if price is None else D(price)
    return dict(order_ref=ref, line_no=number, product_id=product, quantity=quantity, unit_price=price, discount_pct=discount, extracted_at=MARCH[day])


def account(day, number, segment="consumer", limit=None, **values):
    row = {"snapshot_date": day, "account_id": number, "email": f"{number}@example.org", "full_name": "A B", "country_code": "DE"}
    return {**row, "segment": segment, "credit_limit": limit, "is_active": True, "updated_at": MARCH[0], **values}


TABLES = {
    "products": [
        {"product_id": 1, "sku": "SKU-1", "product_name": "Saw", "category": "tools", "list_price": D(10), "currency": "EUR", "created_at": MARCH[0]},
        {"product_id": 2, "sku": "SKU-2", "product_name": "Cup", "list_price": D(5), "currency": "EUR", "created_at": MARCH[0]},
    ],
    "fx_rates": [
        {"currency": "USD", "quoted_at": MARCH[1], "rate_to_eur": D("0.9"), "provider": "a"},
        {"currency": "USD", "quoted_at": MARCH[3], "rate_to_eur": D("0.5"), "provider": "a"},
        {"currency": "EUR", "quoted_at": MARCH[0], "rate_to_eur": D("7"), "provider": "a"},
    ],
    "account_snapshots": [
        account(DAYS[0], 1, limit=D(100)),
        account(DAYS[0], 2, limit=D(300), email="Old@Example.org "),
        account(DAYS[0], 3),
        account(DAYS[8], 1, limit=D(100), phone="+49 (30) 12-34", full_name="a  b"),
        account(DAYS[8], 2, limit=D(400), email="old@example.org", city="Ulm"),
        account(DAYS[8], 4, limit=D(250), phone="(0)"),
    ],
    "order_feed": [
        order("A", total_amount="99.00", status="pending"),
        order("A", total_amount="15.47", extracted_at=MARCH[1]),
        order("B", currency="usd", order_ts="2025-03-03T12:00:00Z", total_amount="10.00", ship_country="FR", account_id="2"),
        order("C", currency="USD", order_ts="2025-03-01T12:00:00Z", total_amount="10.00"),
        order("D", account_id="77"),
        order("E", status="lost", currency="XXX", total_amount="-1", order_ts="soon", account_id=None),
    ],
    "order_line_feed": [
        line("A", 1, 1, 5, "10.00"),
        line("A", 1, 1, 2, "10.00", 10.0, day=1),
        line("A", 2, 2, -1, "5.05", 50.0),
        line("B", 1, 1, 1, "10.00"),
        line("C", 1, 1, 3, "1.00"),
        line("D", 1, 1, 1, "1.00"),
        line("Z", 1, None, 0, None, 101.0),
        line("A", 3, 99, None, "-1.00"),
    ],
    "partner_files": [
        {"file_id": 1, "file_format": "csv", "body": "sku,warehouse,qty,reported_at\r\nsku-1 ,W,5,2025-03-01T12:00:00Z\r\n\r\nSKU-1,W,x,2025-03-01T12:00:00Z\nSKU-2,,1,2025-03-01T12:00:00Z\nSKU-1,W"},
        {"file_id": 2, "file_format": "json", "body": '{"sku": "SKU-2", "warehouse": "W", "qty": 7, "reported_at": "2025-03-02T12:00:00Z"}\nnot json'},
        {"file_id": 3, "file_format": "xml", "body": '<?xml version="1.0"?>\n<stock_report partner="P">\n<row><sku>SKU-1</sku><warehouse>W</warehouse><qty>9</qty><reported_at>2025-03-03T12:00:00Z</reported_at></row>\n<row><sku>NO</sku><qty>1</qty></row></stock_report>'},
        {"file_id": 4, "file_format": "xml", "body": '<stock_report partner="P"></stock_report>'},
    ],
}
TABLES["partner_files"] = [{"partner_code": "P", "file_name": f"f{row['file_id']}", "received_at": MARCH[4], **row} for row in TABLES["partner_files"]]
# The first file is delivered again.
TABLES["partner_files"].append({**TABLES["partner_files"][0], "file_id": 5, "received_at": MARCH[5]})


@pytest.fixture(scope="module")
def shop(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    for name, rows in TABLES.items():
        schema = read_table(spark, sf0001, name).schema
        rows = [tuple(row.get(field) for field in schema.names) for row in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def found(job, *columns):
    def plain(value):
        return value.astimezone(UTC) if isinstance(value, dt.datetime) else value

    return sorted((tuple(map(plain, row)) for row in job.select(*columns).collect()), key=repr)


def wanted(*rows):
    return sorted(rows, key=repr)


def test_orders_are_checked_by_every_rule(spark, shop):
    broken = {ref: rules for ref, rules in found(orders.validate_orders(spark, shop), "order_ref", "failed_rules")}
    every = ["missing_account", "bad_order_ts", "bad_amount", "bad_currency", "bad_status"]
    assert broken == {"A": [], "B": [], "C": [], "D": ["unknown_account"], "E": every}
    assert found(orders.find_orphan_order_accounts(spark, shop), "account_id") == [(77,)]


def test_orders_convert_at_the_last_quote(spark, shop):
    rates = found(fx.convert_orders_to_eur(spark, shop), "order_ref", "rate", "rate_quoted_at", "amount_eur")
    assert rates == [("A", D(1), None, D("15.47")), ("B", D("0.9"), MARCH[1], D("9.00")), ("C", None, None, None)]


def test_lines_are_checked_by_every_rule(spark, shop):
    checked = found(lines.validate_order_lines(spark, shop), "order_ref", "line_no", "failed_rules", "is_valid")
    bad = [row[:3] for row in checked if not row[3]]
    assert len(checked) == 8 and bad == [
        ("A", 3, ["unknown_product", "bad_quantity", "bad_price"]),
        ("Z", 1, ["unknown_order", "missing_product", "bad_quantity", "bad_price", "bad_discount"]),
    ]


def test_net_amounts_round_half_up(spark, shop):
    amounts = found(lines.order_line_net_amount(spark, shop), "order_ref", "line_no", "net_amount")
    assert ("A", 2, D("-2.53")) in amounts and ("A", 1, D("18.00")) in amounts and len(amounts) == 6


def test_revenue_of_the_current_lines(spark, shop, tmp_path):
    fact = found(lines.load_order_lines_fact(spark, shop), "order_ref", "line_no", "net_amount_eur")
    assert fact == [("A", 1, D("18.00")), ("A", 2, D("-2.53")), ("B", 1, D("9.00")), ("C", 1, None)]
    rollup = lines.revenue_rollup_country_category(spark, shop)
    assert found(rollup, *rollup.columns) == wanted(
        ("DE", "tools", 0, 2, 5, D("18.00")),
        ("DE", None, 0, 1, -1, D("-2.53")),
        ("FR", "tools", 0, 1, 1, D("9.00")),
        ("DE", None, 1, 3, 4, D("15.47")),
        ("FR", None, 1, 1, 1, D("9.00")),
        (None, None, 3, 4, 5, D("24.47")),
    )
    mart = lines.build_daily_revenue_mart(spark, shop)
    assert found(mart, *mart.columns) == wanted(
        (DAYS[0], "DE", "tools", 2, 2, 5, D("18.00"), 1, D("18.00")),
        (DAYS[0], "DE", None, 1, 1, -1, D("-2.53"), 0, D("-2.53")),
        (DAYS[2], "FR", "tools", 1, 1, 1, D("9.00"), 0, D("9.00")),
    )
    best = found(lines.top_products_per_category(spark, shop), "category", "rank", "product_id", "units")
    assert best == wanted(("tools", 1, 1, 6), (None, 1, 2, -1))

    star = str(tmp_path / "star")
    keyed = lines.build_order_star(spark, shop, star)
    for name, key, size in (("account", "account_key", 2), ("product", "product_key", 2), ("date", "date_key", 2)):
        dimension = spark.read.parquet(f"{star}/dim_{name}")
        assert dimension.count() == size and keyed.join(dimension, key).count() == keyed.count() == 4


def test_lines_against_their_orders(spark, shop):
    # Only C's lines do not add up to its total.
    assert found(lines.order_total_mismatch(spark, shop), "order_ref", "difference") == [("C", D("7.00"))]
    names = dict(found(lines.enrich_lines_with_products(spark, shop).where("line_no = 3 or order_ref = 'B'"), "order_ref", "product_name"))
    assert names == {"A": "unknown product", "B": "Saw"}
    nested = {ref: json.loads(text) for ref, text in found(lines.nest_order_lines_json(spark, shop), "order_ref", "lines_json")}
    assert [item["line_no"] for item in nested["A"]] == [1, 2, 3] and nested["A"][0]["quantity"] == 2


def test_accounts_between_two_extracts(spark, shop):
    changes = found(accounts.diff_account_snapshots(spark, shop), "account_id", "change", "changed_columns")
    assert changes == [(1, "updated", ["full_name"]), (2, "updated", ["city", "credit_limit"]), (3, "deleted", []), (4, "inserted", [])]
    table = found(accounts.upsert_account_snapshot(spark, shop), "account_id", "loaded_from")
    assert table == [(1, DAYS[8]), (2, DAYS[8]), (3, DAYS[0]), (4, DAYS[8])]
    assert found(accounts.scale_credit_limits(spark, shop), "account_id", "scaled") == [(1, 0.0), (2, 1.0), (4, 0.5)]
    phones = found(accounts.normalize_phone_numbers(spark, shop), "phone", "digits", "phone_norm")
    assert phones == [("(0)", "0", "0"), ("+49 (30) 12-34", "49301234", "+49301234")]
    masked = found(accounts.mask_account_pii(spark, shop), "email_domain", "phone_last2")
    assert ("example.org", "34") in masked
