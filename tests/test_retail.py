"""Retail curation against its SQL statements, plus rule edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry.plans import retail
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (retail.clean_customers, retail.CLEAN_CUSTOMERS_SQL),
    (retail.clean_products, retail.CLEAN_PRODUCTS_SQL),
    (retail.clean_orders, retail.CLEAN_ORDERS_SQL),
    (retail.orphan_orders, retail.ORPHAN_ORDERS_SQL),
    (retail.sales_fact, retail.SALES_FACT_SQL),
])
def test_curation_matches_sql(spark, mid_dir, job, sql):
    got = assert_matches(job(spark, mid_dir), mid_dir, sql)
    assert got


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_money_rules(spark):
    from pyspark.sql import functions as F
    from quarry.functions.cleaning import parse_decimal
    from quarry.plans.retail import _money_text
    got = _one(spark, parse_decimal(_money_text("v")),
               ["$10.99", "12,50", "1,234.99", "NULL", "-5", ".3", "abc", "0", "$$1", "7.005"])
    assert got == [Decimal("10.99"), Decimal("12.50"), None, None, Decimal("-5.00"),
                   Decimal("0.30"), None, Decimal("0.00"), None, Decimal("7.01")]


def test_dates_flags_and_integers(spark):
    from quarry.functions.cleaning import parse_date, parse_flag, parse_integer
    assert _one(spark, parse_date("v"), ["2024-02-29", "2023-02-29", "2024/03/05", "03/05/2024",
                                         "2024-3-5", "17-03-2022", ""]) == [
        dt.date(2024, 2, 29), None, dt.date(2024, 3, 5), dt.date(2024, 3, 5), None, None, None]
    assert _one(spark, parse_flag("v"), ["TRUE", "Yes", "y", "1", "No", "0", "maybe", "t", None]) == [
        True, True, True, True, False, False, None, None, None]
    assert _one(spark, parse_integer("v", "int"), ["12", "-5", "12.5", " 7", "1,250", "99999999999"]) == [
        12, -5, None, None, None, None]


def test_text_rules(spark):
    from quarry.functions.cleaning import canonicalize, nullify_tokens, title_case, trim_spaces
    assert _one(spark, title_case("v"), ["oFFICE  supplies", "o'neil-smith", "", None]) == [
        "Office  Supplies", "O'neil-smith", "", None]
    assert _one(spark, trim_spaces("v"), ["  a b ", "\tx", "   "]) == ["a b", "\tx", None]
    assert _one(spark, nullify_tokens("v"), ["n/a", "None", "", "12"]) == [None, None, None, "12"]
    assert _one(spark, canonicalize("v", {"visa": "Credit Card"}, False, True), ["VISA", "Bitcoin"]) == [
        "Credit Card", None]
    assert _one(spark, canonicalize("v", {"US": "USA"}, True), ["US", "us", "Canada"]) == [
        "USA", "us", "Canada"]


def test_order_rules_on_made_up_rows(spark):
    # Made-up raw order rows, one per rule.
    rows = [
        ("500006", "1", "p1001", "2025-01-01", "2025-01-02", "3", "$39.95", "10", "x", "visa", "delivered"),
        ("500007", "1", "P1001", "2025-01-01", "", "1", "5.00", "", "x", "cash", "Pending"),
        ("500008", "1", "P1001", "2025-01-01", "2025-01-01", "0", "5.00", "abc", "x", "Cash", "cancelled"),
        ("500009", "1", "P1001", "2025-01-01", "2025-01-03", "-1", "5.00", "0", "x", "Cash", "Returned"),
        ("500010", "1", "P1001", "2025-01-01", "2025-01-03", "1", "5.00", "150", "x", "Cash", "Shipped"),
        ("500011", "1", "P1001", "2025-01-05", "2025-01-03", "1", "5.00", "0", "x", "Cash", "Shipped"),
        ("500012", "1", "P1001", "2025-01-01", "2025-01-03", "1", "N/A", "0", "x", "Cash", "Shipped"),
        ("500013", "1", "P1001", "2025-01-01", "2025-01-03", "2", "5.00", "12.5", "x", "Bitcoin", "Shipped"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in retail.ORDER_COLUMNS))
    got = {r.order_id: r for r in retail.orders_passing_field_rules(raw).collect()}
    assert set(got) == {500006, 500008}
    a = got[500006]
    assert (a.product_id, a.payment_method, a.order_status) == ("P1001", "Credit Card", "Delivered")
    assert a.total_amount == Decimal("107.87")          # 3 * 39.95 * 0.9 = 107.865, half-up
    b = got[500008]
    assert (b.quantity, b.discount_pct, b.total_amount, b.order_status) == (0, 0, Decimal("0.00"), "Cancelled")
