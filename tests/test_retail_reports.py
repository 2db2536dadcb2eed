"""Retail reports against their SQL statements, plus skew and law checks."""

from __future__ import annotations

import pytest

from quarry.operators.joins import skew_safe_join
from quarry.plans import retail, retail_reports as rr
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", [
    "customer_spend", "named_customer_spend", "top_spending_customer", "top3_customers_by_spend",
    "segment_avg_order_value", "city_sales_totals", "orders_with_customer_segment",
    "monthly_category_revenue_pivot", "top_products_per_category", "order_profile",
    "products_in_both_years", "customers_without_orders", "loyalty_dense_rank",
    "duplicate_emails", "single_use_emails", "orders_per_customer", "rejected_order_rows",
    "retail_rejection_report",
])
def test_reports_match_sql(spark, mid_dir, name):
    job = getattr(rr, name)
    sql = getattr(rr, name.upper() + "_SQL")
    got = assert_matches(job(spark, mid_dir), mid_dir, sql, rel=1e-9, abs_tol=1e-6)
    assert got


def test_salted_join_equals_plain_join(spark, mid_dir):
    tables = retail.curated_tables(spark, mid_dir)
    cust = tables["customers"].select("customer_id", "segment", "city")
    plain = tables["orders"].join(cust, "customer_id")
    salted = skew_safe_join(tables["orders"], cust, ["customer_id"], "inner", rows_per_task=5)
    assert sorted(plain.collect()) == sorted(salted.select(*plain.columns).collect())


def test_salted_semi_and_anti_keep_meaning(spark):
    # Made-up rows: key 1 is hot, key 3 has no partner, key None never matches.
    big = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 0), (None, 0)],
                                "k int, v int")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k int, name string")
    for how in ("left_semi", "left_anti", "left", "inner"):
        plain = big.join(dim, ["k"], how)
        salted = skew_safe_join(big, dim, ["k"], how, rows_per_task=4)
        assert sorted(plain.collect(), key=str) == sorted(salted.select(*plain.columns).collect(), key=str), how


def test_emails_partition_the_normalised_set(spark, mid_dir):
    dup = {r.email for r in rr.duplicate_emails(spark, mid_dir).collect()}
    single = {r.email for r in rr.single_use_emails(spark, mid_dir).collect()}
    every = {r.email for r in rr._normalised_emails(spark, mid_dir).distinct().collect()}
    assert not dup & single and dup | single == every
