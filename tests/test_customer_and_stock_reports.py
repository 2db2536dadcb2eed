"""Per-customer order counts and slow-moving stock against the same results in SQL."""

from __future__ import annotations

from quarry.plans import retail_reports
from tests.oracle import assert_matches


def test_orders_and_products_per_customer(spark, small_dir):
    assert_matches(retail_reports.salted_key_aggregate(spark, small_dir), small_dir,
                   retail_reports.SALTED_KEY_AGGREGATE_SQL)


def test_slow_moving_products(spark, small_dir):
    assert_matches(retail_reports.slow_moving_products(spark, small_dir), small_dir,
                   retail_reports.SLOW_MOVING_PRODUCTS_SQL)
