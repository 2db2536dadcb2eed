"""Linked accounts, products bought together and the demand forecast."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import linked_groups as linked_groups_module
from quarry.operators.linked_groups import linked_groups
from quarry.plans import customer_insights, product_insights
from tests.oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (customer_insights.linked_customer_accounts, customer_insights.LINKED_CUSTOMER_ACCOUNTS_SQL),
    (product_insights.products_bought_together, product_insights.PRODUCTS_BOUGHT_TOGETHER_SQL),
], ids=lambda value: getattr(value, "__name__", ""))
def test_matches_sql(spark, mid_dir, job, sql):
    assert assert_matches(job(spark, mid_dir), mid_dir, sql)


def test_long_chains_and_common_keys_form_whole_groups(spark):
    pick = random.Random(5)
    ids = pick.sample(range(1000, 9000), 300)
    chain = [(a, f"link {i}") for i, pair in enumerate(zip(ids, ids[1:])) for a in pair]
    common = [(i, "office") for i in range(200, 400)]
    rows = chain + common + common[:9] + [(1, "alone"), (2, None), (None, "office"), (None, "link 3")]
    links = spark.createDataFrame(pick.sample(rows, len(rows)), "id long, key string")
    got = {r.id: r.root for r in linked_groups(links, "id", "key").collect()}
    assert got == {i: min(ids) for i in ids} | {i: 200 for i in range(200, 400)}
    assert linked_groups(links.where("id = 1"), "id", "key").isEmpty()


def test_accounts_link_by_any_spelling(spark):
    # Contact data made up for the test.
    rows = [(5, "Ann@example.com", "555-010-0001"), (3, "ann@EXAMPLE.com", "555-010-0002"),
            (4, "bob@example.com", "+1 (555) 010 0002"), (6, "eve@example.com", "5550100009")]
    got = customer_insights.linked_accounts(spark.createDataFrame(rows, "customer_id long, email string, phone string"))
    assert sorted(map(tuple, got.collect())) == [(3, 3, 3), (4, 3, 3), (5, 3, 3), (6, 6, 1)]


def test_linking_accounts_broadcasts_nothing(spark, monkeypatch):
    plans = []
    write = linked_groups_module.materialize
    monkeypatch.setattr(linked_groups_module, "materialize", lambda df, path: plans.append(df) or write(df, path))
    # Contact data made up for the test.
    rows = [(i, f"a{i // 2}@example.com", f"555010{(i + 1) // 2:04}") for i in range(20)]
    got = customer_insights.linked_accounts(spark.createDataFrame(rows, "customer_id long, email string, phone string"))
    assert {r.group_id for r in got.collect()} == {0}
    for df in [*plans, got]:
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def test_forecast_beats_the_month_before_and_ignores_later_orders(spark, mid_dir, tmp_path):
    got = product_insights.product_demand_forecast(spark, mid_dir, output=f"{tmp_path}/a")
    error = spark.read.parquet(f"{tmp_path}/a/error").first()
    assert error.num_products == got.count() and error.rmse <= 0.85 * error.rmse_of_month_before
    assert got.where("predicted is null or predicted < 0 or restock <> (predicted > stock_quantity)").isEmpty()
    monthly = spark.read.parquet(f"{tmp_path}/a/monthly_units")
    products = got.select("product_id")
    month = 2026 * 12 + 3
    later = monthly.withColumn("units", F.when(F.col("month") < month, F.col("units")).otherwise(10_000))
    assert sorted(product_insights.forecast_units(products, monthly, month).collect()) == sorted(
        product_insights.forecast_units(products, later, month).collect())
    early = product_insights.product_demand_forecast(spark, mid_dir, datetime.date(1999, 1, 1), f"{tmp_path}/b")
    assert early.where("predicted <> 0 or units_sold <> 0").isEmpty() and early.count() == got.count()
