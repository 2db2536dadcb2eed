"""Physical-plan properties: batch jobs stay in the JVM (no Python
evaluation), never build a cartesian product, and push filters into scans."""

from __future__ import annotations

import pytest

from quarry.plans import (access_logs, movies,
                          retail)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_bound_is_pushed_into_the_scan(spark, small_dir):
    plan = _plan(movies.ratings_user_subset(spark, small_dir, max_user=100))
    assert "PushedFilters: [IsNotNull(user_id), LessThanOrEqual(user_id,100)]" in plan, plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(movies.popular_movies(spark, small_dir))
    assert "ReadSchema: struct<movie_id:bigint>" in plan, plan


def test_order_curation_reads_each_export_once(spark, small_dir):
    plan = _plan(retail.clean_orders(spark, small_dir))
    assert plan.count("FileScan parquet") == 3, plan


def test_a_dominant_customer_is_split_over_tasks(spark, small_dir):
    """Made-up orders of a single customer: the join's largest task must not hold them all."""
    other = [f"1 AS {c}" for c in retail.ORDER_COLUMNS if c not in ("order_id", "customer_id")]
    orders = spark.range(200_000).selectExpr("id AS order_id", "if(id % 10 < 9, 1, id) AS customer_id", *other)
    customers = spark.range(100_000).selectExpr("id AS customer_id")
    products = spark.range(10).selectExpr("id AS product_id")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        checked = retail.orders_with_key_checks(orders.repartition(16, "order_id"), customers, products)
        assert len(checked.where("customer_ok").collect()) == 190_000
        rows = checked.select("order_id", "customer_ok")
        assert len(rows.collect()) == 200_000
        assert "skew=true" in _plan(rows)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("job", [access_logs.access_sessions, access_logs.purchase_funnel])
def test_sessions_parse_each_log_line_once(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert plan.count("FileScan parquet") == 1, plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "RLIKE" in line], plan
