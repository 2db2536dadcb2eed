"""Publishing jobs: results against SQL, reruns, layout and plan checks."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from quarry.plans import publishing, retail
from quarry.sinks.tables import delete_where, publish_table, update_where
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", [
    "retail_curation", "publish_partitioned_sales", "bucketed_sales_join",
    "product_table_changes", "customer_upsert", "customer_spend_text_export", "customer_data_erasure",
])
def test_publishing_matches_sql(spark, mid_dir, name):
    got = assert_matches(getattr(publishing, name)(spark, mid_dir), mid_dir,
                         getattr(publishing, name.upper() + "_SQL"))
    assert got


def test_rerun_replaces_tables(spark, small_dir):
    first = publishing.retail_curation(spark, small_dir).count()
    second = publishing.retail_curation(spark, small_dir).count()
    assert first == second == retail.sales_fact(spark, small_dir).count()


def test_table_audit(spark, small_dir):
    rows = {r.table_name: r for r in publishing.table_audit(spark, small_dir).collect()}
    assert {k: v.num_columns for k, v in rows.items()} == {
        "customers": 14, "products": 10, "orders": 11, "sales": 22}
    assert rows["sales"].num_rows == retail.sales_fact(spark, small_dir).count()
    assert all(r.num_files > 0 and r.size_bytes > 0 for r in rows.values())


def test_bucketed_join_has_no_shuffle(spark, small_dir):
    # Small tables would be broadcast; switch that off to see the bucketed plan.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = publishing.bucketed_sales_join(spark, small_dir)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan, plan


def test_month_read_prunes_partitions(spark, small_dir):
    df = publishing.publish_partitioned_sales(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan, plan


def files_by_month(spark, name):
    return {(r.order_year, r.order_month): r.files for r in spark.table(name).groupBy("order_year", "order_month").agg(
        F.sort_array(F.collect_set("_metadata.file_path")).alias("files")).collect()}


def test_erasure_rewrites_only_months_of_erased_customers(spark, mid_dir):
    raw = retail.sales_fact(spark, mid_dir)
    after = publishing.customer_data_erasure(spark, mid_dir)
    name, customers = "retail.sales_with_erasure", "retail.customers_with_erasure"
    blank = {(r[0], r[1]) for r in after.where("customer_name is null").select(
        F.year("order_date"), F.month("order_date")).distinct().collect()}
    files = files_by_month(spark, name)
    assert blank and max(blank) < (2026, 1)
    folder = {month: {path.split("/order_year")[0] for path in paths} for month, paths in files.items()}
    first = folder[(2026, 1)]
    assert all((folder[month] != first) == (month in blank) for month in folder)
    assert after.agg(F.count("*"), F.sum("total_amount")).first() == raw.agg(F.count("*"), F.sum("total_amount")).first()

    publishing.erase_customers(spark, customers, name, "2026-01-01")
    assert files_by_month(spark, name) == files


def test_changes_leave_other_partitions_and_running_readers_alone(spark):
    rows = [(1, "a b"), (2, "it's"), (3, "it's"), (4, None), (5, "x/y=%")]
    name = publish_table(spark.createDataFrame(rows, "id int, part string"), "scratch_tests", "changed", ["part"])
    running = spark.table(name).toLocalIterator()
    seen = [next(running).id]
    update_where(spark, name, F.col("id") == 2, {"id": F.lit(20)})
    update_where(spark, name, F.col("id") == 4, {"id": F.lit(40)})
    delete_where(spark, name, F.col("id").isin(5, 3))
    assert sorted(map(tuple, spark.table(name).collect()), key=str) == [(1, "a b"), (20, "it's"), (40, None)]
    assert sorted(seen + [r.id for r in running]) == [1, 2, 3, 4, 5]
    delete_where(spark, name, F.col("id") > 0)
    assert spark.table(name).isEmpty()
