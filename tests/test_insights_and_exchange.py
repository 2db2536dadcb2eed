"""Histories, funnels, recommendations and file exchange against SQL or plain Python."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from quarry.operators.graph import influence, node_ids, undirected_edges
from quarry.plans import (access_logs, app_logs, customer_insights, recommendations, sales_sharing, wallet)
from tests.oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (customer_insights.customer_history, customer_insights.CUSTOMER_HISTORY_SQL),
    (customer_insights.customer_cohort_retention, customer_insights.CUSTOMER_COHORT_RETENTION_SQL),
    (sales_sharing.sales_documents, sales_sharing.SALES_DOCUMENTS_SQL),
    (sales_sharing.curated_sql_report, sales_sharing.CURATED_SQL_REPORT_SQL),
    (access_logs.purchase_funnel, access_logs.PURCHASE_FUNNEL_SQL),
    (customer_insights.point_in_time_sales, customer_insights.POINT_IN_TIME_SALES_SQL),
    (wallet.monthly_account_statements, wallet.MONTHLY_ACCOUNT_STATEMENTS_SQL),
    (app_logs.new_error_messages, app_logs.NEW_ERROR_MESSAGES_SQL),
], ids=lambda value: getattr(value, "__name__", ""))
def test_matches_sql(spark, small_dir, job, sql):
    assert assert_matches(job(spark, small_dir), small_dir, sql)


def test_recommendations_match_sql(spark, mid_dir):
    assert assert_matches(recommendations.user_recommendations(spark, mid_dir), mid_dir,
                          recommendations.USER_RECOMMENDATIONS_SQL)


def test_ledger_and_quarantine_hold_every_transaction_once(spark, small_dir, tmp_path):
    ledger = wallet.wallet_ledger_load(spark, small_dir, output=str(tmp_path))
    loaded = assert_matches(ledger, small_dir, wallet.WALLET_LEDGER_SQL)
    undated = spark.read.parquet(f"{tmp_path}/quarantine")
    raw = spark.read.parquet(os.path.join(small_dir, "wallet_txns.parquet"))
    assert undated.columns == raw.columns
    assert sorted([r[0] for r in loaded] + [r.txn_id for r in undated.collect()]) == sorted(
        r.txn_id for r in raw.collect())


def test_documents_of_one_line_read_the_same(spark, tmp_path):
    # A sale made up for the test.
    (tmp_path / "sale.json").write_text(
        '{"order": {"id": 9007199254740993, "date": "2026-02-01", "total": 0.10},'
        ' "customer": {"id": 1, "name": " \\"Zoë\\"  O "}}\n', encoding="utf-8")
    row = sales_sharing.read_documents(spark, str(tmp_path), between="\n").first()
    assert (row.order_id, row.order_total, row.customer_name, row.product_id) == (
        9007199254740993, Decimal("0.10"), ' "Zoë"  O ', None)


def test_influence_solves_its_equations(spark):
    lines = spark.createDataFrame([("1 2 3 4 5",), ("2 3 3 2",), ("6 7",), ("8",), ("9 9",), ("",)], "value string")
    got = {r.node_id: r.score for r in influence(node_ids(lines), undirected_edges(lines)).collect()}
    near = {1: [2, 3, 4, 5], 2: [1, 3], 3: [1, 2], 4: [1], 5: [1], 6: [7], 7: [6], 8: [], 9: []}
    want = dict.fromkeys(near, 1 / 9)
    for _ in range(200):
        idle = want[8] + want[9]
        want = {v: 0.15 / 9 + 0.85 * (sum(want[u] / len(near[u]) for u in near[v]) + idle / 9) for v in near}
    assert got == pytest.approx(want, rel=1e-3)


def test_predictions_beat_the_mean(spark, mid_dir, tmp_path):
    from pyspark.sql import functions as F

    got = recommendations.rating_predictions(spark, mid_dir, output=str(tmp_path))
    split = spark.read.parquet(f"{tmp_path}/split")
    mean = split.where("split = 'train'").agg(F.avg("rating")).first()[0]
    always_mean = recommendations.prediction_error(got.withColumn("predicted", F.lit(mean))).first()
    error = spark.read.parquet(f"{tmp_path}/error").first()
    assert error.num_ratings == split.where("split = 'test' and rating is not null").count()
    assert error.rmse <= 0.9 * always_mean.rmse
    assert got.where("predicted is null or predicted not between 1 and 5").isEmpty()


def test_predictions_without_any_known_rating(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, None)], "user_id long, movie_id long, rating int")
    recommendations.train_offsets(rows, str(tmp_path))
    assert recommendations.predict_ratings(rows, str(tmp_path)).first().predicted == 3.0


def test_known_errors_without_a_service_are_not_new(spark, tmp_path):
    # Log lines made up for the test.
    rows = [(None, "2026-03-01 10:00:00 ERROR disk full"), (None, "2026-03-20 10:00:00 ERROR disk full"),
            (None, "2026-03-20 11:00:00 ERROR disk lost"), ("a", "2026-03-20 12:00:00 ERROR disk full")]
    spark.createDataFrame(rows, "service string, value string").write.parquet(f"{tmp_path}/app_log.parquet")
    got = app_logs.new_error_messages(spark, str(tmp_path)).collect()
    assert sorted((r.service or "", r.message) for r in got) == [("", "disk lost"), ("a", "disk full")]


def test_all_city_outputs_leave_out_customers_without_a_city(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from quarry.plans import retail_reports

    for name in ("shop_customers", "shop_products", "shop_orders"):
        rows = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "shop_customers":  # every customer whose id ends in 7 loses the city
            rows = rows.withColumn("city", F.when(~F.col("customer_id").endswith("7"), F.col("city")))
        rows.write.parquet(f"{tmp_path}/in/{name}.parquet")
    totals = retail_reports.city_sales_totals(spark, f"{tmp_path}/in", output=f"{tmp_path}/out")
    n = totals.groupBy().sum("num_orders").first()[0]
    segments = spark.read.parquet(f"{tmp_path}/out/segment_averages").groupBy().sum("num_orders").first()[0]
    assert 0 < segments <= n == spark.read.parquet(f"{tmp_path}/out/joined_orders").count()
    assert n < retail_reports.orders_with_customer_segment(spark, f"{tmp_path}/in").count()
