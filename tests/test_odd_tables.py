"""Every batch job runs on the odd tables (nulls, repeated rows and keys)
without failing, and keeps its documented laws there."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import (access_logs, app_logs, movies, publishing, rating_splits, retail,
                          retail_reports)

JOBS = [
    movies.popular_movies, movies.movie_rating_stats, movies.rating_value_counts,
    movies.ratings_per_genre, movies.top_movies_per_genre, movies.ratings_user_subset,
    movies.movie_distinct_raters_approx, movies.movie_similarity, movies.similar_movies,
    access_logs.access_log_parse, access_logs.lines_per_log_file, access_logs.requests_by_ip,
    access_logs.requests_by_endpoint, access_logs.requests_by_status,
    access_logs.successful_endpoints, access_logs.access_sessions,
    access_logs.distinct_ips_per_day_approx, access_logs.response_bytes_quantiles_approx,
    app_logs.log_level_counts, app_logs.error_messages, app_logs.error_tokens, app_logs.word_counts,
    retail.clean_customers, retail.clean_products, retail.clean_orders, retail.orphan_orders,
    retail.sales_fact,
    retail_reports.customer_spend, retail_reports.named_customer_spend,
    retail_reports.top_spending_customer, retail_reports.top3_customers_by_spend,
    retail_reports.segment_avg_order_value, retail_reports.city_sales_totals,
    retail_reports.orders_with_customer_segment, retail_reports.monthly_category_revenue_pivot,
    retail_reports.top_products_per_category, retail_reports.order_profile,
    retail_reports.products_in_both_years, retail_reports.customers_without_orders,
    retail_reports.loyalty_dense_rank, retail_reports.duplicate_emails,
    retail_reports.single_use_emails, retail_reports.orders_per_customer,
    retail_reports.rejected_order_rows, retail_reports.retail_rejection_report,
    publishing.retail_curation, publishing.product_table_changes, publishing.customer_upsert,
    rating_splits.ratings_kfold_split, rating_splits.ratings_holdout_per_user,
    rating_splits.ratings_quality_split,
]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_odd_tables(spark, odd_dir, job):
    job(spark, odd_dir).collect()


def test_parse_plus_quarantine_is_every_line(spark, odd_dir):
    lines = spark.read.parquet(os.path.join(odd_dir, "access_log.parquet"))
    parsed = access_logs.parse_requests(lines)
    counts = {r.is_valid: r["count"] for r in parsed.groupBy("is_valid").count().collect()}
    assert sum(counts.values()) == lines.count()


def test_sessions_sum_to_valid_lines(spark, odd_dir):
    sessions = access_logs.access_sessions(spark, odd_dir)
    total = sessions.agg(F.sum("num_requests")).first()[0]
    assert total == access_logs.valid_requests(spark, odd_dir).count()


def test_orphans_and_clean_orders_are_disjoint(spark, odd_dir):
    clean = {r.order_id for r in retail.clean_orders(spark, odd_dir).select("order_id").collect()}
    orphan = {r.order_id for r in retail.orphan_orders(spark, odd_dir).select("order_id").collect()}
    assert not clean & orphan


def test_customer_upsert_equals_full_curation(spark, odd_dir):
    merged = sorted(tuple(r) for r in publishing.customer_upsert(spark, odd_dir).collect())
    full = sorted(tuple(r) for r in retail.clean_customers(spark, odd_dir).collect())
    assert merged == full


@pytest.mark.parametrize("name", ["clean_customers", "clean_products", "clean_orders",
                                  "orphan_orders", "sales_fact"])
def test_curation_matches_sql_on_odd_tables(spark, odd_dir, name):
    from tests.oracle import assert_matches
    assert_matches(getattr(retail, name)(spark, odd_dir), odd_dir, getattr(retail, name.upper() + "_SQL"))


def test_movies_and_logs_match_sql_on_odd_tables(spark, odd_dir):
    from tests.oracle import assert_matches
    for job, sql in ((movies.movie_similarity, movies.MOVIE_SIMILARITY_SQL),
                     (access_logs.access_sessions, access_logs.ACCESS_SESSIONS_SQL),
                     (app_logs.error_messages, app_logs.ERROR_MESSAGES_SQL)):
        assert_matches(job(spark, odd_dir), odd_dir, sql)
