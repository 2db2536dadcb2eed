"""Reports beyond the curation: repeat-purchase gaps and traffic profiles."""

from __future__ import annotations

import pytest

from quarry.plans import access_logs, movies, retail_reports
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql", [
    (retail_reports.customer_order_gaps, retail_reports.CUSTOMER_ORDER_GAPS_SQL),
    (access_logs.hourly_status_profile, access_logs.HOURLY_STATUS_PROFILE_SQL),
    (access_logs.session_length_histogram, access_logs.SESSION_LENGTH_HISTOGRAM_SQL),
    (movies.movie_rating_trend, movies.MOVIE_RATING_TREND_SQL),
], ids=["customer_order_gaps", "hourly_status_profile", "session_length_histogram",
        "movie_rating_trend"])
def test_added_reports_match_sql(spark, mid_dir, job, sql):
    assert assert_matches(job(spark, mid_dir), mid_dir, sql, abs_tol=1e-6)


def test_histogram_covers_every_session(spark, mid_dir):
    hist = access_logs.session_length_histogram(spark, mid_dir).collect()
    assert sum(r.num_sessions for r in hist) == access_logs.access_sessions(spark, mid_dir).count()
