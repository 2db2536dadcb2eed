"""Log jobs against their SQL statements, plus edge cases on small rows."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.operators.sessions import sessionize
from quarry.plans import access_logs, app_logs
from tests.oracle import assert_matches, duck, rows_of_duck


@pytest.mark.parametrize("job,sql", [
    (access_logs.access_log_parse, access_logs.ACCESS_LOG_PARSE_SQL),
    (access_logs.lines_per_log_file, access_logs.LINES_PER_LOG_FILE_SQL),
    (access_logs.requests_by_ip, access_logs.REQUESTS_BY_IP_SQL),
    (access_logs.requests_by_endpoint, access_logs.REQUESTS_BY_ENDPOINT_SQL),
    (access_logs.requests_by_status, access_logs.REQUESTS_BY_STATUS_SQL),
    (access_logs.successful_endpoints, access_logs.SUCCESSFUL_ENDPOINTS_SQL),
    (access_logs.access_sessions, access_logs.ACCESS_SESSIONS_SQL),
    (app_logs.log_level_counts, app_logs.LOG_LEVEL_COUNTS_SQL),
    (app_logs.error_messages, app_logs.ERROR_MESSAGES_SQL),
    (app_logs.error_tokens, app_logs.ERROR_TOKENS_SQL),
    (app_logs.word_counts, app_logs.WORD_COUNTS_SQL),
])
def test_log_jobs_match_sql(spark, mid_dir, job, sql):
    got = assert_matches(job(spark, mid_dir), mid_dir, sql)
    assert got


def test_distinct_ips_within_five_percent(spark, mid_dir):
    got = dict(access_logs.distinct_ips_per_day_approx(spark, mid_dir).collect())
    exact = dict(rows_of_duck(duck(mid_dir), access_logs.DISTINCT_IPS_PER_DAY_EXACT_SQL))
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n)


def test_bytes_quantiles_within_rank_bound(spark, mid_dir):
    con = duck(mid_dir)
    values = {}
    for status, size in rows_of_duck(con, "WITH v AS (" + access_logs.VALID_REQUESTS_SQL
                                     + ") SELECT status, bytes FROM v WHERE bytes IS NOT NULL"):
        values.setdefault(status, []).append(size)
    got = access_logs.response_bytes_quantiles_approx(spark, mid_dir).collect()
    assert {r.status for r in got} == set(values)
    for r in got:
        vals = sorted(values[r.status])
        n = len(vals)
        assert r.num_rows == n
        for q, est in ((0.5, r.p50_bytes), (0.9, r.p90_bytes), (0.99, r.p99_bytes)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(vals) if x == est]
            assert ranks, (r.status, q, est)
            slack = max(1, 0.01 * n)
            assert min(abs(k - target) for k in ranks) <= slack


def test_parse_edge_lines(spark):
    # Made-up log lines covering the valid layout and typical breakage.
    lines = [
        ("f", '10.0.0.1 - bob [02/Mar/2026:02:06:26 -0500] "GET /a?x=1 HTTP/1.1" 200 512 "-" "agent x"'),
        ("f", '10.0.0.1 - - [31/Feb/2026:02:06:26 +0000] "GET / HTTP/1.1" 200 - "-" "-"'),
        ("f", '10.0.0.2 - - [02/Mar/2026:02:06:26 +0000] "-" 400 0 "-" "-"'),
        ("f", '10.0.0.3 - - [02/Mar/2026:02:06:26 +0000] "GET /b HTTP/1.1" 304 - "r e f" ""'),
        ("f", ""),
        ("f", "10.0.0.4 -"),
    ]
    df = spark.createDataFrame(lines, "log_file string, value string")
    rows = {r.ip: r for r in access_logs.parse_requests(df).where("is_valid").collect()}
    assert set(rows) == {"10.0.0.1", "10.0.0.3"}
    a = rows["10.0.0.1"]
    assert a.ts == dt.datetime(2026, 3, 2, 7, 6, 26)
    assert (a.remote_user, a.method, a.path, a.protocol, a.status, a.bytes, a.referer, a.agent) == \
        ("bob", "GET", "/a?x=1", "HTTP/1.1", 200, 512, "-", "agent x")
    b = rows["10.0.0.3"]
    assert (b.remote_user, b.bytes, b.referer, b.agent) == (None, None, "r e f", "")


def test_sessions_exact_gap_and_buckets(spark):
    t0 = dt.datetime(2026, 3, 1, 23, 40, 0)
    m = dt.timedelta(minutes=1)
    # Made-up events: exact 30-minute gap stays, 31 minutes breaks, midnight crossing.
    events = [("a", t0), ("a", t0 + 30 * m), ("a", t0 + 30 * m), ("a", t0 + 61 * m),
              ("a", t0 + 200 * m), ("b", t0), ("b", None), (None, t0)]
    df = spark.createDataFrame(events, "ip string, ts timestamp")
    for bucket in (60, 3600, 86400):
        got = sorted(tuple(r) for r in sessionize(df, "ip", "ts", 1800, bucket_seconds=bucket).collect())
        assert got == [("a", t0, t0 + 30 * m, 3), ("a", t0 + 61 * m, t0 + 61 * m, 1),
                       ("a", t0 + 200 * m, t0 + 200 * m, 1), ("b", t0, t0, 1)]
