"""Sessions closed while the log still arrives, against sessions of the whole log."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.streaming.closed_sessions import STREAMING_CLOSED_SESSIONS_SQL, follow_log, streaming_closed_sessions
from tests.oracle import assert_matches


def line(ip, ts):
    return f'{ip} - - [{ts:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" 200 5 "-" "-"'


def sessions_of(events, gap=dt.timedelta(minutes=30)):
    found = []
    for ip, ts in sorted(events):
        if found and found[-1][0] == ip and ts - found[-1][2] <= gap:
            found[-1][2:] = ts, found[-1][3] + 1
        else:
            found.append([ip, ts, ts, 1])
    return [tuple(f) for f in found]


def test_whole_log_matches_sql(spark, small_dir, tmp_path):
    assert assert_matches(streaming_closed_sessions(spark, small_dir, output=str(tmp_path)), small_dir,
                          STREAMING_CLOSED_SESSIONS_SQL)
    valid = spark.read.parquet(f"{tmp_path}/late").count() + streaming_closed_sessions(
        spark, small_dir, max_files_per_trigger=None).groupBy().sum("num_requests").first()[0]
    from quarry.plans.access_logs import valid_requests
    assert valid == valid_requests(spark, small_dir).count()


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_batches_and_restarts_change_nothing(spark, tmp_path, files_per_batch):
    # Log lines made up for the test: seven days, one of them quiet, each delivered in two files.
    rng = random.Random(7)
    day = dt.datetime(2026, 3, 1)
    in_time, late = [], []
    for i in (0, 1, 2, 5, 6, 20):
        arrival = day + dt.timedelta(days=i)
        own = [(rng.choice("abc"), arrival + dt.timedelta(minutes=rng.choice([-1440, -31, -30, 0, 10, 29, 30, 1400]) + 30 * rng.randint(0, 9)))
               for _ in range(40)]
        own += [("a", arrival - dt.timedelta(days=1, seconds=1)), ("b", arrival - dt.timedelta(days=9))]
        for ip, ts in own:
            (late if ts < arrival - dt.timedelta(days=1) else in_time).append((ip, ts))
        for part in (own[::2], own[1::2]):
            spark.createDataFrame([(f"web/{arrival:%Y-%m-%d}.log", line(*e)) for e in part] + [("x", "no request")],
                                  "log_file string, value string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        got = follow_log(spark, f"{tmp_path}/in", f"{tmp_path}/checkpoint", f"{tmp_path}/out", max_files_per_trigger=files_per_batch)
        assert sorted(map(tuple, got.collect())) == sessions_of(in_time)
    assert sorted((r.ip, r.ts) for r in spark.read.parquet(f"{tmp_path}/out/late").collect()) == sorted(late)
    kept = {r.batch: r["count"] for r in spark.read.parquet(f"{tmp_path}/out/open").where("ip is not null").groupBy("batch").count().collect()}
    assert kept[max(kept)] < len(sessions_of(in_time)) / 2
