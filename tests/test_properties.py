"""Property tests: the scale-oriented operators against brute-force Python
versions on generated rows (few examples each, as every example runs Spark
jobs)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.operators.dedupe import first_per_key
from quarry.operators.joins import skew_safe_join
from quarry.operators.ordering import with_group_numbers
from quarry.operators.sessions import sessionize
from quarry.operators.windows import neighbour_values

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2026, 3, 1)

events_st = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]),
                               st.integers(min_value=0, max_value=3 * 86400)),
                     min_size=1, max_size=60)


def brute_sessions(events, gap):
    out = []
    for key in sorted({k for k, _ in events}):
        times = sorted(t for k, t in events if k == key)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > gap:
                out.append((key, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((key, start, last, n))
    return sorted(out)


@SETTINGS
@given(events=events_st, gap=st.sampled_from([60, 1800, 7200]),
       bucket=st.sampled_from([600, 3600, 86400]))
def test_sessionize_matches_brute_force(spark, events, gap, bucket):
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=s)) for k, s in events],
                               "ip string, ts timestamp")
    got = sorted((r.ip, int((r.session_start - T0).total_seconds()),
                  int((r.session_end - T0).total_seconds()), r.num_requests)
                 for r in sessionize(df, "ip", "ts", gap, bucket_seconds=bucket).collect())
    assert got == brute_sessions(events, gap)


rows_st = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 5),
                             st.one_of(st.none(), st.integers(-9, 9))),
                   min_size=1, max_size=40)


@SETTINGS
@given(rows=rows_st)
def test_neighbour_values_match_brute_force(spark, rows):
    data = [(i, k, dt.date(2026, 1, 1) + dt.timedelta(days=d), v) for i, (k, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, day date, v int")
    got = {r.id: (r.prev_value, r.next_value)
           for r in neighbour_values(df, "k", "day", "id", "v").collect()}
    want = {}
    for key in {"x", "y"}:
        seq = sorted((d, i, v) for i, k, d, v in data if k == key)
        for j, (_, i, _) in enumerate(seq):
            want[i] = (seq[j - 1][2] if j > 0 else None, seq[j + 1][2] if j + 1 < len(seq) else None)
    assert got == want


@SETTINGS
@given(rows=rows_st)
def test_first_per_key_and_group_numbers(spark, rows):
    df = spark.createDataFrame(rows, "k string, a int, v int")
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], [F.col("a")]).collect())
    want = sorted(min((r for r in rows if r[0] == key),
                      key=lambda r: (r[1], r[2] is not None, r[2] if r[2] is not None else 0))
                  for key in {r[0] for r in rows})
    assert got == want
    numbered = with_group_numbers(df, ["k"], [F.asc("a"), F.asc_nulls_first("v")], "n", partitions=3)
    for key in {r[0] for r in rows}:
        ns = sorted(r.n for r in numbered.where(F.col("k") == key).collect())
        assert ns == list(range(1, sum(1 for r in rows if r[0] == key) + 1))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, 3, None]), st.integers(0, 9)),
                     min_size=1, max_size=50),
       budget=st.integers(1, 10), how=st.sampled_from(["inner", "left", "left_semi", "left_anti"]))
def test_salted_join_equals_plain_join(spark, rows, budget, how):
    big = spark.createDataFrame(rows, "k int, v int")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k int, name string")
    plain = sorted(map(str, big.join(dim, ["k"], how).collect()))
    salted = skew_safe_join(big, dim, ["k"], how, rows_per_task=budget)
    assert sorted(map(str, salted.select(*big.join(dim, ["k"], how).columns).collect())) == plain
