"""Stored summaries, sums and distances that answer later questions, against direct answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.operators.graph import distance_bounds, hop_distances, hops_from, pair_distances, undirected_edges
from quarry.operators.similarity import co_rating_sums, item_stats, sums_added, sums_between, sums_within
from quarry.plans import access_logs, characters, similarity_updates
from tests.oracle import assert_matches, duck


def test_hub_distances_match_sql(spark, small_dir):
    assert assert_matches(characters.character_hub_distances(spark, small_dir), small_dir,
                          characters.CHARACTER_HUB_DISTANCES_SQL)


def test_pairs_are_answered_as_by_single_searches(spark):
    # A chain, a star and a separate pair, made up for the test.
    lines = spark.createDataFrame([("1 2",), ("2 3",), ("3 4",), ("4 5",), ("10 11 12 13 1",), ("20 21",)], "value string")
    edges = undirected_edges(lines)
    nodes = [1, 2, 3, 4, 5, 10, 11, 13, 20, 21, 99]
    pairs = spark.createDataFrame([(a, b) for a in nodes for b in nodes], "a long, b long")
    index = hops_from(spark.createDataFrame([(10,), (3,)], "node_id long"), edges, 10).withColumnRenamed("source", "hub_id")
    single = {(a, r.node_id): r.hops for a in nodes for r in hop_distances(spark, edges, a, 4).collect()}
    got = {(r.a, r.b): r.hops for r in pair_distances(pairs, edges, index, 4).collect()}
    assert got == {(a, b): single.get((a, b)) for a in nodes for b in nodes}
    for r in distance_bounds(pairs, index).where("least is not null").collect():
        assert r.least <= single.get((r.a, r.b), 5) and min(r.most, 5) >= single.get((r.a, r.b), 0)


def test_weekly_visitors_are_near_the_exact_count(spark, small_dir, tmp_path):
    got = dict(map(tuple, access_logs.rolling_visitors_approx(spark, small_dir, output=str(tmp_path)).collect()))
    exact = dict(duck(small_dir).execute(access_logs.ROLLING_VISITORS_EXACT_SQL).fetchall())
    assert got.keys() == exact.keys()
    assert all(abs(got[day] - n) <= 0.05 * n for day, n in exact.items())


def test_summaries_answer_any_span_and_take_late_requests(spark, tmp_path):
    # Requests made up for the test: 3,000 ips a day, two thirds of them seen the day before.
    def requests(day, first):
        return spark.range(first, first + 3000).selectExpr("cast(id as string) as ip", f"timestamp'2026-03-0{day} 10:00:00' as ts")

    for day in (1, 2, 3, 5):
        access_logs.store_daily_visitors(requests(day, 1000 * day), str(tmp_path))
    access_logs.store_daily_visitors(requests(2, 50_000), str(tmp_path))
    date = [None, *(dt.date(2026, 3, day) for day in range(1, 10))]
    spans = {(1, 1): 3000, (2, 2): 6000, (1, 3): 8000, (3, 9): 5000, (1, 9): 10000}
    asked = spark.createDataFrame([(date[a], date[b]) for a, b in [*spans, (6, 9)]], "first date, last date")
    summaries = spark.read.parquet(str(tmp_path))
    got = {(a.day, b.day): n for a, b, n in map(tuple, access_logs.visitors_in_spans(summaries, asked).collect())}
    assert got == {span: pytest.approx(n, rel=0.05) for span, n in spans.items()}


def test_refreshed_similarity_matches_sql(spark, small_dir):
    assert assert_matches(similarity_updates.movie_similarity_refresh(spark, small_dir), small_dir,
                          similarity_updates.MOVIE_SIMILARITY_REFRESH_SQL)


def test_loads_add_up_in_any_split(spark, tmp_path):
    # Ratings made up for the test, with repeated rows and repeated movies of a user.
    rng = random.Random(2)
    rows = [(rng.randint(1, 6), rng.randint(1, 9), rng.choice([None, 1, 2, 3, 4, 5])) for _ in range(150)]
    table = similarity_updates.create_pair_table(spark, "scratch_tests", "pair_sums", 4)
    for load in (1, 2, 2, 3, 1, 3):
        part = spark.createDataFrame(rows[load - 1::3], "user_id long, movie_id long, rating int")
        similarity_updates.add_ratings(spark, table, str(tmp_path), load, part)
    whole = co_rating_sums(spark.createDataFrame(rows, "user_id long, movie_id long, rating int"))
    assert sorted(map(tuple, spark.table(table).drop("loads").collect())) == sorted(map(tuple, whole.collect()))


def test_small_blocks_change_no_sum(spark):
    ratings = spark.createDataFrame([(1, i, i % 5 + 1) for i in range(40)], "user_id long, movie_id long, rating int")
    old, new = item_stats(ratings.where("movie_id < 25")), item_stats(ratings.where("movie_id >= 20"))
    for small, large in ((sums_between(new, old, 3), sums_between(new, old)), (sums_within(old, 3), sums_within(old))):
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))


def test_added_rows_pair_with_each_other_and_earlier_ones(spark):
    # Made-up ratings; movies 20 to 24 were rated before and are rated again.
    ratings = spark.createDataFrame([(m % 2, m, m % 5 + 1) for m in range(40)] + [(0, 21, 5)],
                                    "user_id long, movie_id long, rating int")
    old, new = item_stats(ratings.where("movie_id < 25")), item_stats(ratings.where("movie_id >= 20"))
    apart = sums_within(new).unionByName(sums_between(new, old)).groupBy("item_1", "item_2").sum()
    apart = apart.drop("sum(item_1)", "sum(item_2)")
    assert sorted(map(tuple, sums_added(new, old, 6).collect())) == sorted(map(tuple, apart.collect()))
