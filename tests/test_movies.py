"""Movie jobs against their SQL statements, plus edge cases on small rows."""

from __future__ import annotations

import pytest

from quarry.operators.similarity import pair_similarity
from quarry.plans import movies
from tests.oracle import assert_matches, duck, rows_of_duck


@pytest.mark.parametrize("job,sql", [
    (movies.popular_movies, movies.POPULAR_MOVIES_SQL),
    (movies.movie_rating_stats, movies.MOVIE_RATING_STATS_SQL),
    (movies.rating_value_counts, movies.RATING_VALUE_COUNTS_SQL),
    (movies.ratings_user_subset, movies.RATINGS_USER_SUBSET_SQL),
    (movies.ratings_per_genre, movies.RATINGS_PER_GENRE_SQL),
    (movies.top_movies_per_genre, movies.TOP_MOVIES_PER_GENRE_SQL),
    (movies.movie_similarity, movies.MOVIE_SIMILARITY_SQL),
    (movies.similar_movies, movies.SIMILAR_MOVIES_SQL),
])
def test_movie_jobs_match_sql(spark, mid_dir, job, sql):
    got = assert_matches(job(spark, mid_dir), mid_dir, sql)
    assert got, "expected a non-empty result"


def test_distinct_raters_within_five_percent(spark, mid_dir):
    got = dict(movies.movie_distinct_raters_approx(spark, mid_dir).collect())
    exact = dict(rows_of_duck(duck(mid_dir), movies.MOVIE_DISTINCT_RATERS_EXACT_SQL))
    assert set(got) == set(exact)
    for movie, n in exact.items():
        assert abs(got[movie] - n) <= max(1, 0.05 * n)


def test_pair_blocks_do_not_change_result(spark):
    # Made-up ratings: one heavy user with repeats, one light user.
    rows = [(1, m, (m % 5) + 1) for m in range(1, 40)] + [(1, 3, 2), (1, 3, 2), (2, 3, 4),
                                                           (2, 5, None), (2, 7, 1)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    base = sorted(pair_similarity(df, block_size=1000).collect())
    split = sorted(pair_similarity(df, block_size=4).collect())
    assert len(base) == 39 * 38 // 2
    assert [r[:2] + (r[3],) for r in base] == [r[:2] + (r[3],) for r in split]
    assert [r.score for r in base] == pytest.approx([r.score for r in split])


def test_pair_counts_multiply_repeats(spark):
    # Made-up ratings: user 1 rates movie 1 twice and movie 2 three times.
    rows = [(1, 1, 2), (1, 1, 2), (1, 2, 3), (1, 2, 3), (1, 2, 3), (2, 1, 5), (2, 2, 1)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    (row,) = pair_similarity(df).collect()
    assert row.num_pairs == 7
    sxy, sxx, syy = 6 * 6 + 5, 6 * 4 + 25, 6 * 9 + 1
    assert row.score == pytest.approx(sxy / (sxx ** 0.5 * syy ** 0.5))


def test_single_co_rating_scores_one(spark):
    df = spark.createDataFrame([(1, 1, 4), (1, 2, 2)], "user_id long, movie_id long, rating int")
    (row,) = pair_similarity(df).collect()
    assert (row.item_1, row.item_2, row.num_pairs) == (1, 2, 1)
    assert row.score == pytest.approx(1.0)


def test_unknown_movie_gives_no_neighbours(spark, mid_dir):
    assert movies.similar_movies(spark, mid_dir, movie_id=-5).count() == 0


def test_only_ratings_are_shuffled_never_pairs(spark, tmp_path):
    from quarry.operators.similarity import co_rating_sums
    # Made-up ratings: 20 users who rated the same 100 movies form 99,000 co-ratings.
    rows = [(u, m, (u + m) % 5 + 1) for u in range(20) for m in range(100)]
    sums = co_rating_sums(spark.createDataFrame(rows, "user_id long, movie_id long, rating int"), block_size=500)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert sums.count() == 100 * 99 // 2
    assert "Join" not in plan and "item_1#" not in "".join(x for x in plan.splitlines() if "Exchange" in x)


def _shuffled_bytes(plan) -> int:
    """Bytes that all exchanges below an executed plan node moved, before compression."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _shuffled_bytes(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _shuffled_bytes(plan.plan())
    own = plan.metrics().apply("dataSize").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled_bytes(plan.children().apply(k)) for k in range(plan.children().size()))


def test_more_blocks_do_not_multiply_what_is_shuffled(spark, tmp_path):
    from quarry.operators.similarity import item_stats, sums_within
    # Made-up ratings: 20,000 users with two movies each.
    ratings = spark.range(40_000).selectExpr("id div 2 as user_id", "id * 7919 % 1009 as movie_id", "id % 5 + 1 as rating")
    item_stats(ratings).write.parquet(str(tmp_path / "stats"))
    stats = spark.read.parquet(str(tmp_path / "stats"))
    few, many = sums_within(stats, 40_000), sums_within(stats, 2_000)
    assert sorted(few.collect()) == sorted(many.collect())
    moved = [_shuffled_bytes(sums._jdf.queryExecution().executedPlan()) for sums in (few, many)]
    assert 0 < moved[1] < 2 * moved[0]


def test_users_stay_whole_however_rows_arrive(spark, monkeypatch):
    from quarry.operators import similarity
    # Made-up ratings: one user with 60 movies, eight with 5 to 12.
    rows = [(0, m, m % 5 + 1) for m in range(60)] + [(u, m * u % 61, (u + m) % 5 + 1) for u in range(1, 9) for m in range(4 + u)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int")
    whole = sorted(pair_similarity(ratings).collect())
    monkeypatch.setattr(similarity, "BATCH_ROWS", 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert sorted(pair_similarity(ratings, block_size=20).collect()) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_pairs_of_a_movie_add_up_over_several_chunks(monkeypatch):
    import numpy as np

    from quarry.operators import similarity
    # Made-up ratings: 30 users with 6 of 9 movies each.
    items = np.concatenate([np.random.default_rng(u).permutation(9)[:6] for u in range(30)])
    values = items % 5 + 1
    side = [np.full(30, 6), items, np.ones_like(items), values, values ** 2, np.ones(180, bool)]

    def pairs():
        return sorted(row for columns in similarity._co_rated([side], True) for row in zip(*(c.tolist() for c in columns)))

    whole = pairs()
    assert len(whole) == len({row[:2] for row in whole}) and sum(row[2] for row in whole) == 30 * 36
    for size in (1, 7, 50):
        monkeypatch.setattr(similarity, "CHUNK_PAIRS", size)
        assert pairs() == whole
