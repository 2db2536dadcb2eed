"""Rating splits: SQL comparison plus the laws the splits must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.operators.ordering import with_group_numbers, with_positions
from quarry.plans import rating_splits as rs
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["ratings_kfold_split", "ratings_holdout_per_user",
                                  "ratings_quality_split"])
def test_splits_match_sql(spark, mid_dir, name):
    got = assert_matches(getattr(rs, name)(spark, mid_dir), mid_dir, getattr(rs, name.upper() + "_SQL"))
    assert got


def test_folds_cover_and_balance(spark, mid_dir):
    df = rs.ratings_kfold_split(spark, mid_dir)
    sizes = [r["count"] for r in df.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert sum(sizes) == rs._ratings(spark, mid_dir).count()


def test_positions_do_not_depend_on_partitioning(spark):
    # Made-up rows with ties and nulls.
    rows = [(i % 7, None if i % 5 == 0 else i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int")
    order = [F.asc("a"), F.asc_nulls_first("b")]
    for parts in (1, 3, 16):
        got = [(r.a, r.b) for r in with_positions(df, order, "p", partitions=parts).orderBy("p").collect()]
        assert got == sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1]))
        numbers = with_group_numbers(df, ["a"], [F.asc_nulls_first("b")], "n", partitions=parts)
        per_group = {}
        for r in numbers.collect():
            per_group.setdefault(r.a, []).append(r.n)
        assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per_group.values())


def test_holdout_cap(spark):
    # Made-up ratings: three users with 4, 2 and 3 rows.
    rows = [(u, m, 3, t) for u, n in ((1, 4), (2, 2), (3, 3)) for m, t in zip(range(n), range(n))]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long")
    got = rs.assign_holdout(df, 1, 2, max_test=3).collect()
    test = sorted((r.user_id, r.movie_id) for r in got if r.split == "test")
    assert test == [(1, 0), (1, 1), (2, 0)] and len(got) == 9


def test_positions_on_empty_and_null_keys(spark):
    empty = spark.createDataFrame([], "a int")
    assert with_positions(empty, [F.asc("a")], "p", total="n").count() == 0
    # Made-up rows with null keys.
    df = spark.createDataFrame([(None,), (2,), (None,), (1,)], "a int")
    got = [(r.a, r.p, r.n) for r in with_positions(df, [F.asc_nulls_first("a")], "p", total="n")
           .orderBy("p").collect()]
    assert got == [(None, 0, 4), (None, 1, 4), (1, 2, 4), (2, 3, 4)]
    numbered = with_group_numbers(df, ["a"], [F.lit("same")], "k").collect()
    assert sorted((r.a is None, r.k) for r in numbered) == [(False, 1), (False, 1), (True, 1), (True, 2)]
