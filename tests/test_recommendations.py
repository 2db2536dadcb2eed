"""Recommendations for groups of users."""

from quarry.plans import recommendations


def test_small_groups_change_no_recommendation(spark, monkeypatch):
    # Made-up ratings and scores: 12 users, 30 movies of which neighbours are alike.
    ratings = spark.createDataFrame([(u, m, (u * m) % 5 + 1 if m % 7 else None) for u in range(12) for m in range(u, 30, 3)],
                                    "user_id long, movie_id long, rating int")
    pairs = spark.createDataFrame([(a, b, 0.98 + (a + b) % 3 / 1000, 60) for a in range(30) for b in range(a + 1, min(a + 9, 30))],
                                  "movie_1 long, movie_2 long, score double, num_pairs long")
    titles = spark.createDataFrame([(m, f"Film {m}") for m in range(29)], "movie_id long, title string")
    whole = sorted(map(tuple, recommendations.recommend(ratings, pairs, titles, k=4).collect()))
    for name, size in (("GROUP_RATINGS", 20), ("GROUP_LINKS", 60), ("CHUNK_LINKS", 5)):
        monkeypatch.setattr(recommendations, name, size)
    assert sorted(map(tuple, recommendations.recommend(ratings, pairs, titles, k=4).collect())) == whole
    rated = {(r.user_id, r.movie_id) for r in ratings.collect()}
    assert len(whole) == 48 and not rated & {(row[0], row[2]) for row in whole}


def test_predictions_round_as_spark_does(spark):
    values = [3.00005, 2.99995, 4.12345, 1.00015, 3.3333333, 5.0]
    import numpy as np
    table = spark.createDataFrame([(v,) for v in values], "v double").selectExpr("round(v, 4)")
    assert recommendations.round_half_up(np.array(values)).tolist() == [r[0] for r in table.collect()]
