"""Movie recommendations: unseen movies for every user, and predicted ratings with
the error they have on held-out ones.

Inputs: ``movie_ratings(user_id, movie_id, rating, rated_at)`` and ``movie_titles``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.plans.movies import MOVIE_SIMILARITY_SQL, movie_similarity, qualifying_neighbours
from quarry.plans.rating_splits import RATING_COLUMNS, assign_holdout
from quarry.session import fresh_path
from quarry.sinks.files import materialize
from quarry.sinks.tables import publish_table
from quarry.sources.tables import read_table

NAMESPACE = "movies"
GROUP_RATINGS = 1_000_000
GROUP_LINKS = 2_000_000
CHUNK_LINKS = 4_000_000
CANDIDATE = "user_id bigint, movie_id bigint, predicted double, support bigint"


def round_half_up(values: np.ndarray, digits: int = 4) -> np.ndarray:
    """Rounded as Spark's ``round`` does: by the decimal digits that a number prints with."""
    scaled = values * 10 ** digits
    rounded = np.floor(scaled + 0.5) / 10 ** digits
    for i in np.flatnonzero(np.abs(scaled - np.floor(scaled) - 0.5) < 1e-6):
        rounded[i] = float(Decimal(repr(float(values[i]))).quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))
    return rounded


def best_candidates(own: pa.Table, links: pa.Table, k: int) -> Iterator[list[np.ndarray]]:
    """The columns of ``CANDIDATE`` for the ``k`` best unseen movies of each user in ``own`` among the
    neighbours in ``links``, for some users at a time."""
    own, links = own.sort_by("user_id"), links.sort_by("movie_id")
    users, movies, ratings = (own.column(c).to_numpy() for c in ("user_id", "movie_id", "rating"))
    linked, neighbours, scores = (links.column(c).to_numpy() for c in ("movie_id", "neighbour", "score"))
    start = np.searchsorted(linked, movies, "left")
    count = np.where(np.isnan(ratings), 0, np.searchsorted(linked, movies, "right") - start)
    ids, user = np.unique(users, return_inverse=True)
    items, neighbour = np.unique(neighbours, return_inverse=True)
    place = np.minimum(np.searchsorted(items, movies), len(items) - 1)
    seen = (user * len(items) + place)[items[place] == movies]
    ends = np.searchsorted(user, np.arange(len(ids)), "right")
    total = np.append(0, np.cumsum(count))
    at = 0
    while at < len(users):
        # Whole users at a time. One user has at most as many candidates as there are links.
        upto = np.searchsorted(total[ends], total[at] + CHUNK_LINKS, "right")
        stop = int(ends[max(upto - 1, user[at])])
        n = count[at:stop]
        a = np.repeat(np.arange(at, stop), n)
        b = np.arange(len(a)) + np.repeat(start[at:stop] - (total[at:stop] - total[at]), n)
        at = stop
        if not len(a):
            continue
        key = user[a] * len(items) + neighbour[b]
        order = np.argsort(key)
        key, a, b = key[order], a[order], b[order]
        firsts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        predicted = np.add.reduceat(scores[b] * ratings[a], firsts) / np.add.reduceat(scores[b], firsts)
        support, key = np.diff(np.append(firsts, len(key))), key[firsts]
        unseen = ~np.isin(key, seen)
        key, support, predicted = key[unseen], support[unseen], round_half_up(predicted[unseen])
        order = np.lexsort((key, -support, -predicted, key // len(items)))
        whose = key[order] // len(items)
        best = order[np.arange(len(order)) - np.searchsorted(whose, whose, "left") < k]
        yield [ids[key[best] // len(items)], items[key[best] % len(items)], predicted[best], support[best]]


def recommend(ratings: DataFrame, pairs: DataFrame, titles: DataFrame, min_score: float = 0.97,
              min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Up to ``k`` movies per user that they have no rating row for, best prediction first.

    A candidate is similar to a movie the user rated. Its prediction is the mean of the
    user's ratings of such movies, weighted by similarity; ``support`` counts them.

    Users and neighbours are dealt into groups. Where a group of users meets one of neighbours, all
    links to a candidate are at hand, so only each user's best candidates are moved, not all of them.
    """
    base = fresh_path(ratings.sparkSession, "recommendations")
    own = materialize(ratings.where("user_id IS NOT NULL AND movie_id IS NOT NULL").groupBy("user_id", "movie_id")
                      .agg(F.avg("rating").alias("rating")), f"{base}/own")
    links = materialize(qualifying_neighbours(pairs, min_score, min_pairs).select("movie_id", "neighbour", "score"),
                        f"{base}/links")
    rows = own.count()
    crowds = max(1, math.ceil(rows / GROUP_RATINGS), min(32, math.ceil(rows / 20_000)))
    shelves = max(1, math.ceil(links.count() / GROUP_LINKS))

    def dealt(table: DataFrame, key: str, name: str, groups: int, other: str, others: int) -> DataFrame:
        return (table.withColumn(name, F.pmod(F.xxhash64(key), F.lit(groups)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .repartition(crowds * shelves, "crowd", "shelf").groupBy("crowd", "shelf"))

    arrow = to_arrow_schema(StructType.fromDDL(CANDIDATE))

    def run(some_ratings: pa.Table, some_links: pa.Table) -> pa.Table:
        found = best_candidates(some_ratings, some_links, k) if some_ratings.num_rows and some_links.num_rows else ()
        return pa.Table.from_batches([pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=arrow)
                                      for columns in found], schema=arrow)

    unseen = (dealt(own, "user_id", "crowd", crowds, "shelf", shelves)
              .cogroup(dealt(links, "neighbour", "shelf", shelves, "crowd", crowds)).applyInArrow(run, CANDIDATE))
    best = Window.partitionBy("user_id").orderBy(F.desc("predicted"), F.desc("support"), "movie_id")
    return (unseen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(titles.select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "predicted", "support"))


def user_recommendations(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE,
                         pairs_path: str | None = None) -> DataFrame:
    """Recommendations for all users, published as a table and read back. A pair table
    saved earlier can be reused through ``pairs_path``."""
    pairs = spark.read.parquet(pairs_path) if pairs_path else movie_similarity(spark, data_dir)
    found = recommend(read_table(spark, data_dir, "movie_ratings"), pairs,
                      read_table(spark, data_dir, "movie_titles"))
    return spark.table(publish_table(found, namespace, "recommendations"))


USER_RECOMMENDATIONS_SQL = f"""
WITH pairs AS ({MOVIE_SIMILARITY_SQL}),
good AS (SELECT * FROM pairs WHERE score > 0.97 AND num_pairs > 50),
links AS (SELECT movie_1 AS a, movie_2 AS b, score FROM good UNION ALL SELECT movie_2, movie_1, score FROM good),
own AS (SELECT user_id, movie_id, avg(rating) AS rating FROM movie_ratings GROUP BY ALL),
found AS (SELECT user_id, b AS movie_id, round(sum(score * rating) / sum(score), 4) AS predicted, count(*) AS support
          FROM own JOIN links ON movie_id = a WHERE rating IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY predicted DESC, support DESC, movie_id) AS rank
           FROM found ANTI JOIN own USING (user_id, movie_id))
SELECT user_id, rank, movie_id, title, predicted, support
FROM ranked LEFT JOIN movie_titles USING (movie_id) WHERE rank <= 10
"""


# --------------------------------------------------------------- predictions

def train_offsets(train: DataFrame, path: str, sweeps: int = 3, damping: float = 5.0) -> None:
    """Learn how far each movie and each user rates from the overall mean, and save the
    model below ``path`` as the tables ``mean``, ``movies`` and ``users``.

    Movies and users are fitted in turn, each to what the others leave unexplained.
    ``damping`` acts like that many ratings at the mean, so rarely seen ids stay near it.
    """
    rated = train.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    mean = materialize(rated.agg(F.avg("rating").alias("mean")), f"{path}/mean")
    rest = materialize(rated.crossJoin(F.broadcast(mean)).select(  # one row holds the mean
        "user_id", "movie_id", (F.col("rating") - F.col("mean")).alias("rest")), f"{path}/training/rest")

    def fitted(key: str, other: str, offsets: DataFrame | None, where: str) -> DataFrame:
        left = F.col("rest")
        rows = rest
        if offsets is not None:
            rows, left = rest.join(offsets, other), left - F.col("offset")
        return materialize(rows.groupBy(key).agg(
            (F.sum(left) / (F.count(F.lit(1)) + damping)).alias("offset")), where)

    users = None
    for sweep in range(1, sweeps + 1):
        at = path if sweep == sweeps else f"{path}/training/{sweep}"
        movies = fitted("movie_id", "user_id", users, f"{at}/movies")
        users = fitted("user_id", "movie_id", movies, f"{at}/users")


def predict_ratings(rows: DataFrame, path: str, lowest: float = 1.0, highest: float = 5.0) -> DataFrame:
    """Add ``predicted`` from the model saved below ``path``; ids that it does not know
    count as average, and a model without any rating answers the middle of the scale."""
    read = rows.sparkSession.read
    mean = read.parquet(f"{path}/mean")
    movies = read.parquet(f"{path}/movies").withColumnRenamed("offset", "_movie")
    users = read.parquet(f"{path}/users").withColumnRenamed("offset", "_user")

    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0.0))

    predicted = F.coalesce("mean", F.lit((lowest + highest) / 2)) + known("_movie") + known("_user")
    return (rows.join(movies, "movie_id", "left").join(users, "user_id", "left").crossJoin(F.broadcast(mean))
            .select(*rows.columns, F.least(F.lit(highest), F.greatest(F.lit(lowest), predicted)).alias("predicted")))


def prediction_error(predictions: DataFrame) -> DataFrame:
    """One row: number of predictions and the root of their mean squared error."""
    return predictions.agg(F.count(F.lit(1)).alias("num_ratings"),
                           F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("rating"), 2))).alias("rmse"))


def rating_predictions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Predict each user's held-out ratings from a model of all other ratings.

    Below ``output`` (default: a new folder) are the model (``model``), the predictions
    (``predictions``) and their error (``error``). Returns the predictions read back.
    """
    base = output or fresh_path(spark, "rating_predictions")
    split = materialize(assign_holdout(read_table(spark, data_dir, "movie_ratings").select(*RATING_COLUMNS)),
                        f"{base}/split")
    train_offsets(split.where("split = 'train'"), f"{base}/model")
    test = split.where("split = 'test' AND rating IS NOT NULL").select(*RATING_COLUMNS)
    predictions = materialize(predict_ratings(test, f"{base}/model"), f"{base}/predictions")
    prediction_error(predictions).write.parquet(f"{base}/error")
    return predictions
