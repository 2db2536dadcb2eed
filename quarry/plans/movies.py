"""Movie rating jobs: popularity, per-movie statistics, genres, pair
similarity and neighbour lookup, and validation of raw rating rows.

Input tables: ``movie_ratings(user_id, movie_id, rating, rated_at)`` and the
catalog ``movie_titles(movie_id, title, genres)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.similarity import BLOCK_ROWS, pair_similarity
from quarry.session import fresh_path
from quarry.sources.tables import read_table


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_titles")


# ---------------------------------------------------------------- popularity

def popular_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most rating rows (every row counts, null
    ratings and repeats included); ties at the cut go to the smaller id."""
    return (_ratings(spark, data_dir)
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings"))
            .orderBy(F.desc("num_ratings"), F.asc("movie_id"))
            .limit(k))


POPULAR_MOVIES_SQL = """
SELECT movie_id, count(*) AS num_ratings FROM movie_ratings
GROUP BY movie_id ORDER BY num_ratings DESC, movie_id LIMIT 10
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: all rows, rows with a rating, and mean/min/max of the
    non-null ratings. Partial aggregation keeps a very popular movie from
    concentrating in one task."""
    return (_ratings(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.count("rating").alias("num_rated"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating")))


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS num_rows, count(rating) AS num_rated,
       avg(rating) AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM movie_ratings GROUP BY movie_id
"""


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rating value; null ratings form their own group."""
    return (_ratings(spark, data_dir)
            .groupBy("rating").agg(F.count(F.lit(1)).alias("num_rows")))


RATING_VALUE_COUNTS_SQL = """
SELECT rating, count(*) AS num_rows FROM movie_ratings GROUP BY rating
"""


def movie_distinct_raters_approx(spark: SparkSession, data_dir: str,
                                 relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie (null ratings
    included). The sketch is merged map-side, so a hot movie costs one small
    register array per task rather than its user list."""
    return (_ratings(spark, data_dir).groupBy("movie_id")
            .agg(F.approx_count_distinct("user_id", relative_sd).alias("approx_raters")))


MOVIE_DISTINCT_RATERS_EXACT_SQL = """
SELECT movie_id, count(DISTINCT user_id) AS approx_raters FROM movie_ratings GROUP BY movie_id
"""


def ratings_user_subset(spark: SparkSession, data_dir: str, max_user: int = 100) -> DataFrame:
    """Every rating row of the users with ``user_id <= max_user``: a repeatable
    reduced input in which each user is either complete or absent. The bound
    is pushed into the Parquet scan."""
    return _ratings(spark, data_dir).where(F.col("user_id") <= F.lit(max_user))


RATINGS_USER_SUBSET_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM movie_ratings WHERE user_id <= 100
"""


# -------------------------------------------------------------------- genres

def movie_genres(titles: DataFrame) -> DataFrame:
    """One row per (movie_id, genre): the pipe-separated parts of ``genres``,
    taken exactly, each once per movie."""
    return titles.select(
        "movie_id",
        F.explode(F.array_distinct(F.split(F.col("genres"), r"\|"))).alias("genre"))


def _ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_ratings(spark, data_dir).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("num_ratings")))


def ratings_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per genre, each row counting once for each genre of its
    movie. Ratings are counted per movie first, so only one row per movie
    meets the (catalog-sized) genre table in the join."""
    per_movie = _ratings_per_movie(spark, data_dir)
    genres = movie_genres(_titles(spark, data_dir))
    return (per_movie.join(genres, "movie_id")
            .groupBy("genre").agg(F.sum("num_ratings").cast("bigint").alias("num_ratings")))


RATINGS_PER_GENRE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movie_titles)
SELECT g.genre, count(*) AS num_ratings
FROM movie_ratings r JOIN g ON r.movie_id = g.movie_id GROUP BY g.genre
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per genre, the movies whose rating count has dense rank <= ``n``
    (descending), ties kept. The window is per genre over per-movie counts,
    so a genre's window holds at most one row per catalog movie."""
    per_movie = _ratings_per_movie(spark, data_dir)
    genres = movie_genres(_titles(spark, data_dir))
    ranked = (per_movie.join(genres, "movie_id")
              .withColumn("rank", F.dense_rank().over(
                  Window.partitionBy("genre").orderBy(F.desc("num_ratings")))))
    return (ranked.where(F.col("rank") <= n)
            .select("genre", "movie_id", "num_ratings", F.col("rank").cast("int")))


TOP_MOVIES_PER_GENRE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movie_titles),
c AS (SELECT movie_id, count(*) AS num_ratings FROM movie_ratings GROUP BY movie_id),
r AS (SELECT g.genre, c.movie_id, c.num_ratings,
             dense_rank() OVER (PARTITION BY g.genre ORDER BY c.num_ratings DESC) AS rank
      FROM c JOIN g ON c.movie_id = g.movie_id)
SELECT genre, movie_id, num_ratings, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
"""


# ---------------------------------------------------------------- similarity

def compute_movie_pairs(ratings: DataFrame, block_size: int = BLOCK_ROWS) -> DataFrame:
    """``(movie_1, movie_2, score, num_pairs)`` over all co-rated movie pairs;
    rows with a null rating are ignored, repeated rows are not merged."""
    return (pair_similarity(ratings, "user_id", "movie_id", "rating", block_size)
            .withColumnRenamed("item_1", "movie_1")
            .withColumnRenamed("item_2", "movie_2"))


def movie_similarity(spark: SparkSession, data_dir: str, block_size: int = BLOCK_ROWS,
                     output: str | None = None) -> DataFrame:
    """Score every co-rated pair of movies and persist the full pair table,
    before any threshold; return it read back.
    Files go to ``output`` (default: a new folder)."""
    path = output or fresh_path(spark, "movie_pairs")
    compute_movie_pairs(_ratings(spark, data_dir), block_size).write.parquet(path)
    return spark.read.parquet(path)


MOVIE_SIMILARITY_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL),
p AS (SELECT a.movie_id AS movie_1, b.movie_id AS movie_2, count(*) AS num_pairs,
             sum(a.rating * b.rating) AS sxy, sum(a.rating * a.rating) AS sxx,
             sum(b.rating * b.rating) AS syy
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
      GROUP BY 1, 2)
SELECT movie_1, movie_2,
       CASE WHEN sqrt(sxx) * sqrt(syy) = 0 THEN 0.0
            ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS score,
       num_pairs
FROM p
"""


def qualifying_neighbours(pairs: DataFrame, min_score: float, min_pairs: int) -> DataFrame:
    """Both orientations of every pair passing the strict thresholds:
    ``(movie_id, neighbour, score, num_pairs)``."""
    good = pairs.where((F.col("score") > min_score) & (F.col("num_pairs") > min_pairs))
    return (good.select(F.col("movie_1").alias("movie_id"), F.col("movie_2").alias("neighbour"),
                        "score", "num_pairs")
            .unionByName(good.select(F.col("movie_2").alias("movie_id"),
                                     F.col("movie_1").alias("neighbour"),
                                     "score", "num_pairs")))


def best_connected_movie(pairs: DataFrame, min_score: float, min_pairs: int) -> DataFrame:
    """One-row table: the movie with the most qualifying neighbours (smallest
    id on a tie)."""
    return (qualifying_neighbours(pairs, min_score, min_pairs)
            .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("movie_id")).limit(1).select("movie_id"))


def neighbours_of(pairs: DataFrame, titles: DataFrame, target: DataFrame,
                  min_score: float = 0.97, min_pairs: int = 50, k: int = 10) -> DataFrame:
    """Top ``k`` neighbours of the movie(s) in the one-column table ``target``.

    The target table is joined (not collected) so the whole lookup stays one
    lazy plan. Only the <= k result rows meet the catalog, broadcast as the
    small side.
    """
    cands = (qualifying_neighbours(pairs, min_score, min_pairs)
             .join(F.broadcast(target.select("movie_id").limit(1)), "movie_id")
             .select(F.col("neighbour").alias("movie_id"),
                     F.round("score", 4).alias("score"), "num_pairs"))
    order = [F.desc("score"), F.desc("num_pairs"), F.asc("movie_id")]
    top = cands.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(titles.select("movie_id", "title"), "movie_id", "left")
            .select("rank", "movie_id", "title", "score", "num_pairs")
            .orderBy("rank"))


def similar_movies(spark: SparkSession, data_dir: str, movie_id: int | None = None,
                   min_score: float = 0.97, min_pairs: int = 50, k: int = 10,
                   block_size: int = BLOCK_ROWS, pairs_path: str | None = None) -> DataFrame:
    """The ``k`` best neighbours of ``movie_id``, with titles.

    Computes and saves the full pair table first (``movie_similarity``), reads
    it back, then thresholds strictly on score and co-rating count; a pair
    table saved earlier can be reused through ``pairs_path``. Without a
    ``movie_id`` the target is the movie with the most qualifying neighbours.
    """
    pairs = (spark.read.parquet(pairs_path) if pairs_path
             else movie_similarity(spark, data_dir, block_size))
    if movie_id is None:
        target = best_connected_movie(pairs, min_score, min_pairs)
    else:
        target = spark.range(1).select(F.lit(movie_id).cast("bigint").alias("movie_id"))
    return neighbours_of(pairs, _titles(spark, data_dir), target, min_score, min_pairs, k)


SIMILAR_MOVIES_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL),
s AS (SELECT a.movie_id AS movie_1, b.movie_id AS movie_2, count(*) AS num_pairs,
             sum(a.rating * b.rating) / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))) AS score
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2),
q AS (SELECT * FROM s WHERE score > 0.97 AND num_pairs > 50),
nb AS (SELECT movie_1 AS movie_id, movie_2 AS neighbour, score, num_pairs FROM q
       UNION ALL SELECT movie_2, movie_1, score, num_pairs FROM q),
tgt AS (SELECT movie_id FROM nb GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1),
c AS (SELECT nb.neighbour AS movie_id, round(nb.score, 4) AS score, nb.num_pairs
      FROM nb JOIN tgt ON nb.movie_id = tgt.movie_id),
top AS (SELECT *, row_number() OVER (ORDER BY score DESC, num_pairs DESC, movie_id) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, top.movie_id, t.title, top.score, top.num_pairs
FROM top LEFT JOIN movie_titles t ON top.movie_id = t.movie_id WHERE rank <= 10
"""


# --------------------------------------------------------------------- trends

def movie_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie and UTC calendar month of ``rated_at``: rating rows, mean of
    the non-null ratings, and the movie's running row count up to that month.
    Rows are aggregated per (movie, month) first, so the running-total window
    holds one row per month of a movie, however popular the movie is."""
    utc_day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    month = F.date_format(utc_day, "yyyy-MM")
    monthly = (_ratings(spark, data_dir).groupBy("movie_id", month.alias("month"))
               .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg("rating").alias("avg_rating")))
    running = Window.partitionBy("movie_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_ratings", F.sum("num_ratings").over(running).cast("bigint"))


MOVIE_RATING_TREND_SQL = """
WITH m AS (SELECT movie_id, strftime(to_timestamp(rated_at), '%Y-%m') AS month, count(*) AS num_ratings,
                  avg(rating) AS avg_rating
           FROM movie_ratings GROUP BY 1, 2)
SELECT movie_id, month, num_ratings, avg_rating,
       CAST(sum(num_ratings) OVER (PARTITION BY movie_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS cumulative_ratings
FROM m
"""
