"""Rating splits for model evaluation and validation of raw rating rows.

* ``ratings_kfold_split`` -- k contiguous folds over a total order of rows.
* ``ratings_holdout_per_user`` -- each user's first rows are test rows.
* ``ratings_quality_split`` -- usable rows once each, the rest quarantined.

Row positions come from ``quarry.operators.ordering`` (range-partitioned,
no single-task window), so a user with a very large history is numbered
across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_group_numbers, with_positions
from quarry.session import fresh_path
from quarry.sources.tables import read_table

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings").select(*RATING_COLUMNS)


def assign_folds(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Add ``fold`` = floor(position * k / rows) + 1 over the order
    (user_id, rated_at, movie_id, rating nulls first)."""
    order = [F.asc("user_id"), F.asc("rated_at"), F.asc("movie_id"), F.asc_nulls_first("rating")]
    positioned = with_positions(ratings, order, "_p", total="_n")
    return positioned.select(*RATING_COLUMNS,
                             (F.floor(F.col("_p") * k / F.col("_n")) + 1).cast("int").alias("fold"))


def ratings_kfold_split(spark: SparkSession, data_dir: str, k: int = 5, output: str | None = None) -> DataFrame:
    """Every rating row with its fold (1..k), written partitioned by fold;
    fold i is the test set of split i. Returns the rows read back.
    Files go to ``output`` (default: a new folder)."""
    path = output or fresh_path(spark, "ratings_kfold")
    assign_folds(_ratings(spark, data_dir), k).write.partitionBy("fold").parquet(path)
    return spark.read.parquet(path).select(*RATING_COLUMNS, "fold")


RATINGS_KFOLD_SPLIT_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY user_id, rated_at, movie_id, rating NULLS FIRST) - 1 AS pos,
                  count(*) OVER () AS n FROM movie_ratings)
SELECT user_id, movie_id, rating, rated_at, CAST(floor(pos * 5 / n) + 1 AS INTEGER) AS fold FROM p
"""


def assign_holdout(ratings: DataFrame, start: int = 1, stop: int = 10, max_test: int = 0) -> DataFrame:
    """Add ``split``: rows numbered ``start..stop`` within their user (by
    rated_at, movie_id, rating nulls first) are test candidates; with
    ``max_test > 0`` only the first ``max_test`` candidates by (user_id,
    number) are test. Everything else is train."""
    order = [F.asc("rated_at"), F.asc("movie_id"), F.asc_nulls_first("rating")]
    numbered = with_group_numbers(ratings, ["user_id"], order, "_num")
    candidate = F.col("_num").between(start, stop)
    if max_test <= 0:
        return numbered.select(*RATING_COLUMNS,
                               F.when(candidate, "test").otherwise("train").alias("split"))
    cands = with_positions(numbered.where(candidate), [F.asc("user_id"), F.asc("_num")], "_cp")
    test = cands.where(F.col("_cp") < max_test).select(*RATING_COLUMNS, F.lit("test").alias("split"))
    rest = (cands.where(F.col("_cp") >= max_test).select(*RATING_COLUMNS)
            .unionByName(numbered.where(~candidate).select(*RATING_COLUMNS))
            .withColumn("split", F.lit("train")))
    return test.unionByName(rest)


def ratings_holdout_per_user(spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10,
                             max_test: int = 0, output: str | None = None) -> DataFrame:
    """Per-user holdout: test and train rows written as separate outputs;
    returns every row once with its split.
    Files go to ``output`` (default: a new folder)."""
    split = assign_holdout(_ratings(spark, data_dir), start, stop, max_test)
    base = output or fresh_path(spark, "ratings_holdout")
    split.write.partitionBy("split").parquet(base)
    return spark.read.schema(split.schema).parquet(base).select(*RATING_COLUMNS, "split")


RATINGS_HOLDOUT_PER_USER_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating NULLS FIRST) AS num
           FROM movie_ratings)
SELECT user_id, movie_id, rating, rated_at, CASE WHEN num BETWEEN 1 AND 10 THEN 'test' ELSE 'train' END AS split
FROM p
"""


def classify_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``reason``: null for a usable row, ``rating`` for a null or
    out-of-range rating, else ``movie`` for an id missing from the catalog.
    The catalog is reduced to its distinct ids before the join."""
    known = titles.select("movie_id").distinct().withColumn("_known", F.lit(True))
    joined = ratings.join(known, "movie_id", "left")
    reason = (F.when(F.col("rating").isNull() | ~F.col("rating").between(1, 5), "rating")
              .when(F.col("_known").isNull(), "movie"))
    return joined.select(*RATING_COLUMNS, reason.alias("reason"))


def ratings_quality_split(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Usable rating rows (rating 1..5, known movie), each distinct row once,
    written as a table; rejected rows written with their reason to a
    quarantine table. Returns the usable rows read back.
    Files go to ``output`` (default: a new folder)."""
    classified = classify_ratings(_ratings(spark, data_dir), read_table(spark, data_dir, "movie_titles"))
    base = output or fresh_path(spark, "ratings_quality")
    classified.where(F.col("reason").isNull()).select(*RATING_COLUMNS).distinct() \
        .write.parquet(f"{base}/usable")
    classified.where(F.col("reason").isNotNull()).write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/usable")


RATINGS_QUALITY_SPLIT_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM movie_ratings
WHERE rating BETWEEN 1 AND 5 AND movie_id IN (SELECT movie_id FROM movie_titles)
"""
