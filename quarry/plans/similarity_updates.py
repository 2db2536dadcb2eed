"""The movie similarity table, kept up to date as ratings arrive.

Two things are stored: what each user gave each movie, by the load that brought it, and the co-rating
sums of each pair of movies. The sums are bilinear in the former, so a load adds the pairs of its own
ratings with each other and with the same users' earlier ones; earlier ratings are never paired again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.similarity import cosine_score, item_stats, sums_added, sums_within
from quarry.plans.movies import MOVIE_SIMILARITY_SQL
from quarry.session import fresh_path
from quarry.sinks.files import materialize
from quarry.sinks.tables import publish_bucketed, qualified, rewrite
from quarry.sources.tables import read_table

PAIR = ["movie_1", "movie_2"]
SUMS = ["num_pairs", "sxy", "sxx", "syy"]
NO_PAIRS = "movie_1 bigint, movie_2 bigint, num_pairs bigint, sxy bigint, sxx bigint, syy bigint, loads int"


def create_pair_table(spark: SparkSession, namespace: str, table: str, buckets: int = 16) -> str:
    """An empty table of pair sums, bucketed by pair so that updates join it without moving it."""
    return publish_bucketed(spark.createDataFrame([], NO_PAIRS), namespace, table, PAIR, buckets)


def add_ratings(spark: SparkSession, pairs: str, stats_folder: str, load: int, ratings: DataFrame) -> None:
    """Bring the table ``pairs`` up to date with the ratings of load number ``load``, from 1 without gaps.

    Every row names the last load it holds, and all rows change in one step. A load can therefore be
    repeated: what is in the table already changes nothing, and a load that failed halfway starts anew."""
    if (spark.table(pairs).agg(F.max("loads")).first()[0] or 0) >= load:
        return
    item_stats(ratings).write.mode("overwrite").parquet(f"{stats_folder}/load={load}")
    stats = spark.read.schema("u bigint, i bigint, c bigint, s bigint, q bigint, load int").parquet(stats_folder)
    added = stats.where(F.col("load") == load).drop("load")
    if load == 1:
        changes = sums_within(added)
    else:
        earlier = (stats.where(F.col("load") < load).join(added.select("u").distinct(), "u", "left_semi")
                   .groupBy("u", "i").agg(*[F.sum(c).alias(c) for c in "csq"]))
        earlier = materialize(earlier, fresh_path(spark, "earlier_ratings"))
        changes = sums_added(added, earlier)
    changes = changes.select(F.col("item_1").alias("movie_1"), F.col("item_2").alias("movie_2"),
                             *[F.col(c).alias(f"new_{c}") for c in SUMS])

    def updated(stored: DataFrame) -> DataFrame:
        return stored.join(changes, PAIR, "full").select(
            *PAIR, *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"new_{c}", F.lit(0))).cast("bigint").alias(c) for c in SUMS],
            F.lit(load).alias("loads"))

    rewrite(spark, pairs, ratings, updated)


def movie_similarity_refresh(spark: SparkSession, data_dir: str, cutoff: int = 1767225600,
                             namespace: str = "movies") -> DataFrame:
    """Load the ratings before ``cutoff`` (epoch seconds), then add the later ones to the stored table,
    twice as after a failure. Returns the table read back: every co-rated pair with its score."""
    ratings = read_table(spark, data_dir, "movie_ratings")
    table, stats = create_pair_table(spark, namespace, "pair_sums"), fresh_path(spark, "rating_stats")
    recent = F.col("rated_at") >= cutoff
    add_ratings(spark, table, stats, 1, ratings.where(~recent))
    for _ in range(2):
        add_ratings(spark, table, stats, 2, ratings.where(recent))
    return spark.table(qualified(namespace, "pair_sums")).select(*PAIR, cosine_score().alias("score"), "num_pairs")


MOVIE_SIMILARITY_REFRESH_SQL = MOVIE_SIMILARITY_SQL
