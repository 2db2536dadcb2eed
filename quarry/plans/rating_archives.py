"""Ratings and movie titles exchanged as headerless text archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_path
from quarry.sinks.files import materialize
from quarry.sources.files import read_delimited, write_delimited
from quarry.sources.tables import read_table

RATINGS = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
TITLES = "movie_id bigint, title string, genres string"
NO_RATING = "null"
# Any text can be a title, so the archive's null is one that no title holds.
NO_TITLE = "\u0001"


def write_archives(spark: SparkSession, data_dir: str, base: str) -> None:
    """The ratings separated by ``::`` and once more by tabs, and the titles separated by ``::``."""
    ratings = read_table(spark, data_dir, "movie_ratings").select("user_id", "movie_id", "rating", "rated_at")
    write_delimited(ratings, f"{base}/ratings", "::", NO_RATING)
    write_delimited(ratings, f"{base}/ratings_tabs", "\t", NO_RATING)
    titles = read_table(spark, data_dir, "movie_titles").select("movie_id", "title", "genres")
    write_delimited(titles, f"{base}/titles", "::", NO_TITLE, quote_all=True)


def content_digest(df: DataFrame) -> tuple:
    """Equal for tables with the same rows in any order, repeated rows included."""
    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def rating_archive_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every archived rating with its movie's title and genres, which are null for unknown movies.

    The archives are written below ``output`` (default: a new folder) and loaded from there with
    declared types. A tab-separated archive that differs from the other one raises an error."""
    base = output or fresh_path(spark, "rating_archives")
    write_archives(spark, data_dir, base)
    ratings = read_delimited(spark, f"{base}/ratings", RATINGS, "::", NO_RATING)
    if content_digest(ratings) != content_digest(read_delimited(spark, f"{base}/ratings_tabs", RATINGS, "\t", NO_RATING)):
        raise ValueError(f"the archives in {base} hold different ratings")
    titles = read_delimited(spark, f"{base}/titles", TITLES, "::", NO_TITLE, line_breaks=True)
    return materialize(ratings.join(titles, "movie_id", "left").select(
        "user_id", "movie_id", "rating", "rated_at", "title", "genres"), f"{base}/loaded")


RATING_ARCHIVE_LOAD_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, t.title, t.genres
FROM movie_ratings r LEFT JOIN movie_titles t USING (movie_id)
"""
