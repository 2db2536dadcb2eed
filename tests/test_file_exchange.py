"""Delimited files written and read back, with contents made up for the tests."""

from __future__ import annotations

import csv
import os
import re
from decimal import Decimal

import duckdb
import pytest

from quarry.plans import rating_archives
from tests.oracle import assert_matches

HEAD = "product_id,name,category,price,quantity,note\n"


def store(spark, folder, files):
    spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(files)],
                          "file_id long, file_name string, content string").write.parquet(f"{folder}/vendor_files.parquet")


def test_archived_ratings_come_back_with_their_titles(spark, small_dir):
    assert assert_matches(rating_archives.rating_archive_load(spark, small_dir), small_dir,
                          rating_archives.RATING_ARCHIVE_LOAD_SQL)


def test_archives_keep_every_text(spark, tmp_path):
    titles = ["null", " padded ", 'a "quoted", one', "x::y:", "::", "back\\slash\\", "Zoë", '"', "two\nlines", "\ttab", "'"]
    big = 2 ** 63 - 1
    spark.createDataFrame([(i, t, "A|B") for i, t in enumerate(titles)], "movie_id long, title string, genres string"
                          ).write.parquet(f"{tmp_path}/movie_titles.parquet")
    spark.createDataFrame([(big, i, None if i % 2 else 3, -big) for i in range(len(titles) + 1)] * 2,
                          "user_id long, movie_id long, rating int, rated_at long").write.parquet(f"{tmp_path}/movie_ratings.parquet")
    got = rating_archives.rating_archive_load(spark, str(tmp_path), output=f"{tmp_path}/out")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(big, i, None if i % 2 else 3, -big, t, t and "A|B") for i, t in enumerate([*titles, None])] * 2, key=str)
    assert os.listdir(f"{tmp_path}/out/ratings_tabs")
