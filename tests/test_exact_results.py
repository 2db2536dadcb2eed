"""Results that must hold exactly: positions at size, holdout limits, rounding and whole-value patterns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from quarry.operators.ordering import with_positions
from quarry.operators.similarity import cosine_score
from quarry.operators.windows import rounded_mean
from quarry.plans import access_logs, rating_splits
from quarry.sinks import tables


def test_positions_are_distinct_with_columns_outside_the_order(spark):
    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("k"), F.concat(F.lit("row "), "id").alias("other"))
    got = with_positions(rows, [F.asc("k")])
    n, distinct, top = got.agg(F.count("*"), F.count_distinct("position"), F.max("position")).first()
    assert (n, distinct, top) == (2_000_000, 2_000_000, 1_999_999)


def test_holdout_limit_is_exact_and_a_side_may_be_empty(spark, mid_dir, tmp_path):
    ratings = spark.read.parquet(f"{mid_dir}/movie_ratings.parquet")
    split = rating_splits.ratings_holdout_per_user(spark, mid_dir, max_test=777)
    assert split.where("split = 'test'").count() == 777 and split.count() == ratings.count()
    ratings.where("user_id is not null").dropDuplicates(["user_id"]).write.parquet(f"{tmp_path}/movie_ratings.parquet")
    only = rating_splits.ratings_holdout_per_user(spark, str(tmp_path))
    assert [r.split for r in only.select("split").distinct().collect()] == ["test"]


def test_scores_never_exceed_one(spark):
    sums = spark.range(1, 3000).select(*[(F.col("id") * 7).alias(c) for c in ("sxy", "sxx", "syy")])
    assert sums.select(cosine_score().alias("s")).where("s > 1 or s < 0.999").isEmpty()


def test_means_are_rounded_once(spark):
    sums = spark.createDataFrame([(Decimal("9999.99"), 2_000_000), (Decimal("0.03"), 2), (Decimal("-0.03"), 2), (Decimal(1), 0)],
                                 "total decimal(20,2), n long")
    got = [r.m for r in sums.select(rounded_mean(F.col("total"), F.col("n")).alias("m")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.02"), Decimal("-0.02"), None]


def test_log_lines_are_matched_whole(spark):
    # A made-up line, repeated with line ends that the format does not allow.
    line = '1.2.3.4 - - [01/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 " " "agent"'
    lines = spark.createDataFrame([(line,), (line + "\n",), (line + "\r",)], "value string")
    got = access_logs.parse_requests(lines).select("is_valid", "referer", "agent").collect()
    assert [tuple(r) for r in got] == [(True, " ", "agent"), (False, None, None), (False, None, None)]


def test_changed_tables_keep_their_layout(spark):
    tables.ensure_namespace(spark, "layout")
    rows = spark.range(40).select("id", (F.col("id") % 3).alias("part"))
    for write, name in ((lambda w: w.partitionBy("part"), "layout.by_part"),
                        (lambda w: w.bucketBy(4, "id").sortBy("id"), "layout.by_bucket")):
        write(rows.write.format("parquet")).saveAsTable(name)
        tables.delete_where(spark, name, F.col("id") < 10)
        spec = {c.name: (c.isPartition, c.isBucket) for c in spark.catalog.listColumns(name)}
        assert spark.table(name).count() == 30
        assert spec["part"][0] == (name == "layout.by_part") and spec["id"][1] == (name == "layout.by_bucket")
