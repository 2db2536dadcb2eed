"""Streaming jobs: final results equal the batch jobs, and a restart from the
same checkpoint neither loses nor double counts."""

from __future__ import annotations

import os
import tempfile

import pytest

from quarry.plans import access_logs, app_logs
from quarry.streaming import jobs
from tests.oracle import rows_of_spark, same_rows


def _batch_equivalent(spark, data_dir, name):
    if name == "streaming_movie_popularity":
        from pyspark.sql import functions as F
        return (spark.read.parquet(os.path.join(data_dir, "movie_ratings.parquet"))
                .groupBy("movie_id").agg(F.count(F.lit(1)).alias("num_ratings")))
    if name == "streaming_level_counts":
        from pyspark.sql import functions as F
        lines = spark.read.parquet(os.path.join(data_dir, "app_log.parquet"))
        return (app_logs.with_level(lines).where(F.col("level").isNotNull())
                .groupBy("service", "level").agg(F.count(F.lit(1)).alias("num_lines")))
    if name == "streaming_status_windows":
        from pyspark.sql import functions as F
        return (access_logs.valid_requests(spark, data_dir)
                .groupBy(F.window("ts", "5 minutes").alias("w"), "status")
                .agg(F.count(F.lit(1)).alias("num_requests"))
                .select("w.start", "w.end", "status", "num_requests"))
    if name == "access_log_incremental_load":
        return access_logs.valid_requests(spark, data_dir)
    if name == "streaming_access_sessions":
        return access_logs.access_sessions(spark, data_dir)
    raise KeyError(name)


@pytest.mark.parametrize("name", ["streaming_movie_popularity", "streaming_level_counts",
                                  "streaming_status_windows", "access_log_incremental_load",
                                  "streaming_access_sessions"])
def test_stream_equals_batch_and_restarts(spark, small_dir, name):
    scratch = tempfile.mkdtemp(prefix="quarry-stream-")
    cp, out = os.path.join(scratch, "cp"), os.path.join(scratch, "out")
    job = getattr(jobs, name)
    first = rows_of_spark(job(spark, small_dir, checkpoint=cp, output=out))
    again = rows_of_spark(job(spark, small_dir, checkpoint=cp, output=out))
    want = rows_of_spark(_batch_equivalent(spark, small_dir, name))
    assert want
    ok, msg = same_rows(first, want)
    assert ok, msg
    ok, msg = same_rows(again, want)
    assert ok, msg


def test_sessions_stream_out_of_order_batches_and_restart(spark, mid_dir):
    from pyspark.sql import functions as F
    scratch = tempfile.mkdtemp(prefix="quarry-stream-")
    data = os.path.join(scratch, "data")
    table = os.path.join(data, "access_log.parquet")
    lines = spark.read.parquet(os.path.join(mid_dir, "access_log.parquet"))
    # Test input built from the access log: lines in hash order, so files
    # arrive out of time order and later files hold lines days earlier.
    shuffled = lines.withColumn("_k", F.xxhash64("value", "log_file") % 8)
    for part in range(4):
        shuffled.where(F.col("_k").isin(part, -part)).drop("_k").write.mode("append").parquet(table)
    cp, out = os.path.join(scratch, "cp"), os.path.join(scratch, "out")
    jobs.streaming_access_sessions(spark, data, checkpoint=cp, output=out, max_files_per_trigger=2)
    for part in range(4, 8):
        shuffled.where(F.col("_k").isin(part, -part)).drop("_k").write.mode("append").parquet(table)
    got = rows_of_spark(jobs.streaming_access_sessions(spark, data, checkpoint=cp, output=out,
                                                       max_files_per_trigger=2))
    want = rows_of_spark(access_logs.access_sessions(spark, mid_dir))
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_counts_stream_in_many_batches(spark, small_dir):
    from pyspark.sql import functions as F
    scratch = tempfile.mkdtemp(prefix="quarry-stream-")
    data = os.path.join(scratch, "data")
    # Test input built from the tables: each table split into several files.
    for name, key in (("access_log", "value"), ("movie_ratings", "rated_at")):
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        df.repartition(5, F.col(key)).write.parquet(os.path.join(data, f"{name}.parquet"))
    for name in ("streaming_status_windows", "streaming_movie_popularity"):
        cp, out = os.path.join(scratch, name, "cp"), os.path.join(scratch, name, "out")
        got = rows_of_spark(getattr(jobs, name)(spark, data, checkpoint=cp, output=out,
                                                 max_files_per_trigger=1))
        want = rows_of_spark(_batch_equivalent(spark, small_dir, name))
        ok, msg = same_rows(got, want)
        assert ok, (name, msg)
