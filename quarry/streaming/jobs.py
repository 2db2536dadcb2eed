"""Streaming jobs over the rating table, the application log and the access
log. Each job takes ``checkpoint`` and ``output`` folders; by default a new
pair below the shared folder is used. Calling a job again with the same
folders restarts it from its checkpoint and picks up only new files.
``max_files_per_trigger`` bounds the files per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sessions import sessionize
from quarry.plans.access_logs import REQUEST_COLUMNS, parse_requests
from quarry.plans.app_logs import with_level
from quarry.session import fresh_path
from quarry.streaming.runner import append_change_log, latest_per_key, run_available, stream_table


def _folders(spark: SparkSession, job: str, checkpoint: str | None, output: str | None):
    base = fresh_path(spark, job)
    return checkpoint or f"{base}/checkpoint", output or f"{base}/output"


def streaming_movie_popularity(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                               output: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of rating rows per movie (every row counts)."""
    checkpoint, output = _folders(spark, "streaming_movie_popularity", checkpoint, output)
    counts = (stream_table(spark, data_dir, "movie_ratings", max_files_per_trigger).groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("num_ratings")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(append_change_log(output)),
                  checkpoint)
    return latest_per_key(spark, output, ["movie_id"])


def streaming_level_counts(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                           output: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of lines per (service, level); lines without a level
    are not counted."""
    checkpoint, output = _folders(spark, "streaming_level_counts", checkpoint, output)
    counts = (with_level(stream_table(spark, data_dir, "app_log", max_files_per_trigger))
              .where(F.col("level").isNotNull())
              .groupBy("service", "level").agg(F.count(F.lit(1)).alias("num_lines")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(append_change_log(output)),
                  checkpoint)
    return latest_per_key(spark, output, ["service", "level"])


def streaming_status_windows(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                             output: str | None = None, minutes: int = 5,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid requests per status in tumbling event-time windows aligned to
    UTC multiples of ``minutes``. No watermark is set: late lines must count
    in their own window, so window state is kept (one entry per window and
    status, which grows with the time span, not with the traffic)."""
    checkpoint, output = _folders(spark, "streaming_status_windows", checkpoint, output)
    valid = parse_requests(stream_table(spark, data_dir, "access_log", max_files_per_trigger)).where("is_valid")
    counts = (valid.groupBy(F.window("ts", f"{minutes} minutes").alias("w"), "status")
              .agg(F.count(F.lit(1)).alias("num_requests"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "status", "num_requests"))
    run_available(counts.writeStream.outputMode("update").foreachBatch(append_change_log(output)),
                  checkpoint)
    return latest_per_key(spark, output, ["window_start", "status"])


def access_log_incremental_load(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                                output: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse the access log as it arrives: valid lines are appended to a
    typed request table, invalid lines to a quarantine table. Both use the
    file sink, which records each committed batch in its own log, so a
    restart neither loses nor repeats a line."""
    checkpoint, output = _folders(spark, "access_log_incremental_load", checkpoint, output)
    parsed = parse_requests(stream_table(spark, data_dir, "access_log", max_files_per_trigger))
    run_available(parsed.where("is_valid").select(*REQUEST_COLUMNS).writeStream
                  .format("parquet").option("path", f"{output}/requests"), f"{checkpoint}/requests")
    run_available(parsed.where(~F.col("is_valid")).select("log_file", "value").writeStream
                  .format("parquet").option("path", f"{output}/quarantine"),
                  f"{checkpoint}/quarantine")
    return spark.read.parquet(f"{output}/requests")


def streaming_access_sessions(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                              output: str | None = None, gap_seconds: int = 1800,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-ip sessions (break after more than ``gap_seconds`` of silence) of all lines so far.

    The stream keeps request counts per ip and second; sessions are cut from these when
    they are read, so late lines are never dropped and may join two sessions. Invalid
    lines are ignored."""
    checkpoint, output = _folders(spark, "streaming_access_sessions", checkpoint, output)
    counts = (parse_requests(stream_table(spark, data_dir, "access_log", max_files_per_trigger)).where("is_valid")
              .groupBy("ip", "ts").agg(F.count(F.lit(1)).alias("num_requests")))
    run_available(counts.writeStream.outputMode("update").foreachBatch(append_change_log(output)), checkpoint)
    return sessionize(latest_per_key(spark, output, ["ip", "ts"]), "ip", "ts", gap_seconds, "num_requests")
