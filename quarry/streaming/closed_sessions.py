"""Sessions of an endless access log, closed as soon as no line in time could still extend them.

Log files arrive by day, and a line is late if it was written before the day before its file's day.
The day of the files therefore tells which sessions are final. (A watermark follows the latest
request time instead, so a single host with a wrong clock would close everything.)

What a batch leaves open is one row per session, however long the session runs, and is stored under
the batch's number. A batch that runs again after a stop starts from the same state and writes the
same files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sessions import merge_sessions, session_parts
from quarry.plans.access_logs import REQUEST_COLUMNS, VALID_REQUESTS_SQL, parse_requests
from quarry.session import fresh_path
from quarry.sources.tables import read_table
from quarry.streaming.runner import run_available

SESSION = "ip string, session_start timestamp, session_end timestamp, num_requests bigint"


def arrival_day(log_file: Column | str) -> Column:
    """The first date in a log file's name, null if there is none."""
    texts = F.regexp_extract_all(log_file, F.lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"), 0)
    return F.get(F.filter(F.transform(texts, lambda text: F.try_to_date(text, "yyyy-MM-dd")), lambda day: day.isNotNull()), 0)


def deliver_by_day(lines: DataFrame, folder: str, staging: str) -> None:
    """Write stored log lines into ``folder`` one day after the other, as a stream of new files would
    have them. Lines of files without a date come first."""
    spark = lines.sparkSession
    lines.withColumn("day", arrival_day("log_file")).write.partitionBy("day").parquet(staging)
    staged = spark.read.schema(f"{lines.schema.toDDL()}, day date").parquet(staging)
    for row in staged.select("day").distinct().orderBy("day").collect():
        staged.where(F.col("day").eqNullSafe(F.lit(row.day))).drop("day").write.mode("append").parquet(folder)


def close_batch(output: str, gap_seconds: int):
    """A ``foreachBatch`` function that adds a batch of log lines to the open sessions. Below ``output``
    it writes, by batch, ``late`` requests, sessions that became ``closed`` and those still ``open``."""
    def run(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        in_time = F.coalesce(F.unix_micros("ts") >= (F.unix_date("day") - 1).cast("bigint") * 86_400_000_000, F.lit(False))
        # Only late requests are kept with all their columns. Invalid lines have neither ip, time nor day.
        requests = (parse_requests(batch).withColumn("day", F.when(F.col("is_valid"), arrival_day("log_file")))
                    .select("ip", "ts", "day", F.when(F.col("is_valid") & ~in_time, F.struct(*REQUEST_COLUMNS)).alias("late"))
                    .persist())
        requests.where("late is not null").select("late.*").write.mode("overwrite").parquet(f"{output}/late/batch={number}")
        sessions = session_parts(requests.where("late is null"), "ip", "ts", gap_seconds)
        last_day = requests.agg(F.max("day")).first()[0]
        if number:
            before = spark.read.schema(f"{SESSION}, last_day date").parquet(f"{output}/open/batch={number - 1}")
            earlier = before.agg(F.max("last_day")).first()[0]
            last_day = max(filter(None, (last_day, earlier)), default=None)
            sessions = sessions.unionByName(before.where("ip is not null").drop("last_day"))
        sessions = merge_sessions(sessions, "ip", gap_seconds).withColumn("last_day", F.lit(last_day).cast("date")).persist()
        # The earliest request in time that files of this day or later can hold.
        earliest = (F.unix_date("last_day") - 1).cast("bigint") * 86_400_000_000
        final = F.unix_micros("session_end") + gap_seconds * 1_000_000 < earliest
        sessions.where(final).drop("last_day").write.mode("overwrite").parquet(f"{output}/closed/batch={number}")
        # A row without an ip keeps the day even where no session stays open.
        day = spark.createDataFrame([(None, None, None, None, last_day)], f"{SESSION}, last_day date")
        sessions.where(~F.coalesce(final, F.lit(False))).unionByName(day).write.mode("overwrite").parquet(
            f"{output}/open/batch={number}")
        sessions.unpersist()
        requests.unpersist()
    return run


def sessions_so_far(spark: SparkSession, output: str) -> DataFrame:
    """All closed sessions and those that the last batch left open."""
    closed = spark.read.schema(f"{SESSION}, batch bigint").parquet(f"{output}/closed").drop("batch")
    still_open = spark.read.schema(f"{SESSION}, last_day date, batch bigint").parquet(f"{output}/open")
    last = still_open.agg(F.max("batch")).scalar()
    return closed.unionByName(still_open.where((F.col("batch") == last) & F.col("ip").isNotNull()).drop("batch", "last_day"))


def follow_log(spark: SparkSession, folder: str, checkpoint: str, output: str, gap_seconds: int = 1800,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the log files that are new in ``folder`` since the last call with this checkpoint, and
    return all sessions so far."""
    reader = spark.readStream.schema("log_file string, value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(reader.parquet(folder).writeStream.foreachBatch(close_batch(output, gap_seconds)), checkpoint)
    return sessions_so_far(spark, output)


def streaming_closed_sessions(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                              output: str | None = None, gap_seconds: int = 1800,
                              max_files_per_trigger: int | None = 16) -> DataFrame:
    """The stored access log replayed by day of arrival: one row per session, the last ones still open.
    Late requests are in ``late`` below ``output`` (default: a new folder) and touch no session."""
    base = fresh_path(spark, "closed_sessions")
    deliver_by_day(read_table(spark, data_dir, "access_log").select("log_file", "value"), f"{base}/arriving", f"{base}/by_day")
    return follow_log(spark, f"{base}/arriving", checkpoint or f"{base}/checkpoint", output or f"{base}/output",
                      gap_seconds, max_files_per_trigger)


STREAMING_CLOSED_SESSIONS_SQL = "WITH v AS (" + VALID_REQUESTS_SQL + r"""),
a AS (SELECT ip, ts, TRY_CAST(regexp_extract(log_file, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS day FROM v),
o AS (SELECT ip, ts, lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS prev FROM a WHERE ts >= day - INTERVAL 1 DAY),
s AS (SELECT ip, ts, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS num_requests
FROM s GROUP BY ip, sid
"""
