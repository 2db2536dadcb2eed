"""Application-log jobs: level counts, error messages, error tokens, word counts.

Input: ``app_log(service, value)``. Two layouts exist: dated lines
``yyyy-MM-dd HH:mm:ss LEVEL message`` and tagged lines ``LEVEL: message``;
anything else (stack-trace continuations, empty lines) has no level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import join_from, tokens
from quarry.sources.tables import read_table

DATE_TOKEN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TOKEN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TAG_TOKEN = r"^\p{L}+:\z"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log")


def _layout(tok: Column) -> tuple[Column, Column]:
    """(is_dated, is_tagged) for a token array."""
    dated = F.get(tok, 0).rlike(DATE_TOKEN) & F.get(tok, 1).rlike(TIME_TOKEN)
    tagged = ~F.coalesce(dated, F.lit(False)) & F.get(tok, 0).rlike(TAG_TOKEN)
    return F.coalesce(dated, F.lit(False)), F.coalesce(tagged, F.lit(False))


def with_level(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``tokens`` and ``level`` (null for lines without a level)."""
    df = lines.withColumn("tokens", tokens(value))
    dated, tagged = _layout(F.col("tokens"))
    first = F.get(F.col("tokens"), 0)
    level = (F.when(dated, F.get(F.col("tokens"), 2))
             .when(tagged, F.substring(first, F.lit(1), F.length(first) - 1)))
    return df.withColumn("level", level)


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per level, case kept; lines without a level are not counted."""
    return (with_level(_lines(spark, data_dir)).where(F.col("level").isNotNull())
            .groupBy("level").agg(F.count(F.lit(1)).alias("num_lines")))


def error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service and message of every line containing ``ERROR`` (case-sensitive)."""
    df = with_level(_lines(spark, data_dir).where(F.col("value").contains("ERROR")))
    dated, tagged = _layout(F.col("tokens"))
    message = (F.when(dated, join_from(F.col("tokens"), 3))
               .when(tagged, join_from(F.col("tokens"), 1))
               .otherwise(join_from(F.col("tokens"), 0)))
    return df.select("service", message.alias("message"))


def error_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased tokens of lines starting with ``ERROR`` at position 1."""
    return (_lines(spark, data_dir).where(F.col("value").startswith("ERROR"))
            .select(F.explode(F.transform(tokens("value"), F.upper)).alias("token")))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive token frequencies over all lines, most frequent first."""
    return (_lines(spark, data_dir).select(F.explode(tokens("value")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc("word")))


def new_error_messages(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """Dated ERROR lines from ``cutoff`` on whose message their service never logged as an
    error before it; lines without a service are one service. Lines whose first two tokens name no real time are ignored."""
    dated, _ = _layout(F.col("tokens"))
    time = F.concat_ws(" ", F.get("tokens", 0), F.get("tokens", 1), F.lit("+0000"))
    errors = (with_level(_lines(spark, data_dir)).where(dated & (F.col("level") == "ERROR"))
              .select("service", F.try_to_timestamp(time, F.lit("yyyy-MM-dd HH:mm:ss Z")).alias("logged_at"),
                      join_from(F.col("tokens"), 3).alias("message")))
    since = F.lit(cutoff).cast("timestamp")
    known = errors.where(F.col("logged_at") < since).select(F.col("service").alias("by"), F.col("message").alias("old")).distinct()
    return errors.where(F.col("logged_at") >= since).join(
        known, F.col("service").eqNullSafe(F.col("by")) & (F.col("message") == F.col("old")), "left_anti")


_TOKENS_SQL = r"""
WITH t AS (SELECT service, value, regexp_extract_all(value, '\S+') AS tok FROM app_log),
l AS (SELECT service, value, tok,
             coalesce(regexp_full_match(tok[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND regexp_full_match(tok[2], '[0-9]{2}:[0-9]{2}:[0-9]{2}'), false) AS dated,
             coalesce(regexp_full_match(tok[1], '\p{L}+:'), false) AS tagged
      FROM t)
"""

LOG_LEVEL_COUNTS_SQL = _TOKENS_SQL + """
SELECT CASE WHEN dated THEN tok[3] ELSE left(tok[1], length(tok[1]) - 1) END AS level,
       count(*) AS num_lines
FROM l WHERE (dated AND len(tok) >= 3) OR (NOT dated AND tagged) GROUP BY 1
"""

ERROR_MESSAGES_SQL = _TOKENS_SQL + """
SELECT service,
       array_to_string(CASE WHEN dated THEN tok[4:] WHEN tagged THEN tok[2:] ELSE tok END, ' ') AS message
FROM l WHERE contains(value, 'ERROR')
"""

ERROR_TOKENS_SQL = r"""
SELECT upper(unnest(regexp_extract_all(value, '\S+'))) AS token FROM app_log
WHERE starts_with(value, 'ERROR')
"""

WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '\S+')) AS word FROM app_log) GROUP BY word
"""

NEW_ERROR_MESSAGES_SQL = _TOKENS_SQL + """,
e AS (SELECT service, try_strptime(tok[1] || ' ' || tok[2], '%Y-%m-%d %H:%M:%S') AS logged_at,
             array_to_string(tok[4:], ' ') AS message
      FROM l WHERE dated AND tok[3] = 'ERROR')
SELECT service, logged_at, message FROM e
WHERE logged_at >= TIMESTAMP '2026-03-16' AND NOT EXISTS (
  SELECT 1 FROM e AS old WHERE old.service IS NOT DISTINCT FROM e.service AND old.message = e.message
                               AND old.logged_at < TIMESTAMP '2026-03-16')
"""
