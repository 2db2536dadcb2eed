"""Gap-based sessionization that never puts one key's events in one task.

A session of a key is a maximal run of events, in time order, in which each
event follows the previous one by at most ``gap``; a larger silence starts a
new session.

A ``Window.partitionBy(key)`` over events would send a hot key (one crawler ip,
say) to a single task. Instead:

1. Time is cut into spans no longer than the gap. Events of a key in one span
   are always in one session, so a plain aggregate, combined before the
   shuffle, turns them into one part of a session.
2. Parts of a key that lie at most the gap apart are joined. A key has at most
   one part per span, however many events it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def session_parts(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800, count_col: str | None = None,
                  bucket_seconds: int | None = None, **more: Column) -> DataFrame:
    """``(key, session_start, session_end, num_requests)`` per key and span of time with events, and
    the aggregates ``more`` of these events. A span lasts ``bucket_seconds``, the gap at most.

    ``events`` holds one row per event, or pre-counted rows when ``count_col`` names the per-row
    event count. Events with a null key or timestamp are ignored, after the aggregate: a filter before
    it would make Spark compute parsed columns twice.
    """
    length = max(1, min(gap_seconds, bucket_seconds or gap_seconds) * 1_000_000)
    us = F.unix_micros(ts)
    known = F.col(key).isNotNull() & F.col(ts).isNotNull()
    return (events.groupBy(F.col(key).alias(key), (us - F.pmod(us, F.lit(length))).alias("_span"))
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                 F.sum(F.when(known, F.col(count_col) if count_col else F.lit(1))).cast("bigint").alias("num_requests"),
                 *[column.alias(name) for name, column in more.items()])
            .where("num_requests is not null").drop("_span"))


def number_sessions(parts: DataFrame, key: str, gap_seconds: int = 1800) -> DataFrame:
    """``parts`` with the ``number`` of their session among those of the key. Parts that overlap or lie
    at most the gap apart are in one session."""
    order = Window.partitionBy(key).orderBy("session_start", "session_end")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = reach.isNull() | (F.unix_micros("session_start") - F.unix_micros(reach) > gap_seconds * 1_000_000)
    return (parts.withColumn("_begins", begins.cast("int"))
            .withColumn("number", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("_begins"))


def merge_sessions(parts: DataFrame, key: str, gap_seconds: int = 1800) -> DataFrame:
    """``(key, session_start, session_end, num_requests)`` per session from its parts."""
    return (number_sessions(parts, key, gap_seconds).groupBy(key, "number")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("num_requests").alias("num_requests"))
            .drop("number"))


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int = 1800,
               count_col: str | None = None, bucket_seconds: int | None = None) -> DataFrame:
    """``(key, session_start, session_end, num_requests)`` per session of ``events`` (see
    ``session_parts``). A gap of exactly ``gap_seconds`` stays in session."""
    return merge_sessions(session_parts(events, key, ts, gap_seconds, count_col, bucket_seconds), key, gap_seconds)
