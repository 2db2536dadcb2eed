"""Ordered-neighbour and cumulative windows that split a hot key by calendar
bucket.

``Window.partitionBy(account)`` would hand one very active account to one
task. Here rows are windowed per (key, bucket) -- one calendar day, say --
and only a per-(key, bucket) summary, one row per day, is windowed per key.
The summary supplies what crosses bucket borders (the previous day's last
value, the next day's first value, day totals for running and rolling
sums) and is joined back on (key, bucket), which spreads a hot key over all
of its buckets.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbour_values(df: DataFrame, key: str, bucket: str, order: str, value: str,
                     prev_name: str | None = "prev_value",
                     next_name: str | None = "next_value") -> DataFrame:
    """Add the ``value`` of the previous and next row of the same ``key`` in
    the order (``bucket``, ``order``). ``order`` must be unique within a key
    and never null; buckets must be sortable (dates, day numbers, or a
    struct such as (date, id block) that follows the same order)."""
    inner = Window.partitionBy(key, bucket).orderBy(order)
    rows = (df.withColumn("_prev_in", F.lag(value).over(inner))
              .withColumn("_next_in", F.lead(value).over(inner))
              .withColumn("_is_first", F.lag(order).over(inner).isNull())
              .withColumn("_is_last", F.lead(order).over(inner).isNull()))
    days = (df.groupBy(key, bucket)
            .agg(F.min_by(value, order).alias("_first_v"), F.max_by(value, order).alias("_last_v")))
    across = Window.partitionBy(key).orderBy(bucket)
    days = days.select(F.col(key).alias("_dk"), F.col(bucket).alias("_db"),
                       F.lag("_last_v").over(across).alias("_prev_bucket_last"),
                       F.lead("_first_v").over(across).alias("_next_bucket_first"))
    # Null-safe, so rows with a null key keep their own (null-key) neighbours.
    joined = (rows.join(days, rows[key].eqNullSafe(days["_dk"]) & rows[bucket].eqNullSafe(days["_db"]))
              .drop("_dk", "_db"))
    if prev_name:
        joined = joined.withColumn(prev_name, F.when(F.col("_is_first"), F.col("_prev_bucket_last"))
                                   .otherwise(F.col("_prev_in")))
    if next_name:
        joined = joined.withColumn(next_name, F.when(F.col("_is_last"), F.col("_next_bucket_first"))
                                   .otherwise(F.col("_next_in")))
    return joined.drop("_prev_in", "_next_in", "_is_first", "_is_last", "_prev_bucket_last",
                       "_next_bucket_first")


def day_range_aggregates(df: DataFrame, key: str, day: str, value: str,
                         days_back: int | None) -> DataFrame:
    """Per (key, day): sum and count of non-null ``value`` over the key's rows
    dated from ``day - days_back`` to ``day`` (all earlier days when
    ``days_back`` is None). Returns ``key, day, _range_sum, _range_count``."""
    daily = df.groupBy(key, day).agg(F.sum(value).alias("_s"), F.count(value).alias("_c"))
    lo = Window.unboundedPreceding if days_back is None else -days_back
    frame = (Window.partitionBy(key).orderBy(F.unix_date(F.col(day)))
             .rangeBetween(lo, Window.currentRow))
    return daily.select(key, day, F.sum("_s").over(frame).alias("_range_sum"),
                        F.sum("_c").over(frame).alias("_range_count"))


def rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """``total / count`` rounded half-up to ``scale`` places, as a decimal; null when
    ``count`` is 0. The quotient is rounded once, from whole numbers; ``total`` has at
    most ``scale`` places."""
    units = (total * 10 ** scale).cast("decimal(36,0)")
    count = F.when(count > 0, count).cast("decimal(19,0)")
    size = F.call_function("div", F.abs(units) * 2 + count, count * 2)
    signed = F.when(units < 0, -size).otherwise(size)
    return signed.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """:func:`rounded_mean` as a double."""
    return rounded_mean(total, count, scale).cast("double")
