"""Joins that stay balanced when one key holds a large share of the rows.

``skew_safe_join`` finds the hot keys of the large side with one partially
aggregated count per key. A key is hot when it has more than
``rows_per_task`` rows; there can be at most ``rows / rows_per_task`` such
keys, so the hot-key table has a proven size bound and is broadcast. Rows of
a hot key are spread over ``ceil(count / rows_per_task)`` salts by a hash of
the row, and the matching rows of the other side are copied once per salt.
All other keys keep salt 0 and are joined as usual. The result has exactly
the rows of the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"
_SALTS = "_salts"


def hot_keys(df: DataFrame, keys: list[str], rows_per_task: int) -> DataFrame:
    """``keys + [_salts]`` for keys with more than ``rows_per_task`` rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > rows_per_task)
            .select(*keys, F.ceil(F.col("_n") / F.lit(rows_per_task)).cast("int").alias(_SALTS)))


def skew_safe_join(big: DataFrame, other: DataFrame, keys: list[str], how: str = "inner",
                   rows_per_task: int = 1_000_000, hot: DataFrame | None = None) -> DataFrame:
    """``big.join(other, keys, how)`` for ``how`` in inner, left, left_semi or
    left_anti, with hot keys of ``big`` salted. ``other`` should hold few rows
    per key (a dimension). Each salted row of ``big`` meets exactly one copy
    of its matches, so semi and anti joins keep their meaning.

    ``hot`` may pass a hot-key table computed once (``hot_keys``) on the
    table that ``big`` derives from, so chained joins count keys only once.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("skew_safe_join supports inner, left, left_semi and left_anti joins")
    hot = F.broadcast(hot if hot is not None else hot_keys(big, keys, rows_per_task))
    spread = (big.join(hot, keys, "left")
              .withColumn(_SALT, F.when(F.col(_SALTS).isNull(), F.lit(0)).otherwise(
                  F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col(_SALTS)).cast("int")))
              .drop(_SALTS))
    copied = (other.join(hot, keys, "left")
              .withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)))
              .drop(_SALTS))
    joined = spread.join(copied, [*keys, _SALT], how)
    extra = [] if how in ("left_semi", "left_anti") else [c for c in other.columns if c not in keys]
    return joined.select(*big.columns, *extra)
