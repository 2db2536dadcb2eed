"""Keeping one row per key by a preference order.

``first_per_key`` is an aggregate (the least struct of sort keys and row), not
a ``row_number`` window: it is combined map-side, so a key with a very large
number of copies never has to be buffered in one task. The complete row is
the final tie-breaker, which makes the choice deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending;
    negate numeric columns for descending), then by the whole row."""
    row = F.struct(*[F.col(c) for c in df.columns])
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], row.alias("_row"))
    return (df.groupBy(*[F.col(k) for k in keys])
            .agg(F.min(rank).alias("_first"))
            .select("_first._row.*"))
