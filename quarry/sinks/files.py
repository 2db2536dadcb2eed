"""File exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_single_text(lines: DataFrame, path: str, order: list[Column] | None = None) -> None:
    """Write one ``value`` column as text in at most one file, in ``order``.

    The sort is distributed (range partitioning); only the final write runs
    as one task, because a single output file is the requirement.
    """
    out = lines.orderBy(*order) if order else lines
    out.select("value").coalesce(1).write.text(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return it read back: a lineage cut that
    survives lost executors, unlike an executor-local cache."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
