"""SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run ``text`` with each keyword argument visible as a temporary view of
    that name (view names are case-insensitive). The query is planned by
    Catalyst like any DataFrame code."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
