"""Access to the raw input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Scans stay lazy so that Catalyst can prune columns and push filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
