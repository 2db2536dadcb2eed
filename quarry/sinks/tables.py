"""Catalog tables on plain Parquet: publish, bucket, insert, update, delete,
upsert, and audit.

Every publish writes the table's files into a new folder below the shared
folder and points the catalog entry at it (an external table). Replacing a
table therefore swaps the catalog entry and deletes nothing; earlier
versions stay on storage for the retention policy to remove, and a new
session never trips over folders left by an earlier one.

Row-level changes on Parquet tables are copy-on-write: new files go to a new folder and
the catalog entry is then pointed at them, one partition at a time in a partitioned
table. Partitions without a changed row keep their files. Every pointer moves in one step,
so readers find either the old or the new rows and never miss the table, and queries
already running finish on the old files. Changes to several partitions show up one
partition after the other.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dedupe import first_per_key
from quarry.session import fresh_path


def qualified(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def publish_table(df: DataFrame, namespace: str, table: str,
                  partition_by: list[str] | None = None) -> str:
    """Create the namespace if missing, then create or replace the table
    with ``df``'s rows (never appended twice). Returns the table name."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    writer = (df.write.mode("overwrite").format("parquet")
              .option("path", fresh_path(spark, f"tables/{namespace}.{table}")))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return name


def create_table(spark: SparkSession, namespace: str, table: str, schema: str,
                 partition_by: list[str] | None = None) -> str:
    """Create or replace an empty typed table."""
    return publish_table(spark.createDataFrame([], schema), namespace, table, partition_by)


def publish_bucketed(df: DataFrame, namespace: str, table: str, key: str | list[str], buckets: int) -> str:
    """Replace the table with ``df`` hash-bucketed on ``key`` into ``buckets``
    buckets, sorted by ``key`` within each bucket. Two tables bucketed the
    same way join on ``key`` without a shuffle."""
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    name = qualified(namespace, table)
    (df.write.mode("overwrite").format("parquet")
     .option("path", fresh_path(spark, f"tables/{namespace}.{table}"))
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    return name


def append_rows(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Insert rows by column name (the table's column order is applied)."""
    columns = spark.table(name).columns
    rows.select(*columns).write.insertInto(name)


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _write_beside(spark: SparkSession, name: str, rows: DataFrame) -> tuple[str, list[str]]:
    """Write ``rows`` in the layout of table ``name`` to a new folder. Returns the folder and, below
    it, the folders of its partitions, which are named ``column=value/...``."""
    namespace, table = [p.strip("`") for p in name.split(".", 1)]
    staging = qualified(namespace, f"{table}__staging_{uuid.uuid4().hex[:12]}")
    folder = fresh_path(spark, f"tables/{namespace}.{table}")
    writer = rows.write.mode("errorifexists").format("parquet").option("path", folder)
    partitions = partition_columns(spark, name)
    if partitions:
        writer = writer.partitionBy(*partitions)
    layout = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    if "Num Buckets" in layout:
        buckets, order = (re.findall("`([^`]+)`", layout.get(k, "")) for k in ("Bucket Columns", "Sort Columns"))
        writer = writer.bucketBy(int(layout["Num Buckets"]), *buckets)
        writer = writer.sortBy(*order) if order else writer
    writer.saveAsTable(staging)
    found = [r[0] for r in spark.sql(f"SHOW PARTITIONS {staging}").collect()] if partitions else []
    spark.sql(f"DROP TABLE {staging}")  # the catalog entry alone; the files are external
    return folder, found


def _partition_spec(values: dict[str, object]) -> str:
    """Partition columns and their values as SQL."""
    def literal(value: object) -> str:
        return "NULL" if value is None else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(f"`{column}` = {literal(value)}" for column, value in values.items())


def _folder_values(folder: str) -> dict[str, str | None]:
    """The values in a partition's folder name ``column=value/...``."""
    pairs = [map(unquote, part.split("=", 1)) for part in folder.split("/")]
    return {column: None if value == "__HIVE_DEFAULT_PARTITION__" else value for column, value in pairs}


def rewrite(spark: SparkSession, name: str, hits: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the table's rows by what ``change`` makes of them, in the partitions that hold the rows
    ``hits`` of the table; without hits nothing is written. ``change`` must leave the other rows of
    these partitions as they are and no row may change its partition."""
    partitions = partition_columns(spark, name)
    current = spark.table(name)
    if not partitions:
        if not hits.isEmpty():
            folder, _ = _write_beside(spark, name, change(current))
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        return
    touched = hits.select(*partitions).distinct().collect()
    if not touched:
        return
    inside = reduce(Column.__or__, [
        reduce(Column.__and__, [F.col(c).eqNullSafe(F.lit(row[c])) for c in partitions]) for row in touched])
    folder, written = _write_beside(spark, name, change(current.where(inside)))
    for part in written:
        spark.sql(f"ALTER TABLE {name} PARTITION ({_partition_spec(_folder_values(part))}) SET LOCATION '{folder}/{part}'")
    if len(written) < len(touched):  # some have lost all of their rows
        kept = {tuple(_folder_values(part).values()) for part in written}
        for row in touched:
            if tuple(None if value is None else str(value) for value in row) not in kept:
                spark.sql(f"ALTER TABLE {name} DROP PARTITION ({_partition_spec(row.asDict())})")


def update_where(spark: SparkSession, name: str, condition: Column,
                 assignments: dict[str, Column]) -> None:
    """Set columns on the rows where ``condition`` is true (null is false)."""
    hit = F.coalesce(condition, F.lit(False))
    rewrite(spark, name, spark.table(name).where(hit), lambda rows: rows.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(rows.schema[c].dataType).alias(c)
        if c in assignments else F.col(c) for c in rows.columns]))


def delete_where(spark: SparkSession, name: str, condition: Column) -> None:
    """Remove the rows where ``condition`` is true; a null condition keeps the row."""
    hit = F.coalesce(condition, F.lit(False))
    rewrite(spark, name, spark.table(name).where(hit), lambda rows: rows.where(~hit))


def upsert(spark: SparkSession, name: str, batch: DataFrame, key: list[str], version: str) -> None:
    """Merge ``batch`` into the table by ``key``: a batch row inserts a new key
    or replaces the stored row when its ``version`` column is later; on an
    equal version the stored row stays, so re-applying a batch is a no-op.
    Resolved per key by one aggregate, never by a per-key window."""
    columns = spark.table(name).columns

    def merged(rows: DataFrame) -> DataFrame:
        both = (rows.withColumn("_src", F.lit(0))
                .unionByName(batch.select(*columns).withColumn("_src", F.lit(1))))
        return first_per_key(both, key, [F.negative(F.unix_micros(version)), F.col("_src")]).select(*columns)

    if partition_columns(spark, name):
        raise ValueError("upsert takes tables without partitions")
    rewrite(spark, name, batch, merged)


def table_storage(spark: SparkSession, name: str) -> DataFrame:
    """``num_rows, num_files, size_bytes`` of a file-based table, from the
    per-file metadata of a scan (one partial row per file and task)."""
    files = (spark.table(name).select(F.col("_metadata.file_path").alias("p"),
                                      F.col("_metadata.file_size").alias("s"))
             .groupBy("p").agg(F.count(F.lit(1)).alias("n"), F.max("s").alias("s")))
    return files.agg(F.sum("n").cast("bigint").alias("num_rows"),
                     F.count(F.lit(1)).alias("num_files"),
                     F.sum("s").cast("bigint").alias("size_bytes"))
