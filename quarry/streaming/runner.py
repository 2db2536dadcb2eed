"""Running streaming queries to completion and reading their change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from quarry.operators.dedupe import first_per_key
from quarry.sources.tables import table_path

BATCH_ID = "batch_id"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a stream of its files. A table
    stored as a folder of part files is watched as that folder; a table
    stored as one file is watched through its parent folder, filtered to
    that file name."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def append_change_log(path: str):
    """A ``foreachBatch`` function appending each batch's rows, tagged with
    the batch id, to a Parquet change log at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return write


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current result of a change log: per key, the row of the latest batch."""
    log = spark.read.parquet(path)
    latest = first_per_key(log, keys, [F.negative(F.col(BATCH_ID))])
    return latest.drop(BATCH_ID)
