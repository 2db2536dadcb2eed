"""Session helpers: building a session and locating the shared work folder.

Jobs that persist intermediate results (pair tables, exports, lineage cuts)
write below the folder named by ``spark.checkpoint.dir``. On a cluster that
folder is shared storage every executor can reach; this module never invents
a machine-local location on its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: AQE for runtime re-planning (partition
# coalescing to the advisory size rather than to a fixed parallelism,
# skew-join splitting), UTC so that dates derived from
# timestamps do not depend on the machine's zone, and RocksDB for streaming
# state so that large state spills to local disk instead of the JVM heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "quarry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from the running context (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). When neither is set, a local-mode
    session (one machine, so local disk is shared) gets a new temporary
    folder; any other master raises, because a machine-local folder would
    break on a cluster.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-local-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to storage all executors can reach.")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a target (the shared folder)."""
    shared_dir(spark)


def fresh_path(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the shared folder for one run of ``job``.

    Every run writes to its own folder, so no job ever has to delete
    earlier output to make room.
    """
    return f"{shared_dir(spark)}/quarry-runs/{job}/{uuid.uuid4().hex}"
