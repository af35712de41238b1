"""Session construction and shared-storage locations.

Jobs that write intermediate or final tables put them under the folder that the
cluster names in ``spark.checkpoint.dir``: that folder is shared by all executors
and survives the loss of any one of them.  Nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Defaults that suit the jobs in this package at any size: adaptive execution
# re-plans joins and coalesces or splits shuffle partitions from runtime sizes;
# skewed join partitions are split; timestamps are read and written in UTC;
# streaming state (every record key the deduplicating streams have seen) lives
# in RocksDB, which spills to disk instead of holding it all in memory.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "citeframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with this package's defaults.

    ``conf`` entries override the defaults; pass ``spark.checkpoint.dir`` there
    (a folder on shared storage) when running on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the SparkContext uses it.

    Reads ``spark.checkpoint.dir`` from the session.  On a cluster it raises
    when the setting is missing: jobs that cut lineage or land data need shared
    storage, and a machine-local folder would break as soon as work moves to
    another executor.  In local mode (one process) a new folder is made.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder on shared storage")
        # Local mode runs in one process on one machine, so a folder of its own
        # is as shared as storage gets there.
        configured = tempfile.mkdtemp(prefix="citeframe-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/citeframe-runs/{job}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder that all runs of ``job`` over ``source`` share, in any session.

    A later run finds there what an earlier one finished, and resumes or replaces it.
    """
    # Spark gives every session a folder of its own inside the one that is configured.
    session_dir = checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or session_dir.rsplit("/", 1)[0]
    return f"{root.rstrip('/')}/citeframe-jobs/{job}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}"


def discard(spark: SparkSession, run_folder: str) -> None:
    """Delete a folder that :func:`run_dir` named in this run, once nothing reads it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_folder)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
