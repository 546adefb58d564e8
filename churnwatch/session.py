"""Spark session settings and the shared scratch area for stored results.

Jobs that store tables (snapshots, interventions, streaming sinks and their
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by every executor, so stored
results survive the loss of any executor. Only a local session with no such
setting gets a fresh folder of its own, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, ANSI arithmetic (overflow
# raises instead of wrapping), JSON objects with a repeated key keep the last
# value (as common JSON parsers do), adaptive execution with partition coalescing
# and runtime skew splitting for joins on hot keys, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "churnwatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``shuffle_partitions`` should be sized so that one shuffle partition fits
    comfortably in executor memory at the target data size; on a cluster,
    leave it to adaptive execution by passing a generous value.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored results and streaming checkpoints.

    Uses the session's checkpoint directory. A local session without one gets
    a new folder of its own; a cluster session without one is refused, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnwatch-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


#: Folders handed out by ``workspace`` in this process, by application.
_workspaces: dict[str, list[str]] = {}


def workspace(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the checkpoint root for one run of one job."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _workspaces.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def remove_workspaces(spark: SparkSession) -> int:
    """Delete what this session's jobs stored in their workspaces; returns how many there were.

    For the end of a run, once its results are written where they belong:
    DataFrames that the jobs returned may read from these folders. Folders of
    other sessions, and all other files below the checkpoint root, stay.
    """
    made = _workspaces.pop(spark.sparkContext.applicationId, [])
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for folder in made:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        removed += path.getFileSystem(hadoop).delete(path, True)
    return removed
