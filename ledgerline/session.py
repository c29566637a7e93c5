"""Spark session settings and the shared work folder.

Jobs that write intermediate tables or checkpoints use the folder named by
``spark.checkpoint.dir``. On a cluster that setting must point at shared
storage; it is read from the session and never replaced. Only a local-mode
session without the setting (a laptop or a test) gets a fresh folder of
its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the jobs are tuned for: adaptive execution (runtime
#: broadcast of small shuffled sides, skew-join splitting, partition
#: coalescing), UTC timestamps and Arrow transfer for pandas functions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs of this session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when
    set. A local-mode session without one gets a new folder under the
    system temp directory, registered as its checkpoint folder. A cluster
    session without the setting is an error: a machine-local folder would
    not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so checkpoints and job outputs survive executor loss")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(folder)
    # setCheckpointDir adds a random subfolder; later calls find it through
    # getCheckpointDir and keep writing below the same parent.
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused output folder below the work folder."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Checkpoint a small intermediate table to the shared work folder.

    Used for per-sheet and per-column tables that many later stages read:
    the later plans start from the written table instead of repeating (and
    re-planning) the stages behind it, and a lost executor does not send
    the job back to the raw lines.
    """
    work_dir(df.sparkSession)
    # Persist first: an eager checkpoint otherwise computes the frame twice,
    # once to count it and once to write it.
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored
