"""Session construction and shared scratch space.

Jobs that write intermediate or output tables need a folder that every executor can reach.
The cluster names one in ``spark.checkpoint.dir``; jobs read it from the session and only
pick their own (a fresh temporary folder) when the session runs in local mode without one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "plinth",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None,
                  partition_mb: int = 128) -> SparkSession:
    """Build (or reuse) a session with the settings the library's jobs assume.

    AQE is on so that shuffle partitions are coalesced to about ``partition_mb`` each and
    skewed joins are split at run time; file scans are split to the same size, so a task's
    input and its shuffle output both fit comfortably in executor memory. On a large cluster
    set ``shuffle_partitions`` high enough for the biggest shuffle (AQE merges the surplus).
    The UI is off because batch jobs do not need it.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    size = f"{int(partition_mb)}m"
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{int(partition_mb) * 2}m",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``). Only a local-mode session
    without one gets a fresh temporary folder; on a cluster a missing setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="plinth-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder, one per call."""
    return f"{checkpoint_base(spark).rstrip('/')}/plinth/{name}-{uuid.uuid4().hex[:12]}"
