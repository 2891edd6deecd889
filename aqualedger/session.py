"""Spark session helpers.

The library never creates folders on a machine-local path by itself: when a job
needs to cut lineage it uses the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Wall-clock timestamps of the utility: pin the zone so dates never shift.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Large inputs: 256 MiB scan splits and shuffle partitions sized by adaptive
    # execution towards 256 MiB each, so tasks neither spill nor number millions.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the frames that use them are garbage collected.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "aqualedger", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also set as Spark's checkpoint folder.

    A session that runs wholly on this machine gets a temporary folder when none
    is configured. A cluster session must name one, as a machine-local folder
    would be lost with its executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path and not (path := spark.sparkContext.getCheckpointDir()):
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a folder that all executors share")
        path = tempfile.mkdtemp(prefix="aqualedger-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def shared_output_dir(spark: SparkSession) -> str:
    """A cluster-configured folder for job outputs: the checkpoint folder, else the SQL warehouse."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return path or spark.conf.get("spark.sql.warehouse.dir")
