"""Session settings and the shared work folder.

Library functions never require particular session settings: time zones,
rounding and parsing are spelled out in the expressions.  ``tune`` only sets
performance-related options that a job may want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def tune(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Settings for large runs, applied to an existing session.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones toward a 256 MB target, so ``shuffle_partitions`` can be set high
    (for example a few times the number of cores) without producing tiny
    tasks; file splits are kept at 256 MB.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints of this application.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only when neither is set in a local session, as in tests, a
    fresh temporary folder is created and registered as the checkpoint folder.
    Executors of a cluster could not see such a folder, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="pluvio-work-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/pluvio/{label}/{uuid.uuid4().hex}"
