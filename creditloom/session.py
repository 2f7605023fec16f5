"""Session helpers: a local session for tests and tools, and the shared
checkpoint folder that jobs use to cut long lineages."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "creditloom") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, adaptive
    execution on, UTC session time and no web UI."""
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app)
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.sql.adaptive.skewJoin.enabled", "true")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.ui.enabled", "false")
             .config("spark.driver.memory", os.environ.get("CREDITLOOM_DRIVER_MEMORY", "8g"))
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    It is read from the session. Only a local-mode session without one (a test
    or a run on one machine) gets a fresh private folder, set on the session so
    later calls reuse it; on a cluster the setting is required, since a
    machine-local folder is not visible to other executors."""
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="creditloom-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder
