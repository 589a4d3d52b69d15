"""Session helpers: a local session for development and tests, and the shared
folder that jobs write intermediate and output tables to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all epoch <-> timestamp conversions,
# adaptive execution for skewed keys and partition coalescing.
JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cinegrain") -> SparkSession:
    """A local session configured like the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONFIG.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_config(spark: SparkSession) -> None:
    """Apply the session settings the jobs depend on to an existing session."""
    for key, value in JOB_CONFIG.items():
        spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also registered
    as the context's checkpoint directory so ``DataFrame.checkpoint()`` works.

    On a cluster the setting must name a folder every executor can reach. A
    single-machine (``local``) session without the setting gets a fresh
    scratch folder, which is only meaningful on that one machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not base and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(os.path.join(base or tempfile.mkdtemp(prefix="cinegrain-"), "checkpoints"))
    # A running session's setting can't be changed, so without it the folder
    # is told from the context's, which Spark makes below the one it is given.
    return base or os.path.dirname(sc.getCheckpointDir())


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory.

    Jobs that must persist tables or cut lineage write below the folder named
    by ``spark.checkpoint.dir``, because that is the one location every
    executor can reach.
    """
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, *parts) if parts else base
