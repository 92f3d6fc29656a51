"""Session helpers: configuration the jobs rely on and where state is written."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every job assumes.  Timestamps in the data are zone-less
#: local times, so the session zone is pinned to keep casts stable.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Parsed intermediates are checkpointed once per job; let Spark remove
    # those files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

STATE_DIR_CONF = "spark.flipline.stateDir"


def build_session(master: str = "local[*]", app_name: str = "flipline",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without one gets a fresh folder of its own; on a
    cluster a missing setting is an error, because a machine-local folder would
    not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        configured = tempfile.mkdtemp(prefix="flipline-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def state_dir(spark: SparkSession) -> str:
    """Root folder for table snapshots written by jobs.

    ``spark.flipline.stateDir`` wins; otherwise a ``flipline-state`` folder
    beside the applications' own checkpoint folders, so that the next
    application finds it.
    """
    configured = spark.conf.get(STATE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    # The session's checkpoint folder is one application's own.
    return os.path.join(os.path.dirname(checkpoint_dir(spark).rstrip("/")), "flipline-state")


def new_run_id() -> str:
    """A fresh id naming the snapshots one job run writes."""
    return uuid.uuid4().hex[:16]
