"""Session helpers: a local session for development and shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tripmart") -> SparkSession:
    """A local[N] session with the settings the jobs expect.

    Event times are wall-clock ``timestamp_ntz`` values, so the session zone only
    affects ``timestamp`` columns such as ``fetched_at``; UTC keeps them stable.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TRIPMART_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def _configured_root(spark: SparkSession) -> str | None:
    """The folder of the setting, else the one that the context was given for checkpoints."""
    context = spark.sparkContext
    return spark.conf.get(CHECKPOINT_CONF, None) or context.getConf().get(CHECKPOINT_CONF, None) or context.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that keep state between runs (insert-only loads, streams, the advisory
    history) write under this folder, which on a cluster is shared storage.
    """
    root = _configured_root(spark)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running stateful jobs"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_root(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only when none is set."""
    if not _configured_root(spark):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder for one run of a stateful job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
