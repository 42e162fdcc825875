"""Session helpers: sensible defaults for a new session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "riskweave", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time keeps timestamp arithmetic zone-free; AQE re-plans shuffles
    at run time and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, models and default outputs below it, so every executor sees
    them and they survive the loss of an executor.  A local session without the setting
    gets a new temporary folder; any other must name a shared one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="riskweave-shared-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def job_dir(spark: SparkSession, job: str) -> str:
    """The stable output folder of ``job`` below the shared folder.

    Reruns write to the same place, so an overwrite replaces the earlier result.
    """
    return f"{shared_dir(spark)}/riskweave/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (streaming checkpoints, scratch)."""
    return f"{job_dir(spark, job)}/run-{uuid.uuid4().hex[:12]}"
