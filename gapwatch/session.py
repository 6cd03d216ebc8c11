"""Session settings and the shared scratch area used by jobs.

Jobs that write state (history, flags, ledgers, checkpoints) or cut lineage
place it under the folder the cluster names in ``spark.checkpoint.dir``, so it
survives the loss of any executor.  Only a local-mode session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for rendering and truncating
# times, adaptive execution for partition coalescing and skewed joins.
JOB_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "gapwatch", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job defaults, overridable by ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash.

    Reads ``spark.checkpoint.dir``; when it is unset on a local-mode session a
    private temporary folder is used instead.  A cluster session without the
    setting is refused, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current is not None:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="gapwatch-")
    sc.setCheckpointDir(local)
    return local


def workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run's state."""
    return f"{shared_dir(spark)}/gapwatch/{label}-{uuid.uuid4().hex[:12]}"


def state_folder(spark: SparkSession, name: str) -> str:
    """The folder under the shared folder that keeps the state called ``name`` between runs."""
    return f"{shared_dir(spark)}/gapwatch/state-{name}"


def workspace_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named catalog database whose tables live in the shared folder."""
    name = f"gw_{label}_{uuid.uuid4().hex[:10]}"
    location = workspace(spark, f"db-{label}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
