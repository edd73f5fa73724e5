"""Session and working-folder helpers shared by jobs and queries."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "keyedjobs", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time; timestamps are handled in UTC.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names durable shared storage and is used as is.
    Only when the session has none (a bare local session) is a fresh local
    folder created and registered, so that reliable checkpoints still work.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        # A folder registered earlier by this function (or by the caller).
        registered = sc.getCheckpointDir()
        if registered:
            return registered.rstrip("/")
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="keyedjobs-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/keyedjobs/{purpose}-{uuid.uuid4().hex}"
