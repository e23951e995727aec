"""Session settings and the shared work folder.

Everything the jobs write (warehouse loads, summaries, staging, stream state)
lives under one shared folder.  It is ``spark.kwhouse.root`` when set, else a
``kwhouse`` folder inside the cluster's ``spark.checkpoint.dir``.  Either must be
shared storage on a cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

ROOT_CONF = "spark.kwhouse.root"
# Raised when a change alters what the jobs store.  Stores are kept per format,
# so tables and stream state of an older one are never mixed with new ones.
STORE_FORMAT = 5

# Settings the jobs are designed for; a cluster's own values take precedence
# when they are already set.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "kwhouse", master: str | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line use)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's checkpoint folder, or None if none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = checkpoint_dir(spark)
        if not folder:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running kwhouse jobs"
            )
        sc.setCheckpointDir(folder)


def work_root(spark: SparkSession) -> str:
    """Shared folder for everything the jobs write."""
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError(f"set {ROOT_CONF} or spark.checkpoint.dir to a shared folder")
    return folder.rstrip("/") + "/kwhouse"


def store_root(spark: SparkSession, purpose: str, source: str) -> str:
    """Folder of one store (e.g. the clean-first warehouse) fed by ``source``."""
    key = f"{source.rstrip('/')}|{STORE_FORMAT}"
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/{purpose}/{digest}"
