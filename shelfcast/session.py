"""Session-level settings the jobs rely on.

Jobs write their durable outputs (tables, models, streaming progress) under a
shared folder. On a cluster that folder is the one the cluster names in
``spark.checkpoint.dir``; the jobs read it from the session and never invent a
machine-local folder there. Only a local session without the setting gets a
fresh private folder, which is what tests and laptops use.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Runtime re-planning: coalesce small shuffles, split skewed join
    # partitions, switch to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Replace only the partitions a write touches (per-run metric tables).
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume; leaves unrelated settings alone."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its outputs"
        )
    folder = tempfile.mkdtemp(prefix="shelfcast-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def job_dir(spark: SparkSession, job: str) -> str:
    """Default output folder of one job under the shared folder."""
    return f"{shared_dir(spark)}/shelfcast/{job}"


def staging_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for an intermediate table that
    one run computes once and reads several times."""
    return f"{job_dir(spark, 'staged')}/{name}-{uuid.uuid4().hex}"


def new_run_id(prefix: str = "run") -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"


def source_scoped_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Default output folder of a job for one source folder, so runs over
    different sources never share tables."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{job_dir(spark, job)}/{digest}"
