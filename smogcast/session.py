"""Session settings and shared-storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and adaptive execution; all tables hold UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get(CHECKPOINT_KEY, None)
    except Exception:
        value = None
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local run whose
    session names none gets a private folder; on a cluster the executors could
    not read each other's files there, so that is an error.
    """
    base = _configured_checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="smogcast-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder for one run of a job."""
    return f"{work_dir(spark)}/smogcast/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so lost executors recompute nothing upstream."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
