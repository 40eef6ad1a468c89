"""Session helpers: a local session for tools and tests, and the shared work
folder that jobs write stores, checkpoints and streaming state into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int | str = "*", app: str = "trendscan", extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in {**LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job output. On a cluster it must be set as
    ``spark.checkpoint.dir``; only a local session may fall back to a
    private temporary folder, which then becomes its checkpoint folder."""
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="trendscan-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder path under the shared work folder."""
    return os.path.join(work_dir(spark), f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Computes ``df`` once and cuts its lineage with a reliable checkpoint
    in the shared checkpoint folder. For a compact result that several
    branches of a plan read (a one-date snapshot): each branch then reads
    the written rows instead of recomputing the history behind them, and a
    lost executor costs a re-read rather than a recomputation."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
