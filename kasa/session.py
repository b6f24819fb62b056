"""Session helpers: storage roots for written tables and a test session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Tables that jobs write (history, summary, quarantine) live below it, so on
    a cluster they land in shared storage that survives executor loss.  When
    the setting is unset and the session is local, a fresh local folder is
    set; on a cluster an unset setting is an error, because a machine-local
    folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kasa-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one job run's tables."""
    return f"{checkpoint_root(spark)}/kasa-runs/{label}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, app: str = "kasa") -> SparkSession:
    """A local session configured the way the jobs expect (tests, benches)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("KASA_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
