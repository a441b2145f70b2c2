"""Session settings and the shared work folder that jobs write into.

Jobs write their tables (current catalog, quarantine, cache snapshots,
streaming logs) under the folder the cluster names in ``spark.checkpoint.dir``.
Each run gets a fresh sub-folder, so a job never has to delete anything.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "cadenza",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the operators assume: UTC, AQE, Arrow."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a private
    folder is created and registered; on a cluster an unset value is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running cadenza jobs")
    path = tempfile.mkdtemp(prefix="cadenza-work-")
    sc.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_KEY, path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the work folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/cadenza/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder so later stages and
    iterations do not recompute (or re-plan) its whole lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
