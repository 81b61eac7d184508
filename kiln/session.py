"""Session-level helpers: shared folders for checkpoints and job outputs.

Jobs never pick a machine-local temporary folder on a cluster.  Lineage is cut
by writing a table into the folder named by ``spark.checkpoint.dir``
and job outputs go below the folder named by ``spark.kiln.workDir`` (or, when that is
unset, a ``kiln-work`` folder beside the checkpoint folder).  Only a session
that has neither setting (a local test) gets a fresh folder under the system
temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_KEY = "spark.kiln.workDir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def _local_folder(spark: SparkSession, key: str) -> str:
    """A fresh temporary folder; only for a local session, where driver and executors are one machine."""
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError(f"set {key} to a folder that all executors share")
    return tempfile.mkdtemp(prefix="kiln-")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only if unset."""
    folder = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if folder:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
        return folder
    folder = _local_folder(spark, "spark.checkpoint.dir")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession) -> str:
    """Shared folder under which jobs create their output tables."""
    folder = _conf(spark, _WORK_KEY)
    if folder:
        return folder
    ckpt = _conf(spark, "spark.checkpoint.dir")
    if ckpt:
        return ckpt.rstrip("/") + "/kiln-work"
    folder = _local_folder(spark, _WORK_KEY)
    spark.conf.set(_WORK_KEY, folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job (never reused)."""
    base = work_dir(spark)
    if "://" not in base or base.startswith("file:"):
        os.makedirs(base.replace("file:", ""), exist_ok=True)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once and cut its lineage; survives executor loss.

    The rows are written as Parquet below the session's checkpoint folder
    and read back.  Unlike ``DataFrame.checkpoint`` this computes ``df`` only
    once (an RDD checkpoint of an unpersisted plan runs it twice) and stores
    columnar, compressed files that later scans prune.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/kiln-stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
