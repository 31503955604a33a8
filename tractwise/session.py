"""Spark session and shared-storage helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tractwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, adaptive execution, skew-join splitting.

    On a cluster leave ``master`` unset and set ``spark.sql.shuffle.partitions`` high enough for
    the largest shuffle (roughly its bytes / 128 MB); adaptive execution then coalesces small
    partitions toward the advisory size and splits skewed ones at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs may write tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory); when neither is
    set, the SQL warehouse directory is used, and the context's checkpoint directory is pointed
    below it so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tractwise"
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tractwise/{job}-{uuid.uuid4().hex[:12]}"
