"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from tractwise.session import new_run_folder


def _release(spark: SparkSession) -> None:
    """Let Spark drop the exchange files of finished steps now: it does so when the driver
    collects its garbage, which a small driver heap may not do for hours."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame, name: str = "step", release: bool = False) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Later steps then start from these files: they neither repeat the work nor depend on what an
    executor held when it was lost.  Unlike a cached table, nothing outlives the job under a path
    that a later job reads again.  ``release`` frees the exchange files behind it at once."""
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    if release:
        _release(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)
