"""A folder of Parquet tables with all-or-nothing batches.

Parquet has no transactions, so writes go to batch folders (``<table>/batch_id=<n>/``) and a
batch becomes visible only when its commit record is written under ``_commits/`` - after every
table of the batch is complete.  Readers keep committed batches only, so a stopped job leaves
nothing visible and a restarted one simply writes a new batch.  A ``replace`` commit hides all
earlier batches of a table (truncate and reload); an ``append`` commit adds to them.  Commit
records carry an optional tag (for example a stream's epoch) so a replayed batch is skipped.
One writing job at a time is assumed; within it, batches may be written from several threads.
"""

from __future__ import annotations

import datetime as dt
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[tuple] | None = None
        self._last_batch = 0
        self._lock = threading.RLock()

    # ------------------------------------------------------------ commit log
    def _commit_rows(self) -> list[tuple]:
        with self._lock:
            return self._load_commits()

    def _load_commits(self) -> list[tuple]:
        if self._commits is None:
            try:
                df = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
                self._commits = [tuple(r) for r in df.collect()]
            except Exception as exc:  # no commit has been written yet
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                self._commits = []
        return self._commits

    def next_batch_id(self) -> int:
        """A new, increasing batch id (microseconds since the epoch, above every committed id).

        Ids are never reused, so a new batch never writes into a folder left by a stopped run.
        """
        with self._lock:
            committed = max([r[4] for r in self._commit_rows()], default=0)
            self._last_batch = max(time.time_ns() // 1000, committed + 1, self._last_batch + 1)
            return self._last_batch

    def has_tag(self, tag: str) -> bool:
        return any(r[2] == tag for r in self._commit_rows())

    def committed_batches(self, table: str) -> list[int]:
        rows = [r for r in self._commit_rows() if r[0] == table]
        replaced = [r[4] for r in rows if r[1] == "replace"]
        floor = max(replaced, default=0)
        return sorted(r[4] for r in rows if r[4] >= floor)

    def tables(self) -> list[str]:
        return sorted({r[0] for r in self._commit_rows()})

    # ------------------------------------------------------------ writes
    def write(self, table: str, df: DataFrame, batch_id: int,
              partition_by: list[str] | None = None) -> None:
        """Write one table's rows for a batch; invisible until :meth:`commit`.  A retried task
        is handled by Spark's output committer; a batch folder is written once."""
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{table}/batch_id={batch_id}")

    def commit(self, batch_id: int, tables: dict[str, str], tag: str | None = None) -> None:
        """Make a batch visible: ``tables`` maps table name to ``append`` or ``replace``."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(name, mode, tag, now) for name, mode in tables.items()]
        schema = T.StructType(COMMIT_SCHEMA.fields[:4])
        (self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists")
         .parquet(f"{self.root}/_commits/batch_id={batch_id}"))
        with self._lock:
            self._commit_rows().extend((n, m, tag, now, batch_id) for n, m in tables.items())

    def write_batch(self, frames: dict[str, DataFrame], mode: str = "append",
                    partition_by: dict[str, list[str]] | None = None,
                    tag: str | None = None) -> int:
        """Write several tables as one batch, then commit them together."""
        batch_id = self.next_batch_id()
        for name, df in frames.items():
            self.write(name, df, batch_id, (partition_by or {}).get(name))
        self.commit(batch_id, {name: mode for name in frames}, tag)
        return batch_id

    # ------------------------------------------------------------ reads
    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Committed rows of a table (empty with ``schema`` when nothing is committed).

        ``schema`` includes any partition columns, so their values read back with the declared
        types.  Only the committed batch folders are listed, so replaced snapshots and
        abandoned batches cost nothing to read around.
        """
        batches = self.committed_batches(table)
        if not batches:
            return self.spark.createDataFrame([], schema)
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        paths = [f"{self.root}/{table}/batch_id={b}" for b in batches]
        df = (self.spark.read.schema(full).option("basePath", f"{self.root}/{table}")
              .parquet(*paths))
        return df.drop("batch_id")

    def read_batch(self, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
        """One written batch of a table, committed or not (for the job that is writing it)."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/batch_id={batch_id}")

    def read_or_none(self, table: str, schema: T.StructType) -> DataFrame | None:
        return self.read(table, schema) if self.committed_batches(table) else None
