"""Where jobs write the tables they produce.

Jobs write to a shared folder.  On a cluster it is the folder the session
names in ``spark.checkpoint.dir``, so every executor can read what another
wrote.  Only a local session without that setting gets a fresh folder under
the system temporary directory, which is then also used for checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spendledger.sources.tables import path_exists

_CHECKPOINT_KEY = "spark.checkpoint.dir"

_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Partitions that a task writes side by side, such as months; Spark sorts what belongs to further ones.
OPEN_FILES = 64


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_folder(spark: SparkSession) -> str:
    """The session's shared work folder, set up for local sessions only."""
    context = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster before running ledger jobs"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="spendledger-"))
        return context.getCheckpointDir()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


class Store:
    """A folder of Parquet tables written by one job run."""

    def __init__(self, spark: SparkSession, root: str | None = None, job: str = "run"):
        self.spark = spark
        if root is None:
            root = f"{shared_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
        """Write a table and return it as read back."""
        writer = df.write.mode(mode)
        if partition_by:
            # Tasks keep a file open for each partition, instead of sorting all their rows by partition in memory.
            with session_setting(df.sparkSession, _OPEN_FILES_KEY, str(OPEN_FILES)):
                writer.partitionBy(*partition_by).parquet(self.path(name))
        else:
            writer.parquet(self.path(name))
        return self.read(name)

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        return self.write(df, name, mode="append", partition_by=partition_by)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """The stored table, or an empty frame shaped like ``like``."""
        if self.exists(name):
            return self.read(name)
        return like.limit(0)
