"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.sources.store import Store, session_setting

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Bytes that Spark hands to Python at a time; by its own count of rows, long texts fill memory several times over.
BATCH_BYTES = 4 << 20


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def keyed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text`` (null: empty) of every document.

    Identifier and text hash together name a document across jobs, also where
    identifiers are null or repeated.  Rows equal in both are copies of each
    other, and every result about one holds for the other.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    Spark deletes them when its driver collects garbage, which it may not do
    for a long time while executors' disks fill.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class Steps(Store):
    """The intermediate tables of one run; each step is written once and read back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs its own tasks only.
    """

    def step(self, df: DataFrame, name: str) -> DataFrame:
        with session_setting(self.spark, _BATCH_BYTES_KEY, str(BATCH_BYTES)):
            written = self.write(df, name)
        release(self.spark)
        return written

    def drop(self, *names: str) -> None:
        """Delete steps of this run that no later one reads."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
