"""Landing feed files as they arrive, each row exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendledger.sources.store import Store
from spendledger.sources.tables import table_path


def stream_source(spark: SparkSession, folder: str, name: str) -> str:
    """A path a file stream can watch: the table folder, or a glob matching a single-file table."""
    path = table_path(spark, folder, name)
    return path + "*" if path.endswith(".parquet") else path


def land(spark: SparkSession, source: str, schema: T.StructType, store: Store, name: str,
         max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the rows of files not seen before to the landed table ``name``; returns all rows landed so far.

    The stream's checkpoint remembers the files read and the Parquet sink's
    log the files written, so a stop at any point neither loses nor repeats a row.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landed = store.path(f"landed/{name}")
    query = (
        reader.parquet(source)
        .writeStream.format("parquet")
        .option("path", landed)
        .option("checkpointLocation", store.path(f"_checkpoints/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(landed)


def land_batches(spark: SparkSession, source: str, schema: T.StructType, write: Callable[[DataFrame, int], None], checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Hand the rows of files not seen before to ``write``, with the number of their batch.

    After a stop, an unfinished batch comes again with the same number and the
    same rows, so ``write`` must replace what it wrote for it.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()
