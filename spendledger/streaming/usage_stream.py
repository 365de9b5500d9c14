"""Continuous usage ingest.

Upload rows and usage lines arrive as files, in any order and split in any
way.  Each run lands what is new, by month, and brings the months up to date
that it can change; the lines of other months aren't read.  A line that arrives
after its upload row therefore counts from the next run on, a restatement of any
age is applied, and a repeated upload row changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendledger.config import DEFAULT_SETTINGS, LedgerSettings
from spendledger.functions.frames import month_start
from spendledger.operators import usage as ops
from spendledger.operators.usage import STORE_COLUMNS
from spendledger.plans.ingest import usage_side_tables
from spendledger.plans.ledger import Ledger
from spendledger.schemas import USAGE_LINE, USAGE_UPLOAD
from spendledger.sources.monthly import MonthlyTables
from spendledger.sources.store import Store
from spendledger.sources.tables import Tables
from spendledger.streaming.landing import land_batches, stream_source

_UPLOADS, _LINES, _STATISTICS, _REJECTS = "landed/usage_uploads", "landed/usage_lines", "landed/usage_statistics", "usage_quarantine"


def land_usage(spark: SparkSession, uploads_path: str, lines_path: str, store: Store,
               max_files_per_trigger: int | None = None) -> None:
    """Land new upload rows and usage lines, the lines by month, with statistics of each upload's lines; quarantine invalid lines."""

    def write_uploads(rows: DataFrame, batch: int) -> None:
        store.write(rows, f"{_UPLOADS}/batch={batch}")

    def write_lines(rows: DataFrame, batch: int) -> None:
        landed = store.write(rows.withColumn("month", month_start("date")), f"{_LINES}/batch={batch}", partition_by=["month"])
        store.write(ops.upload_statistics(landed), f"{_STATISTICS}/batch={batch}")
        store.write(ops.quarantined_usage_lines(landed).drop("month"), f"{_REJECTS}/batch={batch}")

    # An upload row announces its lines, so rows are landed before lines: what a run sees of an upload is as full as can be.
    land_batches(spark, uploads_path, USAGE_UPLOAD, write_uploads, store.path("_checkpoints/usage_uploads"), max_files_per_trigger)
    land_batches(spark, lines_path, USAGE_LINE, write_lines, store.path("_checkpoints/usage_lines"), max_files_per_trigger)


def _landed(store: Store, name: str, like: DataFrame) -> DataFrame:
    schema = T.StructType([*like.schema.fields, T.StructField("batch", T.IntegerType())])
    return store.read(name, schema) if store.exists(name) else store.spark.createDataFrame([], schema)


def run_usage_stream(spark: SparkSession, uploads_path: str, lines_path: str, store: Store, folder: str,
                     settings: LedgerSettings = DEFAULT_SETTINGS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain both feeds (availableNow) and bring the usage store and its side tables up to date.

    ``folder`` holds the other ledger tables.  Returns the usage store.
    """
    land_usage(spark, uploads_path, lines_path, store, max_files_per_trigger)
    line = spark.createDataFrame([], USAGE_LINE).withColumn("month", F.lit(None).cast("date"))
    uploads = _landed(store, _UPLOADS, spark.createDataFrame([], USAGE_UPLOAD))
    lines, statistics = _landed(store, _LINES, line), _landed(store, _STATISTICS, ops.upload_statistics(line))
    applied = ops.with_ranges(uploads, ops.monthly_upload_verdicts(uploads, statistics))
    kept = MonthlyTables(store, "usage_months")
    fresh = lambda rows, name: rows.filter(F.col("batch") > kept.taken.get(name, -1))
    affected = fresh(uploads, _UPLOADS).select("upload_id").unionByName(fresh(statistics, _LINES).select("upload_id")).distinct()
    # At most one row for each month of the calendar.
    months = [row["month"] for row in ops.touched_months(statistics, uploads, affected).collect()]
    changed = lines.filter(F.col("month").isin(months)).drop("batch")
    if months:
        newest = {name: rows.agg(F.max("batch")).first()[0] for name, rows in ((_UPLOADS, uploads), (_LINES, statistics))}
        kept.replace(
            months, {name: batch for name, batch in newest.items() if batch is not None},
            usage=ops.usage_store(uploads, changed, applied=applied),
            changes=ops.usage_changes(applied, changed).withColumn("month", month_start("date")))
    stored = kept.read("usage", line)
    changes = kept.read("changes", ops.usage_changes(applied, line))
    tables = Tables(spark, folder, {"usage_uploads": uploads.drop("batch"), "usage_lines": lines.drop("batch", "month")})
    usage_side_tables(Ledger(spark, folder, tables, usage=stored, usage_changes=changes), store, settings)
    return stored


def stream_usage_ingest(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Run the usage ingest as streams over the folder's uploads and lines; returns the usage store."""
    out = store or Store(spark, job="usage-stream")
    uploads, lines = stream_source(spark, folder, "usage_uploads"), stream_source(spark, folder, "usage_lines")
    return run_usage_stream(spark, uploads, lines, out, folder).select(*STORE_COLUMNS)
