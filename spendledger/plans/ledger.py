"""The ledger of one folder: its tables and the frames derived from them once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendledger.operators import details, summary
from spendledger.operators import usage as usage_ops
from spendledger.functions.frames import month_start
from spendledger.sources.tables import Tables


class Ledger:
    """Tables of a folder, plus the usage store, details log and summary built from them."""

    def __init__(self, spark: SparkSession, folder: str, tables: Tables | None = None, **derived: DataFrame):
        """``derived`` gives frames such as ``usage`` or ``usage_changes`` that a job already keeps."""
        self.spark = spark
        self.folder = folder
        self.tables = tables or Tables(spark, folder)
        self.__dict__.update(derived)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.tables[name]

    @cached_property
    def upload_count(self) -> int:
        """Rows of the upload schedule: the size bound of every table derived from it."""
        return self.tables.count("usage_uploads")

    @cached_property
    def applied(self) -> DataFrame:
        """The uploads that change the usage store, with the dates each one replaces."""
        return usage_ops.applied_uploads(self.tables.usage_uploads, self.tables.usage_lines)

    @cached_property
    def usage(self) -> DataFrame:
        """The usage store after every upload has been applied in order, with the ``month`` of each line's date.

        Replayed from the lines by a map over them; filters and column choices reach their scan.
        """
        store = usage_ops.usage_store(self.tables.usage_uploads, self.tables.usage_lines, applied=self.applied, upload_bound=self.upload_count)
        return store.withColumn("month", month_start("date"))

    @cached_property
    def usage_changes(self) -> DataFrame:
        """What each upload changed in the stored amounts of every subscription and date."""
        return usage_ops.usage_changes(self.applied, self.tables.usage_lines)

    @cached_property
    def timeline(self) -> DataFrame:
        """Each subscription's stored total_cost just before and after every upload that changed its lines."""
        return usage_ops.usage_total_timeline(self.usage_changes)

    def usage_through(self, upload_id: int) -> DataFrame:
        return usage_ops.usage_store(
            self.tables.usage_uploads, self.tables.usage_lines, through=upload_id, upload_bound=self.upload_count
        )

    @cached_property
    def details_log(self) -> DataFrame:
        return details.details_log(self.tables.status_reports)

    def summary_with(self, usage_store: DataFrame | None = None, with_counts: bool = False, **tables: DataFrame) -> DataFrame:
        t = self.tables
        return summary.subscription_summary(
            tables.get("subscriptions", t.subscriptions),
            tables.get("status_reports", t.status_reports),
            tables.get("approvals", t.approvals),
            tables.get("allocations", t.allocations),
            self.usage if usage_store is None else usage_store,
            tables.get("persistence_log", t.persistence_log),
            tables.get("desired_states", t.desired_states),
            with_counts=with_counts,
        )

    @cached_property
    def summary(self) -> DataFrame:
        return self.summary_with()

    @cached_property
    def summary_counted(self) -> DataFrame:
        return self.summary_with(with_counts=True)

    def highest_upload(self, kind: str = usage_ops.REGULAR) -> int | None:
        from pyspark.sql import functions as F

        row = self.tables.usage_uploads.filter(F.col("kind") == kind).agg(F.max("upload_id")).first()
        return None if row is None else row[0]
