"""Ingest jobs: usage uploads and status-feed batches, with the side tables each one keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.config import DEFAULT_SETTINGS, LedgerSettings
from spendledger.operators import alerts, details
from spendledger.operators import usage as ops
from spendledger.operators.summary import allocation_totals
from spendledger.operators.usage import STORE_COLUMNS
from spendledger.plans import replay
from spendledger.plans.ledger import Ledger
from spendledger.plans.usage import without_withdrawn
from spendledger.sources.store import Store


def usage_side_tables(ledger: Ledger, out: Store, settings: LedgerSettings = DEFAULT_SETTINGS) -> None:
    """Write the tables a usage ingest keeps besides the store itself.

    All of them follow from what each upload changed (``usage_changes``): the
    registry, the usage totals after every upload, threshold alerts for every
    regular upload, and the clawbacks, desired-state changes and notices that it
    causes for the subscriptions it carries.
    """
    uploads = ledger.usage_uploads
    timeline = out.write(ledger.timeline, "usage_timeline")
    # The timeline holds every subscription with a valid line in an applied upload, replaced since or not.
    seen = timeline.select("subscription_id")
    registry = ops.register_subscriptions(ledger.subscriptions, seen, settings.system_admin)
    registered = out.write(registry.drop("registered_now"), "subscriptions")
    out.write(ops.usage_totals_log(ledger.usage_changes), "usage_totals_log")
    regular = ops.distinct_uploads(uploads).filter(F.col("kind") == ops.REGULAR).select("upload_id")
    at_regular = timeline.join(regular, "upload_id")
    allocated = allocation_totals(registered, ledger.allocations)
    before = at_regular.select("upload_id", "subscription_id", F.col("total_before").alias("total_cost"))
    after = at_regular.select("upload_id", "subscription_id", F.col("total_after").alias("total_cost")).join(
        allocated, "subscription_id"
    )
    out.write(_alerts_per_upload(before, after, settings.thresholds), "usage_alerts")
    replay.upload_policy(ledger, out, settings)


def _alerts_per_upload(before: DataFrame, after: DataFrame, thresholds) -> DataFrame:
    """Bands newly entered by each subscription at each upload."""
    pairs = after.join(before.withColumnRenamed("total_cost", "before_cost"), ["upload_id", "subscription_id"], "left")
    return alerts.band_alerts(pairs, thresholds, ["upload_id", "subscription_id"])


def ingest_usage_uploads(spark: SparkSession, folder: str, store: Store | None = None,
                         settings: LedgerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Replay every usage upload into the store and keep its side tables.

    Writes the store (all feed fields, partitioned by month), quarantined
    lines, and the tables of ``usage_side_tables``.  Returns the store as read back.
    """
    out = store or Store(spark, job="ingest-usage")
    ledger = without_withdrawn(Ledger(spark, folder), out)
    stored = out.write(ledger.usage, "usage", partition_by=["month"])
    out.write(ops.quarantined_usage_lines(ledger.usage_lines), "usage_quarantine")
    changes = out.write(ledger.usage_changes, "usage_changes")
    usage_side_tables(Ledger(spark, folder, ledger.tables, usage=stored, usage_changes=changes), out, settings)
    return stored.select(*STORE_COLUMNS)


def apply_status_reports(ledger: Ledger, out: Store, settings: LedgerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the details log of ``ledger``'s status feed and the feed's side tables; returns the log."""
    cleaned = details.clean_status_reports(ledger.status_reports)
    registry = ops.register_subscriptions(ledger.subscriptions, cleaned.select("subscription_id"), settings.system_admin)
    registered = out.write(registry.drop("registered_now"), "subscriptions")
    log = out.write(details.detect_detail_changes(None, cleaned), "subscription_details")
    out.write(alerts.status_change_notices(cleaned, ledger.notices, settings.watched_roles), "status_notices")
    out.write(replay.batch_alerts(ledger, settings), "alerts_due")
    replay.batch_policy(ledger, out, settings)
    return log


def ingest_status_reports(spark: SparkSession, folder: str, store: Store | None = None,
                          settings: LedgerSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Ingest the status feed: clean, register, keep changed reports and derive its notices.

    Writes the registry, the details log, welcome, rename and role notices,
    and, batch by batch, expiry reminders then over-budget warnings for every
    subscription reported so far (remembering those sent at earlier batches),
    and expiry clawbacks and desired-state changes for those that the batch
    reports.  Returns the details log as read back.
    """
    out = store or Store(spark, job="ingest-status")
    return apply_status_reports(Ledger(spark, folder), out, settings)
