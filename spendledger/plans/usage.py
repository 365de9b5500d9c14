"""Usage ingest and the spend reports read from the usage store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.config import DEFAULT_SETTINGS, as_date
from spendledger.operators import alerts, spend, summary
from spendledger.operators import usage as ops
from spendledger.functions.frames import latest_by, month_start
from spendledger.operators.usage import STORE_COLUMNS
from spendledger.plans.ledger import Ledger
from spendledger.sources.store import Store


def usage_store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The usage store after every upload, projected to its key columns (no writes)."""
    return Ledger(spark, folder).usage.select(*STORE_COLUMNS)


def read_usage_feed(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Every usage line with its validity and the first missing required field; rejects are quarantined."""
    ledger = Ledger(spark, folder)
    classified = ops.classify_usage_lines(ledger.usage_lines)
    out = store or Store(spark, job="read-usage-feed")
    out.write(classified.filter(~F.col("valid")).drop("valid"), "usage_quarantine")
    return classified.select("upload_id", "id", "subscription_id", "date", "total_cost", "valid", "reject_reason")


def replace_usage_range(spark: SparkSession, folder: str, upload_id: int | None = None) -> DataFrame:
    """One upload's declared range replaced, for all subscriptions, in the store of earlier lines."""
    ledger = Ledger(spark, folder)
    uploads = ops.distinct_uploads(ledger.usage_uploads)
    if upload_id is None:
        upload_id = ledger.highest_upload(ops.REGULAR)
    row = uploads.filter(F.col("upload_id") == upload_id).select("start_date", "end_date").first()
    lines = ledger.usage_lines
    base = ops.valid_usage_lines(lines.filter(F.col("upload_id") < upload_id))
    batch = lines.filter(F.col("upload_id") == upload_id)
    return ops.replace_usage_range(base, batch, row["start_date"], row["end_date"]).select(*STORE_COLUMNS)


def restate_monthly_usage(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Monthly restatements: which were accepted and the range each replaced.

    Writes the months of the usage store that accepted restatements replaced,
    as they stand with every upload applied in upload_id order; rejected
    restatements touch nothing.
    """
    ledger = Ledger(spark, folder)
    verdicts = ops.restatement_verdicts(ledger.usage_uploads, ledger.usage_lines).cache()
    spans = verdicts.filter("accepted").agg(F.min("range_start"), F.max("range_end")).first()
    out = store or Store(spark, job="restate-monthly-usage")
    if spans[0] is not None:
        months = verdicts.filter("accepted").select(
            F.explode(F.sequence(month_start("range_start"), month_start("range_end"), F.expr("interval 1 month"))).alias("month")
        ).distinct()
        restated = ledger.usage.filter(F.col("date").between(F.lit(spans[0]).cast("date"), F.last_day(F.lit(spans[1]).cast("date"))))
        restated = restated.withColumn("month", month_start("date")).join(months, "month", "left_semi")
        out.write(restated, "usage", partition_by=["month"])
    return verdicts


def register_subscriptions(spark: SparkSession, folder: str, system_admin: str = DEFAULT_SETTINGS.system_admin,
                           store: Store | None = None) -> DataFrame:
    """Registry with every id seen in the usage and status feeds added; writes the registry."""
    ledger = Ledger(spark, folder)
    seen = ledger.usage_lines.select("subscription_id").unionByName(ledger.status_reports.select("subscription_id"))
    registry = ops.register_subscriptions(ledger.subscriptions, seen, system_admin)
    out = store or Store(spark, job="register-subscriptions")
    written = out.write(registry.drop("registered_now"), "subscriptions")
    fresh = registry.filter("registered_now").select("subscription_id").withColumn("registered_now", F.lit(True))
    return written.join(fresh, "subscription_id", "left").select(
        "subscription_id", "admin", "abolished", F.coalesce("registered_now", F.lit(False)).alias("registered_now")
    )


def ingest_provider_totals(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """One latest provider-reported total per subscription, upserted upload by upload; writes the table."""
    ledger = Ledger(spark, folder)
    reports = ops.provider_reports(ledger.usage_uploads, ledger.usage_lines)
    out = store or Store(spark, job="provider-totals")
    return out.write(ops.upsert_provider_totals(None, reports), "provider_totals")


def usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime usage totals per subscription."""
    return ops.usage_totals(Ledger(spark, folder).usage)


def usage_totals_log(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """How each upload changed every subscription's usage totals; stores the totals after every upload."""
    ledger = Ledger(spark, folder)
    out = store or Store(spark, job="usage-totals-log")
    return out.write(ops.usage_totals_log(ledger.usage_changes), "usage_totals_log").select(
        "upload_id", "subscription_id", *ops.TOTALS)


def spend_spikes(spark: SparkSession, folder: str, window: int = 21, factor="3") -> DataFrame:
    """Days on which a subscription spent far more than it usually does."""
    return spend.spend_spikes(Ledger(spark, folder).usage, window, factor)


def audit_double_counted_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage lines that the store holds more than once, and the spend that they wrongly add."""
    return ops.double_counted_usage(Ledger(spark, folder).usage)


def explain_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Which resources changed a subscription's spend each time a monthly upload restated it."""
    ledger = Ledger(spark, folder)
    return ops.restated_resources(ledger.applied, ledger.usage_lines)


def showback_by_tag(spark: SparkSession, folder: str, tag: str = "project") -> DataFrame:
    """Each subscription's monthly spend by project, untagged spend shared out among them."""
    return spend.showback_by_tag(Ledger(spark, folder).usage, tag)


def withdraw_upload(spark: SparkSession, folder: str, upload_id: int | None = None, store: Store | None = None) -> DataFrame:
    """Withdraw an upload (default the latest regular one) as if it had never arrived; returns whose usage changes.

    Writes the usage store without it and adds it to ``withdrawn_uploads``, which
    later ingests into the same store leave out.
    """
    ledger = Ledger(spark, folder)
    upload_id = ledger.highest_upload(ops.REGULAR) if upload_id is None else upload_id
    out = store or Store(spark, job="withdraw-upload")
    out.append(spark.createDataFrame([(upload_id,)], "upload_id long"), "withdrawn_uploads")
    out.write(without_withdrawn(ledger, out).usage, "usage", partition_by=["month"])
    return ops.withdrawal_effects(ledger.usage_uploads, ledger.usage_lines, upload_id)


def without_withdrawn(ledger: Ledger, store: Store) -> Ledger:
    """The ledger without the uploads that were withdrawn from ``store``, and without their lines."""
    if not store.exists("withdrawn_uploads"):
        return ledger
    withdrawn = store.read("withdrawn_uploads")
    kept = {name: ledger.tables[name].join(withdrawn, "upload_id", "left_anti") for name in ("usage_uploads", "usage_lines")}
    return Ledger(ledger.spark, ledger.folder, ledger.tables.replaced(**kept))


def refresh_usage_rollup(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Per-subscription totals kept current after every upload; returns those after the last one.

    Each upload changes the totals by what its own dates gain and lose, so
    untouched history is never summed again.
    """
    written = usage_totals_log(spark, folder, store or Store(spark, job="usage-rollup"))
    return latest_by(written, "subscription_id", "upload_id", list(ops.TOTALS)).filter(F.col("first_usage").isNotNull()).select("subscription_id", *ops.TOTALS)


def total_usage(spark: SparkSession, folder: str, start=dt.date(2025, 1, 1), end=dt.date(2026, 4, 1)) -> DataFrame:
    """Estate-wide spend and first and latest usage day over ``[start, end)``."""
    return spend.total_usage(Ledger(spark, folder).usage, as_date(start), as_date(end))


def usage_since(spark: SparkSession, folder: str, since=dt.date(2026, 3, 1), sub_ids=None) -> DataFrame:
    """Usage line items of chosen subscriptions from a date on, newest first."""
    return spend.usage_since(Ledger(spark, folder).usage, as_date(since), sub_ids)


def monthly_cost_breakdown(spark: SparkSession, folder: str, since=dt.date(2025, 1, 1)) -> DataFrame:
    """Monthly cost sums per subscription since a date, for the usage breakdown page."""
    return spend.monthly_cost_breakdown(Ledger(spark, folder).usage, as_date(since))


def cost_by_resource(spark: SparkSession, folder: str, start=dt.date(2025, 10, 1), end=dt.date(2026, 4, 1),
                     grain: str = "month", accumulate: bool = False) -> DataFrame:
    """Spend by resource type with side totals by service, location and resource group."""
    return spend.cost_by_resource(Ledger(spark, folder).usage, as_date(start), as_date(end), grain, accumulate)


def approx_resource_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct resources billed per subscription and month."""
    return spend.approx_resource_counts(Ledger(spark, folder).usage)


def export_usage_csv(spark: SparkSession, folder: str, since=dt.date(2026, 3, 1), store: Store | None = None) -> DataFrame:
    """Twelve-column usage statement since a date; writes one quoted CSV file per subscription."""
    statement = spend.usage_statement(Ledger(spark, folder).usage, as_date(since))
    out = store or Store(spark, job="usage-csv")
    spend.write_usage_statements(statement, out.path("usage_csv"))
    return statement


def forecast_month_end_spend(spark: SparkSession, folder: str, as_of=dt.date(2026, 3, 31), window_days: int = 30) -> DataFrame:
    """Forecast of each subscription's month-end spend and the day its allocation runs out."""
    ledger = Ledger(spark, folder)
    allocated = summary.allocation_totals(ledger.subscriptions, ledger.allocations)
    return spend.month_end_forecast(ledger.usage, allocated, as_date(as_of), window_days)


def threshold_alerts(spark: SparkSession, folder: str, upload_id: int | None = None) -> DataFrame:
    """Usage-alert bands newly crossed during one upload (default the latest regular one).

    Only the allocation and the stored spend just before and after the
    upload matter.  Both come from the usage timeline; a subscription the
    upload did not change has equal spend before and after, so it enters no
    new band.
    """
    ledger = Ledger(spark, folder)
    if upload_id is None:
        upload_id = ledger.highest_upload(ops.REGULAR)
    allocated = summary.allocation_totals(ledger.subscriptions, ledger.allocations)
    changed = ledger.timeline.filter(F.col("upload_id") == upload_id)
    after = allocated.join(changed.select("subscription_id", F.col("total_after").alias("total_cost")), "subscription_id")
    before = changed.select("subscription_id", F.col("total_before").alias("total_cost"))
    return alerts.threshold_alerts(before, after, DEFAULT_SETTINGS.thresholds)
