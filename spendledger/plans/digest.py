"""The daily admin digest and its sections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.config import DEFAULT_SETTINGS, NOTICE_SUMMARY, as_timestamp
from spendledger.functions.frames import assign_ids
from spendledger.operators import details, digest
from spendledger.plans.ledger import Ledger
from spendledger.sources.store import Store

SINCE = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
DIGEST_TIME = dt.datetime(2026, 4, 1, 16, 0, tzinfo=dt.timezone.utc)


def digest_new_subscriptions(spark: SparkSession, folder: str, since=SINCE) -> DataFrame:
    """Summaries of subscriptions registered since the last digest."""
    ledger = Ledger(spark, folder)
    return digest.new_subscriptions(ledger.subscriptions, ledger.summary, as_timestamp(since))


def digest_status_changes(spark: SparkSession, folder: str, since=SINCE) -> DataFrame:
    """Subscriptions whose observed state or name changed since the last digest."""
    ledger = Ledger(spark, folder)
    return digest.status_changes(ledger.subscriptions, ledger.details_log, as_timestamp(since))


def digest_budget_changes(spark: SparkSession, folder: str, since=SINCE) -> DataFrame:
    """New approvals and allocations since the last digest, per subscription."""
    ledger = Ledger(spark, folder)
    return digest.budget_changes(
        ledger.subscriptions, ledger.approvals, ledger.allocations, details.latest_names(ledger.status_reports), as_timestamp(since)
    )


def digest_notifications(spark: SparkSession, folder: str, since=SINCE) -> DataFrame:
    """Notices other than digests sent since the last digest, with subscription names."""
    ledger = Ledger(spark, folder)
    return digest.notifications(ledger.notices, ledger.details_log, as_timestamp(since))


def digest_finance_entries(spark: SparkSession, folder: str, since=SINCE) -> DataFrame:
    """Funding lines created since the last digest, with subscription names."""
    ledger = Ledger(spark, folder)
    return digest.finance_entries(ledger.funding_lines, ledger.details_log, as_timestamp(since))


def daily_digest(spark: SparkSession, folder: str, as_of=DIGEST_TIME, store: Store | None = None,
                 admins=DEFAULT_SETTINGS.admin_recipients) -> DataFrame:
    """The digest since the previous one, in long format; logs a summary notice that moves the cursor."""
    ledger = Ledger(spark, folder)
    as_of = as_timestamp(as_of)
    since = digest.digest_cursor(ledger.notices, as_of).first()["since"]
    names = details.latest_names(ledger.status_reports)
    sections = digest.daily_digest(
        digest.new_subscriptions(ledger.subscriptions, ledger.summary, since),
        digest.status_changes(ledger.subscriptions, ledger.details_log, since),
        digest.budget_changes(ledger.subscriptions, ledger.approvals, ledger.allocations, names, since),
        digest.notifications(ledger.notices, ledger.details_log, since),
        digest.finance_entries(ledger.funding_lines, ledger.details_log, since),
    )
    out = store or Store(spark, job="daily-digest")
    written = out.write(sections, "digest")
    top = ledger.notices.agg(F.max("id")).first()[0] or 0
    notice = spark.createDataFrame(
        [(None, 202, NOTICE_SUMMARY, ";".join(admins), None, as_of)],
        "subscription_id string, status int, type string, recipients string, extra_info string, time_created timestamp",
    )
    out.append(assign_ids(notice, top, ["type"]), "notices_appended")
    return written


def digest_payloads(spark: SparkSession, folder: str, as_of=DIGEST_TIME) -> DataFrame:
    """The digest since the previous one as JSON objects of fixed form, ready for a mail template; logs nothing."""
    ledger = Ledger(spark, folder)
    since = digest.digest_cursor(ledger.notices, as_timestamp(as_of)).first()["since"]
    latest = details.latest_report(ledger.status_reports)
    budget = digest.budget_changes(ledger.subscriptions, ledger.approvals, ledger.allocations, latest, since)
    return digest.digest_payloads(
        digest.registered_since(ledger.subscriptions, ledger.summary, since),
        digest.status_changes(ledger.subscriptions, ledger.details_log, since),
        budget.join(latest.select("subscription_id", "state"), "subscription_id", "left"),
        digest.notifications(ledger.notices, ledger.details_log, since),
        digest.finance_entries(ledger.funding_lines, ledger.details_log, since),
    )
