"""Jobs that decide which notices are due and address them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.config import DEFAULT_SETTINGS, NOTICE_OVERBUDGET, NOTICE_TIME_BASED, as_date
from spendledger.operators import alerts, details, policy
from spendledger.plans.ledger import Ledger
from spendledger.sources.store import Store

AS_OF = dt.date(2026, 4, 1)


def expiry_reminders(spark: SparkSession, folder: str, as_of=AS_OF, schedule=DEFAULT_SETTINGS.expiry_schedule) -> DataFrame:
    """Expiry reminders due today."""
    ledger = Ledger(spark, folder)
    return alerts.expiry_reminders(ledger.summary, ledger.notices, as_date(as_of), schedule)


def overbudget_alerts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """At most one daily over-budget warning for running, overspent subscriptions."""
    ledger = Ledger(spark, folder)
    as_of = as_date(as_of)
    reminders = alerts.expiry_reminders(ledger.summary, ledger.notices, as_of, DEFAULT_SETTINGS.expiry_schedule)
    return alerts.overbudget_alerts(ledger.summary, ledger.notices, as_of, reminders)


def status_change_notices(spark: SparkSession, folder: str, watched=DEFAULT_SETTINGS.watched_roles) -> DataFrame:
    """Welcome, rename and role-change notices caused by the status feed."""
    ledger = Ledger(spark, folder)
    cleaned = details.clean_status_reports(ledger.status_reports)
    return alerts.status_change_notices(cleaned, ledger.notices, watched)


def latest_notifications(spark: SparkSession, folder: str, types=(NOTICE_TIME_BASED,)) -> DataFrame:
    """Latest notice per subscription among the given types."""
    return alerts.latest_notice_of(Ledger(spark, folder).notices, types)


def due_notices(ledger: Ledger, as_of: dt.date) -> DataFrame:
    """Reminders, over-budget warnings and state-change notices due on ``as_of``."""
    schedule = DEFAULT_SETTINGS.expiry_schedule
    reminders = alerts.expiry_reminders(ledger.summary, ledger.notices, as_of, schedule)
    over = alerts.overbudget_alerts(ledger.summary, ledger.notices, as_of, reminders)
    transitions = policy.state_transition_notices(policy.desired_state_transitions(ledger.summary, as_of))
    return (
        reminders.select("subscription_id", F.lit(NOTICE_TIME_BASED).alias("type"), F.col("days_left").cast("string").alias("extra_info"))
        .unionByName(over.select("subscription_id", F.lit(NOTICE_OVERBUDGET).alias("type"),
                                 F.when(F.col("percentage") == float("inf"), F.lit("inf")).otherwise(F.col("percentage").cast("string")).alias("extra_info")))
        .unionByName(transitions.select("subscription_id", "type", F.col("reason").alias("extra_info")))
    )


def route_notifications(spark: SparkSession, folder: str, as_of=AS_OF, scope=None, admins=()) -> DataFrame:
    """Due notices addressed: managed list applied, subjects built, admins as the fallback."""
    ledger = Ledger(spark, folder)
    due = due_notices(ledger, as_date(as_of))
    names = details.latest_names(ledger.status_reports)
    recipients = details.notification_recipients(ledger.subscriptions, ledger.status_reports, DEFAULT_SETTINGS.notifiable_roles)
    routed = alerts.route_notifications(due, names, recipients, scope, admins)
    return routed.select("subscription_id", "type", "subject", "recipients", "deliverable")


def record_notifications(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Split the notice log's delivery attempts into the sent log and the dead-letter table.

    Each notice row is a delivery attempt with its recorded status; accepted
    ones are logged, the rest dead-lettered.  Returns both, marked by ``outcome``.
    """
    ledger = Ledger(spark, folder)
    attempts = alerts.with_text(ledger.notices, details.latest_names(ledger.status_reports)).select(
        "subscription_id", "type", "subject", F.split("recipients", ";").alias("recipients"), "extra_info", "message",
        F.lit(True).alias("deliverable"), "status",
    )
    logged, failed = alerts.record_notifications(attempts)
    out = store or Store(spark, job="record-notifications")
    out.append(logged, "emails")
    out.append(failed, "failed_emails")
    return logged.select("subscription_id", "type", "status", "recipients", "extra_info", F.lit("logged").alias("outcome")).unionByName(
        failed.select("subscription_id", "type", F.lit(None).cast("int").alias("status"), "recipients",
                      F.lit(None).cast("string").alias("extra_info"), F.lit("dead_letter").alias("outcome"))
    )


def resend_failed_notices(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Every notice that could not be delivered, with recipients, subject and message; writes each as a mail file."""
    ledger = Ledger(spark, folder)
    out = store or Store(spark, job="resend-notices")
    failed = out.write(alerts.failed_notices(ledger.notices, details.latest_names(ledger.status_reports)), "failed_notices")
    # A line break in a name must not end the header.
    headers = [F.lit("To: "), F.array_join("recipients", ", "), F.lit("\nSubject: "), F.regexp_replace("subject", r"[\r\n]+", " ")]
    failed.select("id", F.concat(*headers, F.lit("\n\n"), "message")).write.partitionBy("id").text(out.path("mail"))
    return failed
