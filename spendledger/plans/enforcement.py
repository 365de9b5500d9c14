"""Policy enforcement and nightly retirement, with the ledger rows and notices they append."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.config import DEFAULT_SETTINGS, LEDGER_CURRENCY, NOTICE_ABOLISHMENT, as_date
from spendledger.functions.frames import assign_ids
from spendledger.operators import enforcement, policy
from spendledger.plans.ledger import Ledger
from spendledger.sources.store import Store

AS_OF = dt.date(2026, 4, 1)


def _top(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def append_adjustments(out: Store, ledger: Ledger, rows: DataFrame, admin: str, when) -> None:
    """Append adjustment rows (subscription_id, ledger, ticket, amount, date_from, date_to) to both ledgers."""
    stamped = rows.withColumns({
        "admin": F.lit(admin), "currency": F.lit(LEDGER_CURRENCY),
        "time_created": F.lit(when).cast("timestamp"), "time_updated": F.lit(None).cast("timestamp"),
    })
    approvals = stamped.filter(F.col("ledger") == "approvals").select(
        "subscription_id", "admin", "ticket", F.col("amount").cast("decimal(28,15)").alias("amount"), "currency",
        "date_from", "date_to", "time_created", "time_updated",
    )
    allocations = stamped.filter(F.col("ledger") == "allocations").select(
        "subscription_id", "admin", "ticket", F.col("amount").cast("decimal(28,15)").alias("amount"), "currency",
        "time_created", "time_updated",
    )
    out.append(assign_ids(approvals, _top(ledger.approvals), ["subscription_id"]), "approvals_appended")
    out.append(assign_ids(allocations, _top(ledger.allocations), ["subscription_id"]), "allocations_appended")


def enforce_budget_policy(spark: SparkSession, folder: str, as_of=AS_OF, store: Store | None = None) -> DataFrame:
    """Decide who must be disabled or re-enabled, claw back expired budget, record and announce it.

    Writes the expiry clawbacks to both ledgers, the new desired-state rows
    (ids after the largest existing id) and the disabled and enabled notices.
    Returns the appended desired-state rows.
    """
    ledger = Ledger(spark, folder)
    as_of = as_date(as_of)
    summary = ledger.summary.cache()
    out = store or Store(spark, job="enforce-policy")
    when = dt.datetime.combine(as_of, dt.time())
    append_adjustments(out, ledger, policy.expiry_adjustments(summary, as_of), DEFAULT_SETTINGS.system_admin, when)
    transitions = policy.desired_state_transitions(summary, as_of).cache()
    rows = transitions.select(
        "subscription_id", F.lit(DEFAULT_SETTINGS.system_admin).alias("admin"), "active", "reason",
        F.lit(when).cast("timestamp").alias("time_created"), F.lit(None).cast("timestamp").alias("time_updated"),
    )
    out.append(assign_ids(rows, _top(ledger.desired_states), ["subscription_id"]), "desired_states_appended")
    out.write(policy.state_transition_notices(transitions), "notices_due")
    return transitions.select("subscription_id", "active", "reason")


def abolish_inactive_subscriptions(spark: SparkSession, folder: str, as_of=AS_OF, store: Store | None = None,
                                   admins=DEFAULT_SETTINGS.admin_recipients) -> DataFrame:
    """Nightly retirement: settle inactive subscriptions' ledgers to spend and mark them abolished.

    Writes the abolishment adjustments, the new registry, a report with one
    row per inactive subscription and one abolishment notice to the admins that
    lists them all, or none when there is nothing to retire.  Returns each
    subscription's abolished flag and whether it changed.
    """
    ledger = Ledger(spark, folder)
    as_of = as_date(as_of)
    inactive = policy.inactive_subscriptions(ledger.subscriptions, ledger.details_log, as_of).cache()
    adjustments = policy.abolishment_adjustments(ledger.summary_counted, inactive).cache()
    out = store or Store(spark, job="abolish")
    when = dt.datetime.combine(as_of, dt.time())
    append_adjustments(out, ledger, policy.abolishment_ledger_rows(adjustments), DEFAULT_SETTINGS.system_admin, when)
    registry = policy.abolish_subscriptions(ledger.subscriptions, inactive)
    written = out.write(registry, "subscriptions")
    out.write(adjustments.drop("approved_from", "approved_to"), "abolishment_report")
    listed = inactive.agg(F.array_join(F.array_sort(F.collect_list("subscription_id")), ", ").alias("extra_info")).filter("extra_info != ''")
    notice = listed.select(
        F.lit(_top(ledger.notices) + 1).cast("long").alias("id"), F.lit(None).cast("string").alias("subscription_id"), F.lit(202).alias("status"),
        F.lit(NOTICE_ABOLISHMENT).alias("type"), F.lit(";".join(admins)).alias("recipients"), "extra_info",
        F.lit(when).cast("timestamp").alias("time_created"),
    )
    out.append(notice, "notices_appended")
    return written.select("subscription_id", "abolished", "changed")


def enforcement_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How long subscriptions kept running after they were to be switched off, and what that cost."""
    ledger = Ledger(spark, folder)
    return enforcement.enforcement_lag(ledger.desired_states, ledger.status_reports, ledger.usage)
