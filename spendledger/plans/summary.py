"""Jobs that read the subscription summary and the policy decisions derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendledger.config import DEFAULT_SETTINGS, as_date
from spendledger.operators import details, policy, summary
from spendledger.plans.enforcement import append_adjustments
from spendledger.plans.ledger import Ledger
from spendledger.sources.store import Store

AS_OF = dt.date(2026, 4, 1)


def subscription_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per subscription with its name, roles, state, ledger totals, spend and desired state."""
    return Ledger(spark, folder).summary


def remaining_budget(spark: SparkSession, folder: str, include_abolished: bool = False) -> DataFrame:
    """Budget listing: remaining allocation after spend and whether it is overspent, by name."""
    return summary.remaining_budget(Ledger(spark, folder).summary, include_abolished)


def switch_off_report(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Which subscriptions must be switched off today, why, and how much budget each has left."""
    return policy.switch_off_report(Ledger(spark, folder).summary, as_date(as_of))


def approval_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Approved budget and approved period per subscription."""
    ledger = Ledger(spark, folder)
    return summary.approval_totals(ledger.subscriptions, ledger.approvals).drop("approvals")


def allocation_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Allocated budget per subscription."""
    ledger = Ledger(spark, folder)
    return summary.allocation_totals(ledger.subscriptions, ledger.allocations)


def latest_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Current always-on setting per subscription."""
    ledger = Ledger(spark, folder)
    return summary.latest_persistence(ledger.subscriptions, ledger.persistence_log)


def latest_desired_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current desired state and reason per subscription."""
    ledger = Ledger(spark, folder)
    return summary.latest_desired_status(ledger.subscriptions, ledger.desired_states)


def latest_details(spark: SparkSession, folder: str) -> DataFrame:
    """Current observed name, state and roles of every registered subscription."""
    ledger = Ledger(spark, folder)
    return details.latest_details(ledger.subscriptions, ledger.status_reports)


def billing_status(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Every subscription classified as fine, expired, over budget, or both."""
    return policy.billing_status(Ledger(spark, folder).summary, as_date(as_of))


def desired_state_transitions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Desired-state rows to append for subscriptions whose desired state or reason changes."""
    return policy.desired_state_transitions(Ledger(spark, folder).summary, as_date(as_of)).drop("previous_reason")


def state_transition_notices(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Disabled and enabled notices for the desired-state changes."""
    transitions = policy.desired_state_transitions(Ledger(spark, folder).summary, as_date(as_of))
    return policy.state_transition_notices(transitions)


def expiry_adjustments(spark: SparkSession, folder: str, as_of=AS_OF, store: Store | None = None) -> DataFrame:
    """Clawbacks of unspent approved and allocated budget of expired subscriptions; appends them to both ledgers."""
    ledger, as_of = Ledger(spark, folder), as_date(as_of)
    out = store or Store(spark, job="expiry-adjustments")
    rows = out.write(policy.expiry_adjustments(ledger.summary, as_of), "expiry_adjustments")
    append_adjustments(out, ledger, rows, DEFAULT_SETTINGS.system_admin, dt.datetime.combine(as_of, dt.time()))
    return rows


def pending_state_actions(spark: SparkSession, folder: str, scope=None) -> DataFrame:
    """State changes an external controller must make so observed state matches desired state."""
    ledger = Ledger(spark, folder)
    return policy.pending_state_actions(ledger.subscriptions, ledger.status_reports, ledger.desired_states, scope)


def inactive_subscriptions(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Subscriptions disabled for more than 90 days and not yet retired."""
    ledger = Ledger(spark, folder)
    return policy.inactive_subscriptions(ledger.subscriptions, ledger.details_log, as_date(as_of))


def abolishment_adjustments(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Ledger adjustments that bring inactive subscriptions to spend, one row per inactive subscription."""
    ledger = Ledger(spark, folder)
    inactive = policy.inactive_subscriptions(ledger.subscriptions, ledger.details_log, as_date(as_of))
    return policy.abolishment_adjustments(ledger.summary_counted, inactive).drop("approved_from", "approved_to")
