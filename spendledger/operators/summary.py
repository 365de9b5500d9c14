"""The subscription summary: one row per subscription with its ledger position.

Each input is reduced to one row per subscription before it is joined, so
the joins never fan out and every shuffle is on ``subscription_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendledger.functions import money
from spendledger.functions.frames import latest_by
from spendledger.operators.details import latest_report
from spendledger.operators.usage import usage_totals

SUMMARY_COLUMNS = [
    "subscription_id", "abolished", "name", "role_assignments", "status",
    "approved_from", "approved_to", "approved", "allocated",
    "cost", "amortised_cost", "total_cost", "first_usage", "latest_usage",
    "always_on", "desired_status", "desired_status_info",
]


def approval_sums(approvals: DataFrame) -> DataFrame:
    """Approved period, sum and row count of every subscription with approvals."""
    return approvals.groupBy("subscription_id").agg(
        F.min("date_from").alias("approved_from"),
        F.max("date_to").alias("approved_to"),
        F.sum("amount").cast("decimal(38,15)").alias("approved"),
        F.count(F.lit(1)).alias("approvals"),
    )


def allocation_sums(allocations: DataFrame) -> DataFrame:
    return allocations.groupBy("subscription_id").agg(F.sum("amount").cast("decimal(38,15)").alias("allocated"))


def approval_totals(subscriptions: DataFrame, approvals: DataFrame) -> DataFrame:
    """Approved period and approved sum per registered subscription; 0 when none."""
    return subscriptions.select("subscription_id").join(approval_sums(approvals), "subscription_id", "left").select(
        "subscription_id", "approved_from", "approved_to",
        F.coalesce("approved", money.zero()).alias("approved"),
        F.coalesce("approvals", F.lit(0)).cast("long").alias("approvals"),
    )


def allocation_totals(subscriptions: DataFrame, allocations: DataFrame) -> DataFrame:
    """Allocated sum per registered subscription; 0 when none."""
    return subscriptions.select("subscription_id").join(allocation_sums(allocations), "subscription_id", "left").select(
        "subscription_id", F.coalesce("allocated", money.zero()).alias("allocated")
    )


def _latest_persistence(persistence: DataFrame) -> DataFrame:
    return latest_by(persistence, "subscription_id", "id", ["always_on"]).select("subscription_id", "always_on")


def _latest_desired(desired: DataFrame) -> DataFrame:
    return latest_by(desired, "subscription_id", "id", ["active", "reason"]).select("subscription_id", "active", "reason")


def latest_persistence(subscriptions: DataFrame, persistence: DataFrame) -> DataFrame:
    """always_on of the highest-id persistence row; null when none."""
    return subscriptions.select("subscription_id").join(_latest_persistence(persistence), "subscription_id", "left")


def latest_desired_status(subscriptions: DataFrame, desired: DataFrame) -> DataFrame:
    """active and reason of the highest-id desired-state row; both null when none."""
    return subscriptions.select("subscription_id").join(_latest_desired(desired), "subscription_id", "left")


def subscription_summary(
    subscriptions: DataFrame,
    reports: DataFrame,
    approvals: DataFrame,
    allocations: DataFrame,
    usage: DataFrame,
    persistence: DataFrame,
    desired: DataFrame,
    with_counts: bool = False,
) -> DataFrame:
    """One row per subscription: name, roles, state, ledger totals, spend and desired state.

    ``usage`` is the usage store.  Missing money is 0; other missing values
    stay null.  Usage of unregistered subscriptions is ignored.  With
    ``with_counts`` an ``approvals`` column counts approval rows.  The
    registry is joined once, to inputs already reduced to a row per
    subscription.
    """
    subs = subscriptions.select("subscription_id", "abolished")
    details = latest_report(reports).select(
        "subscription_id", F.col("display_name").alias("name"), "role_assignments", F.col("state").alias("status")
    )
    wanted = _latest_desired(desired).select(
        "subscription_id", F.col("active").alias("desired_status"), F.col("reason").alias("desired_status_info")
    )
    joined = (
        subs.join(details, "subscription_id", "left")
        .join(approval_sums(approvals), "subscription_id", "left")
        .join(allocation_sums(allocations), "subscription_id", "left")
        .join(usage_totals(usage), "subscription_id", "left")
        .join(_latest_persistence(persistence), "subscription_id", "left")
        .join(wanted, "subscription_id", "left")
    )
    out = joined.withColumns({
        "approved": F.coalesce("approved", money.zero()),
        "allocated": F.coalesce("allocated", money.zero()),
        "cost": F.coalesce("cost", money.zero()),
        "amortised_cost": F.coalesce("amortised_cost", money.zero()),
        "total_cost": F.coalesce("total_cost", money.zero()),
        "approvals": F.coalesce("approvals", F.lit(0)).cast("long"),
    })
    cols = SUMMARY_COLUMNS + (["approvals"] if with_counts else [])
    return out.select(*cols)


def remaining_budget(summary: DataFrame, include_abolished: bool = False) -> DataFrame:
    """Remaining allocation after spend and an overspent flag, sorted by name (nulls last)."""
    rows = summary if include_abolished else summary.filter(~F.col("abolished"))
    remaining = money.minus("allocated", "total_cost")
    return rows.select(
        "subscription_id", "name", "abolished", "allocated", "total_cost",
        remaining.alias("remaining"),
        (money.round_half_even(remaining, 2) < 0).alias("overspent"),
    ).orderBy(F.col("name").asc_nulls_last(), "subscription_id")
