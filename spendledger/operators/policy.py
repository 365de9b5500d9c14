"""Budget policy: who must be disabled or re-enabled, and the ledger clawbacks.

A subscription is expired when it is not always on and its approved period
has ended (or it has none), and over budget when it is not always on and its
spend exceeds its allocation by more than the tolerance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendledger.config import (
    ABOLISHMENT_ADJUSTMENT_TICKET,
    EXPIRED,
    EXPIRY_ADJUSTMENT_TICKET,
    INACTIVITY_DAYS,
    NOTICE_DISABLED,
    NOTICE_ENABLED,
    OVER_BUDGET,
    OVER_BUDGET_AND_EXPIRED,
)
from spendledger.functions import money
from spendledger.functions.frames import latest_by
from spendledger.operators.details import detail_log_latest_by_time


def expired_flag(as_of: Column | str) -> Column:
    as_of_col = F.lit(as_of).cast("date") if isinstance(as_of, str) or not isinstance(as_of, Column) else as_of
    not_always_on = ~F.coalesce(F.col("always_on"), F.lit(False))
    return not_always_on & (F.col("approved_to").isNull() | (F.col("approved_to") <= as_of_col))


def over_budget_flag() -> Column:
    not_always_on = ~F.coalesce(F.col("always_on"), F.lit(False))
    return not_always_on & (money.plus("allocated", money.tolerance()) < F.col("total_cost"))


def reason_of(expired: Column, over: Column) -> Column:
    return (
        F.when(expired & over, F.lit(OVER_BUDGET_AND_EXPIRED))
        .when(expired, F.lit(EXPIRED))
        .when(over, F.lit(OVER_BUDGET))
    )


def with_billing_flags(summary: DataFrame, as_of) -> DataFrame:
    """Add ``expired``, ``over`` and ``reason`` to summary rows."""
    return (
        summary.withColumn("expired", expired_flag(as_of))
        .withColumn("over", over_budget_flag())
        .withColumn("reason", reason_of(F.col("expired"), F.col("over")))
    )


def billing_status(summary: DataFrame, as_of) -> DataFrame:
    """Every subscription as fine (active), expired, over budget, or both."""
    flagged = with_billing_flags(summary, as_of)
    return flagged.select("subscription_id", F.col("reason").isNull().alias("active"), "reason")


def switch_off_report(summary: DataFrame, as_of) -> DataFrame:
    """Non-abolished subscriptions that must be off today, why, and their remaining budget."""
    flagged = with_billing_flags(summary.filter(~F.col("abolished")), as_of).filter(F.col("reason").isNotNull())
    return flagged.select(
        "subscription_id", "name", "reason", "approved_to", "allocated", "total_cost",
        money.minus("allocated", "total_cost").alias("remaining"),
    )


def desired_state_transitions(summary: DataFrame, as_of) -> DataFrame:
    """Desired-state rows to append: only where the desired state or its reason changes.

    With a reason, ``(false, reason)`` unless the latest row already says so;
    without one, ``(true, null)`` when the latest row is inactive or missing.
    ``previous_reason`` carries the latest row's reason.
    """
    flagged = with_billing_flags(summary, as_of)
    latest_off = F.coalesce(~F.col("desired_status"), F.lit(True))
    same_off = (F.col("desired_status") == F.lit(False)) & F.col("desired_status_info").eqNullSafe(F.col("reason"))
    disable = F.col("reason").isNotNull() & ~F.coalesce(same_off, F.lit(False))
    enable = F.col("reason").isNull() & latest_off
    return flagged.filter(disable | enable).select(
        "subscription_id",
        F.col("reason").isNull().alias("active"),
        "reason",
        F.col("desired_status_info").alias("previous_reason"),
    )


def state_transition_notices(transitions: DataFrame) -> DataFrame:
    """Disabled notices when the previous reason was null; enabled notices for every enabling row.

    Columns besides the four notice columns are carried through.
    """
    typed = F.when(F.col("active"), F.lit(NOTICE_ENABLED)).when(
        F.col("previous_reason").isNull(), F.lit(NOTICE_DISABLED)
    )
    extra = [c for c in transitions.columns if c not in ("subscription_id", "active", "reason", "previous_reason")]
    return transitions.withColumn("type", typed).filter(F.col("type").isNotNull()).select(
        "subscription_id", "type", "reason", "previous_reason", *extra
    )


def expiry_adjustments(summary: DataFrame, as_of) -> DataFrame:
    """Clawbacks that bring both ledgers of expired subscriptions down to spend.

    One row per ledger where the ledger exceeds spend by at least the
    tolerance; approvals rows carry the approved period and are skipped when
    it is unknown.
    """
    expired = with_billing_flags(summary, as_of).filter("expired")
    approval_gap = money.minus("approved", "total_cost")
    allocation_gap = money.minus("allocated", "total_cost")
    approvals = expired.filter(
        (approval_gap >= money.tolerance()) & F.col("approved_from").isNotNull() & F.col("approved_to").isNotNull()
    ).select(
        "subscription_id", F.lit("approvals").alias("ledger"), F.lit(EXPIRY_ADJUSTMENT_TICKET).alias("ticket"),
        money.minus("total_cost", "approved").alias("amount"),
        F.col("approved_from").alias("date_from"), F.col("approved_to").alias("date_to"),
    )
    allocations = expired.filter(allocation_gap >= money.tolerance()).select(
        "subscription_id", F.lit("allocations").alias("ledger"), F.lit(EXPIRY_ADJUSTMENT_TICKET).alias("ticket"),
        money.minus("total_cost", "allocated").alias("amount"),
        F.lit(None).cast("date").alias("date_from"), F.lit(None).cast("date").alias("date_to"),
    )
    return approvals.unionByName(allocations)


def pending_state_actions(subscriptions: DataFrame, reports: DataFrame, desired: DataFrame, scope=None) -> DataFrame:
    """State changes an external controller must make so observed matches desired.

    ``scope`` lists managed subscription ids: None means all, empty means none.
    """
    wanted = latest_by(desired, "subscription_id", "id", ["active"]).select("subscription_id", "active")
    observed = latest_by(reports, "subscription_id", "report_id", ["state"]).select("subscription_id", "state")
    rows = (
        subscriptions.filter(~F.col("abolished")).select("subscription_id")
        .join(wanted, "subscription_id")
        .join(observed, "subscription_id")
    )
    if scope is not None:
        ids = list(scope)
        if not ids:
            return rows.select("subscription_id", F.lit(None).cast("string").alias("desired_state")).limit(0)
        rows = rows.filter(F.col("subscription_id").isin(ids))
    action = (
        F.when(~F.col("active") & F.col("state").isin("Enabled", "PastDue"), F.lit("Disabled"))
        .when(F.col("active") & F.col("state").isin("Disabled", "Warned", "Expired"), F.lit("Enabled"))
    )
    return rows.select("subscription_id", action.alias("desired_state")).filter(F.col("desired_state").isNotNull())


def inactive_subscriptions(subscriptions: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Non-abolished subscriptions whose latest log rows (by time) include one disabled too long.

    ``as_of`` is taken as midnight UTC; a row qualifies when it is Disabled
    and strictly older than the inactivity limit.
    """
    cutoff = F.lit(as_of).cast("date").cast("timestamp") - F.expr(f"INTERVAL {INACTIVITY_DAYS} DAYS")
    latest = detail_log_latest_by_time(log)
    stale = latest.filter((F.col("state") == "Disabled") & (F.col("received_at") < cutoff)).select("subscription_id")
    return (
        subscriptions.filter(~F.col("abolished")).select("subscription_id")
        .join(stale, "subscription_id", "left_semi")
    )


def abolishment_adjustments(summary: DataFrame, inactive: DataFrame) -> DataFrame:
    """Adjustments that bring both ledgers of inactive subscriptions to spend, with a row for each.

    An adjustment is given only when the subscription has approvals and the
    difference is at least the tolerance either way; it may be positive.
    """
    rows = summary.join(inactive, "subscription_id", "left_semi")
    has_approvals = F.col("approvals") > 0
    approval_diff = money.minus("total_cost", "approved")
    allocation_diff = money.minus("total_cost", "allocated")
    return rows.select(
        "subscription_id", "approved", "allocated", "total_cost",
        F.when(has_approvals & (F.abs(approval_diff) >= money.tolerance()), approval_diff).alias("approval_adjustment"),
        F.when(has_approvals & (F.abs(allocation_diff) >= money.tolerance()), allocation_diff).alias("allocation_adjustment"),
        "approved_from", "approved_to",
    )


def abolishment_ledger_rows(adjustments: DataFrame) -> DataFrame:
    """The approvals and allocations rows written for abolishment adjustments."""
    approvals = adjustments.filter(F.col("approval_adjustment").isNotNull()).select(
        "subscription_id", F.lit("approvals").alias("ledger"), F.lit(ABOLISHMENT_ADJUSTMENT_TICKET).alias("ticket"),
        F.col("approval_adjustment").alias("amount"),
        F.col("approved_from").alias("date_from"), F.col("approved_to").alias("date_to"),
    )
    allocations = adjustments.filter(F.col("allocation_adjustment").isNotNull()).select(
        "subscription_id", F.lit("allocations").alias("ledger"), F.lit(ABOLISHMENT_ADJUSTMENT_TICKET).alias("ticket"),
        F.col("allocation_adjustment").alias("amount"),
        F.lit(None).cast("date").alias("date_from"), F.lit(None).cast("date").alias("date_to"),
    )
    return approvals.unionByName(allocations)


def abolish_subscriptions(subscriptions: DataFrame, inactive: DataFrame) -> DataFrame:
    """The registry with inactive subscriptions marked abolished; ``changed`` marks them."""
    flagged = subscriptions.join(inactive.select("subscription_id").withColumn("_hit", F.lit(True)), "subscription_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return flagged.withColumn("changed", hit & ~F.col("abolished")).withColumn(
        "abolished", F.col("abolished") | hit
    ).drop("_hit")
