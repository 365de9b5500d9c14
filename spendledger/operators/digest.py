"""The daily admin digest: what changed since the previous digest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendledger.config import NOTICE_SUMMARY
from spendledger.functions import money
from spendledger.operators.details import log_names_by_time


def digest_cursor(notices: DataFrame, as_of) -> DataFrame:
    """One row: ``since``, the time of the last digest before ``as_of``, or 24 hours earlier."""
    at = F.lit(as_of).cast("timestamp")
    last = notices.filter((F.col("type") == NOTICE_SUMMARY) & (F.col("time_created") < at)).agg(
        F.max_by("time_created", "id").alias("last")
    )
    return last.select(F.coalesce("last", at - F.expr("INTERVAL 24 HOURS")).alias("since"))


def registered_since(subscriptions: DataFrame, summary: DataFrame, since) -> DataFrame:
    """Whole summary rows of subscriptions registered after ``since``."""
    fresh = subscriptions.filter(F.col("time_created") > F.lit(since)).select("subscription_id")
    return summary.join(fresh, "subscription_id", "left_semi")


def new_subscriptions(subscriptions: DataFrame, summary: DataFrame, since) -> DataFrame:
    """Summaries of subscriptions registered after ``since``."""
    return registered_since(subscriptions, summary, since).select(
        "subscription_id", "name", "status", "approved", "allocated", "total_cost"
    )


def status_changes(subscriptions: DataFrame, log: DataFrame, since) -> DataFrame:
    """First against last log row after ``since``, kept when state or name differs."""
    rows = log.filter(F.col("received_at") > F.lit(since)).join(
        subscriptions.select("subscription_id"), "subscription_id", "left_semi"
    )
    ends = rows.groupBy("subscription_id").agg(
        F.min_by(F.struct("display_name", "state"), "report_id").alias("old"),
        F.max_by(F.struct("display_name", "state"), "report_id").alias("new"),
    )
    changed = ~F.col("old.state").eqNullSafe(F.col("new.state")) | ~F.col("old.display_name").eqNullSafe(F.col("new.display_name"))
    return ends.filter(changed).select(
        "subscription_id",
        F.col("old.display_name").alias("old_name"), F.col("new.display_name").alias("new_name"),
        F.col("old.state").alias("old_state"), F.col("new.state").alias("new_state"),
    )


def _amounts_since(table: DataFrame, since, prefix: str) -> DataFrame:
    rows = table.filter(F.col("time_created") > F.lit(since))
    return rows.groupBy("subscription_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("id", "amount"))), lambda r: r["amount"]).alias(f"{prefix}_amounts"),
        money.sum_or_zero("amount").alias(f"{prefix}_new"),
    )


def budget_changes(subscriptions: DataFrame, approvals: DataFrame, allocations: DataFrame, names: DataFrame, since) -> DataFrame:
    """New approval and allocation amounts since ``since``, listed in id order and summed."""
    approved = _amounts_since(approvals, since, "approval").withColumnRenamed("approval_new", "approved_new")
    allocated = _amounts_since(allocations, since, "allocation").withColumnRenamed("allocation_new", "allocated_new")
    empty = F.array().cast("array<decimal(28,15)>")
    both = approved.join(allocated, "subscription_id", "full_outer").join(
        subscriptions.select("subscription_id"), "subscription_id", "left_semi"
    )
    return both.join(names, "subscription_id", "left").select(
        "subscription_id", F.col("display_name").alias("name"),
        F.coalesce("approval_amounts", empty).alias("approval_amounts"),
        F.coalesce("approved_new", money.zero()).alias("approved_new"),
        F.coalesce("allocation_amounts", empty).alias("allocation_amounts"),
        F.coalesce("allocated_new", money.zero()).alias("allocated_new"),
    )


def notifications(notices: DataFrame, log: DataFrame, since) -> DataFrame:
    """Notices other than digests since ``since``, with the name from the subscription's latest log row."""
    rows = notices.filter(
        (F.col("type") != NOTICE_SUMMARY) & (F.col("time_created") > F.lit(since)) & F.col("subscription_id").isNotNull()
    )
    return rows.join(log_names_by_time(log), "subscription_id").select(
        "subscription_id", "name", "id", "type", "time_created", "extra_info"
    )


def finance_entries(funding: DataFrame, log: DataFrame, since) -> DataFrame:
    """Funding lines created since ``since``, with the name from the subscription's latest log row."""
    rows = funding.filter((F.col("time_created") > F.lit(since)) & F.col("subscription_id").isNotNull())
    return rows.join(log_names_by_time(log), "subscription_id").select(
        "subscription_id", "name", "id", "time_created", "amount"
    )


# Forms of moments and amounts in payloads; JSON leaves out nothing that is missing.
_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "dateFormat": "yyyy-MM-dd", "timeZone": "UTC", "ignoreNullFields": "false"}


def _amount_text(amount: Column | str) -> Column:
    return money.round_half_even(amount).cast("decimal(38,2)").cast("string")


def digest_payloads(new: DataFrame, changes: DataFrame, budget: DataFrame, sent: DataFrame, finance: DataFrame) -> DataFrame:
    """One JSON object of fixed form for every section and subscription.

    ``new`` holds summary rows and ``budget`` also needs the subscription's
    ``state``; the others are the sections as they are.  Amounts are texts with
    two decimals, moments are UTC to the second, and missing values are null.
    """
    def section(rows: DataFrame, name: str, *fields: Column | str) -> DataFrame:
        return rows.select(F.lit(name).alias("section"), "subscription_id", F.to_json(F.struct(*fields), _JSON).alias("payload"))

    def listed(rows: DataFrame, name: str, *fields: Column | str) -> DataFrame:
        """Each subscription's rows as one list in id order, its ids left out."""
        entries = F.array_sort(F.collect_list(F.struct("id", F.struct(*fields).alias("entry"))))
        return rows.groupBy("subscription_id", "name").agg(F.transform(entries, lambda row: row["entry"]).alias(name))

    amounts = lambda name: F.transform(name, _amount_text)
    return reduce(DataFrame.unionByName, [
        section(new, "new_subscriptions", "name", "status", "approved_from", "approved_to",
                _amount_text("approved").alias("approved"), _amount_text("allocated").alias("allocated")),
        section(changes, "status_changes", "old_name", "new_name", "old_state", "new_state"),
        section(budget, "budget_changes", "name", "state", amounts("approval_amounts").alias("approvals"),
                amounts("allocation_amounts").alias("allocations")),
        section(listed(sent, "emails_sent", "type", "time_created", "extra_info"), "notifications", "name", "emails_sent"),
        section(listed(finance, "finance_entry", "time_created", _amount_text("amount").alias("amount")), "finance", "name", "finance_entry"),
    ])


def daily_digest(new: DataFrame, changes: DataFrame, budget: DataFrame, sent: DataFrame, finance: DataFrame) -> DataFrame:
    """All sections in long format: one row per (section, subscription) with a count and JSON payload."""
    def per_sub(df: DataFrame, section: str, cols: list[str]) -> DataFrame:
        return df.groupBy("subscription_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.to_json(F.array_sort(F.collect_list(F.struct(*cols)))).alias("payload"),
        ).select(F.lit(section).alias("section"), "subscription_id", "n", "payload")

    parts = [
        new.select(F.lit("new_subscriptions").alias("section"), "subscription_id", F.lit(1).cast("long").alias("n"),
                   F.to_json(F.struct("name", "status", "approved", "allocated", "total_cost")).alias("payload")),
        changes.select(F.lit("status_changes").alias("section"), "subscription_id", F.lit(1).cast("long").alias("n"),
                       F.to_json(F.struct("old_name", "new_name", "old_state", "new_state")).alias("payload")),
        budget.select(F.lit("budget_changes").alias("section"), "subscription_id",
                      (F.size("approval_amounts") + F.size("allocation_amounts")).cast("long").alias("n"),
                      F.to_json(F.struct("name", "approval_amounts", "approved_new", "allocation_amounts", "allocated_new")).alias("payload")),
        per_sub(sent, "notifications", ["id", "type", "time_created", "extra_info", "name"]),
        per_sub(finance, "finance", ["id", "time_created", "amount", "name"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
