"""Finance exports, audits and statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendledger.functions import money
from spendledger.functions.frames import month_start, within_dates


def recovery_export(recoveries: DataFrame, names: DataFrame, start, end) -> DataFrame:
    """Charges with ``start <= month < end`` and the latest subscription name."""
    rows = recoveries.filter((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end)))
    return rows.join(names, "subscription_id").select(
        "id", "finance_id", "month", "finance_code", "display_name", "subscription_id", "amount"
    )


def recovered_usage_export(store: DataFrame, recoveries: DataFrame, names: DataFrame, start, end) -> DataFrame:
    """Monthly spend in a period of subscriptions that were ever charged back, with latest names."""
    rows = within_dates(store, start, end)
    sums = rows.groupBy("subscription_id", month_start("date").alias("month")).agg(
        F.sum("total_cost").cast("decimal(38,15)").alias("total_cost"),
        F.sum("amortised_cost").cast("decimal(38,15)").alias("amortised_cost"),
        F.sum("cost").cast("decimal(38,15)").alias("cost"),
    )
    charged = recoveries.select("subscription_id").distinct()
    return sums.join(charged, "subscription_id", "left_semi").join(names, "subscription_id").select(
        "subscription_id", "display_name", "month", "total_cost", "amortised_cost", "cost"
    )


def recoverable_finance_export(funding: DataFrame, names: DataFrame, start, end) -> DataFrame:
    """Funding lines overlapping ``[start, end)`` with the latest subscription name."""
    rows = funding.filter(
        F.col("subscription_id").isNotNull() & (F.col("date_to") >= F.lit(start)) & (F.col("date_from") < F.lit(end))
    )
    return rows.join(names, "subscription_id").select(
        "display_name", "id", "subscription_id", "finance_code", "date_from", "date_to", "amount", "ticket", "priority"
    )


def audit_date_drift(funding: DataFrame, approvals: DataFrame, names: DataFrame, since) -> DataFrame:
    """Pairs of a funding line and an approval sharing subscription and ticket, with date differences."""
    app = approvals.filter(F.col("date_to") >= F.lit(since)).select(
        F.col("id").alias("approval_id"), "subscription_id", "ticket",
        F.col("date_from").alias("app_date_from"), F.col("date_to").alias("app_date_to"),
    )
    fin = funding.select(
        F.col("id").alias("finance_id"), "subscription_id", "ticket",
        F.col("date_from").alias("fin_date_from"), F.col("date_to").alias("fin_date_to"),
    )
    pairs = fin.join(app, ["subscription_id", "ticket"]).join(names, "subscription_id")
    return pairs.select(
        "finance_id", "approval_id", "display_name", "subscription_id", "ticket",
        "app_date_from", "fin_date_from", F.datediff("fin_date_from", "app_date_from").cast("int").alias("startdiff"),
        "app_date_to", "fin_date_to", F.datediff("fin_date_to", "app_date_to").cast("int").alias("enddiff"),
    ).orderBy("display_name", "finance_id", "approval_id")


def ticket_prefixes(tickets: DataFrame) -> DataFrame:
    """Every literal prefix, the empty one included, of every distinct non-null ticket.

    A prefix test against many tickets becomes an equality join on this
    table; its size is the total length of the distinct tickets.
    """
    distinct = tickets.select("ticket").filter(F.col("ticket").isNotNull()).distinct()
    return distinct.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.length("ticket")), lambda n: F.substring("ticket", 1, n))).alias("prefix")
    ).distinct()


def audit_unfunded_approvals(approvals: DataFrame, funding: DataFrame, names: DataFrame, since) -> DataFrame:
    """Approvals whose ticket starts no funding line's ticket in any subscription; null tickets always."""
    rows = approvals.filter(F.col("date_to") >= F.lit(since)).join(names, "subscription_id")
    prefixes = ticket_prefixes(funding)
    nulls = rows.filter(F.col("ticket").isNull())
    unmatched = rows.filter(F.col("ticket").isNotNull() & (F.col("ticket") != "")).join(
        prefixes, rows["ticket"] == prefixes["prefix"], "left_anti"
    )
    return nulls.unionByName(unmatched).select(
        "display_name", "id", "subscription_id", "ticket", "amount", "date_from", "date_to"
    ).orderBy("display_name", "id")


def audit_unapproved_finance(funding: DataFrame, approvals: DataFrame, since) -> DataFrame:
    """Funding lines whose ticket starts no approval's ticket in any subscription, by date_to."""
    rows = funding.filter(F.col("date_to") >= F.lit(since))
    prefixes = ticket_prefixes(approvals)
    nulls = rows.filter(F.col("ticket").isNull())
    unmatched = rows.filter(F.col("ticket").isNotNull() & (F.col("ticket") != "")).join(
        prefixes, rows["ticket"] == prefixes["prefix"], "left_anti"
    )
    return nulls.unionByName(unmatched).select(
        "id", "subscription_id", "ticket", "date_from", "date_to", "amount", "priority", "finance_code"
    ).orderBy("date_to", "id")


def audit_unrecovered_spend(store: DataFrame, recoveries: DataFrame, start, end) -> DataFrame:
    """Spend of subscription-months with no charge-back row, by the lines' own subscription name."""
    rows = within_dates(store, F.trunc(F.lit(start), "month"), None).filter(
        (month_start("date") >= F.lit(start)) & (month_start("date") < F.lit(end))
    )
    per_sub = rows.groupBy("subscription_id", "subscription_name", month_start("date").alias("month")).agg(
        F.sum("total_cost").cast("decimal(38,15)").alias("total_cost")
    )
    charged = recoveries.select("subscription_id", "month").distinct()
    missing = per_sub.join(charged, ["subscription_id", "month"], "left_anti")
    return missing.groupBy("subscription_name", "month").agg(
        money.sum_or_zero("total_cost").alias("total_cost")
    ).orderBy(F.col("total_cost").desc(), "month", F.col("subscription_name").asc_nulls_last())


def _chosen(df: DataFrame, column: str, ids) -> DataFrame:
    return df if ids is None else df.filter(F.col(column).isin(list(ids)))


def recovery_statement(recoveries: DataFrame, sub_ids=None) -> DataFrame:
    """Charges per subscription, latest month first."""
    return _chosen(recoveries, "subscription_id", sub_ids).select(
        "id", "finance_id", "subscription_id", "month", "finance_code", "amount", "date_recovered"
    ).orderBy("subscription_id", F.col("month").desc(), "finance_id")


def allocation_statement(allocations: DataFrame, sub_ids=None) -> DataFrame:
    """Allocations per subscription, newest first."""
    return _chosen(allocations, "subscription_id", sub_ids).select(
        "id", "subscription_id", "ticket", "amount", "currency", "time_created"
    ).orderBy("subscription_id", F.col("time_created").desc(), "id")


def approval_statement(approvals: DataFrame, sub_ids=None) -> DataFrame:
    """Approvals per subscription, latest period end first."""
    return _chosen(approvals, "subscription_id", sub_ids).select(
        "id", "subscription_id", "ticket", "amount", "currency", "date_from", "date_to", "time_created"
    ).orderBy("subscription_id", F.col("date_to").desc(), "id")


def finance_statement(funding: DataFrame, sub_ids=None, finance_ids=None) -> DataFrame:
    """Funding lines per subscription (nulls last), latest end first; also a lookup by id."""
    rows = _chosen(_chosen(funding, "subscription_id", sub_ids), "id", finance_ids)
    return rows.select(
        "id", "subscription_id", "ticket", "amount", "priority", "finance_code", "date_from", "date_to"
    ).orderBy(F.col("subscription_id").asc_nulls_last(), F.col("date_to").desc(), "id")
