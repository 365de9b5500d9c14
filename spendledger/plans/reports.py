"""Charge-back runs, finance exports, audits and statements."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.config import as_date, as_timestamp
from spendledger.functions.frames import assign_ids
from spendledger.operators import chargeback, details, reports
from spendledger.plans.ledger import Ledger
from spendledger.sources.store import Store, shared_folder

PERIOD_START = dt.date(2025, 1, 1)
PERIOD_END = dt.date(2026, 1, 1)


def cost_recovery_dry_run(spark: SparkSession, folder: str, month=dt.date(2026, 1, 1)) -> DataFrame:
    """One month's charges across active funding lines in priority order, without committing."""
    ledger = Ledger(spark, folder)
    return chargeback.charge_month(ledger.usage, ledger.funding_lines, ledger.recoveries, as_date(month))


def close_recovery_months(spark: SparkSession, folder: str, first=dt.date(2026, 1, 1), last=dt.date(2026, 3, 1),
                          as_of=dt.date(2026, 4, 1), admin: str = "cost-recovery", store: Store | None = None) -> DataFrame:
    """Close consecutive months: check the run, then charge month by month with caps carried over.

    Each month's charges are checkpointed to the shared folder before the
    next month reads them, so the plan stays one month deep.  A run that
    fails the sequence check gives no rows and writes nothing.
    """
    ledger = Ledger(spark, folder)
    first, last, as_of = as_date(first), as_date(last), as_date(as_of)
    shared_folder(spark)
    if not _run_is_valid(ledger, first, last, as_of):
        empty = chargeback.charge_month(ledger.usage, ledger.funding_lines, ledger.recoveries, first)
        return empty.limit(0)
    run = _charge_months(ledger, ledger.recoveries, first, last)
    out = store or Store(spark, job="close-recovery")
    out.append(_new_recoveries(ledger, run, admin), "recoveries_appended", partition_by=["month"])
    _log_closed(out, first, last, admin)
    return run


def _run_is_valid(ledger: Ledger, first: dt.date, last: dt.date, as_of: dt.date) -> bool:
    return chargeback.run_is_valid(ledger.recoveries.agg(F.max("month")).first()[0], first, last, as_of)


def _charge_months(ledger: Ledger, recoveries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The charges of consecutive months, each seeing what ``recoveries`` and the months before it left of the caps."""
    usage = ledger.usage.select("subscription_id", "date", "month", "total_cost")
    charged = recoveries.select("finance_id", "amount")
    months = []
    for month in chargeback.month_run(first, last):
        charges = chargeback.charge_month(usage, ledger.funding_lines, charged, month).checkpoint()
        months.append(charges)
        charged = charged.unionByName(charges.select("finance_id", "amount"))
    return reduce(DataFrame.unionByName, months)


def _new_recoveries(ledger: Ledger, charges: DataFrame, admin: str) -> DataFrame:
    """Charges as recoveries rows not posted yet, with ids after the highest one there."""
    top = ledger.recoveries.agg(F.max("id")).first()[0] or 0
    return assign_ids(
        charges.select(
            "finance_id", "subscription_id", "month", "finance_code", F.col("amount").cast("decimal(28,15)").alias("amount"),
            F.lit(None).cast("timestamp").alias("date_recovered"), F.lit(admin).alias("admin"),
            F.current_timestamp().alias("time_created"), F.lit(None).cast("timestamp").alias("time_updated"),
        ),
        top, ["month", "subscription_id", "finance_id"],
    )


def _log_closed(out: Store, first: dt.date, last: dt.date, admin: str) -> None:
    log = out.spark.createDataFrame([(m, admin) for m in chargeback.month_run(first, last)], "month date, admin string")
    out.append(log.withColumn("time_created", F.current_timestamp()), "cost_recovery_log")


def true_up_recoveries(spark: SparkSession, folder: str, admin: str = "cost-recovery", store: Store | None = None) -> DataFrame:
    """Corrections of closed months whose usage was restated since, charged or credited to funding lines; appends them."""
    ledger = Ledger(spark, folder)
    out = store or Store(spark, job="true-up")
    corrections = out.write(chargeback.true_up(ledger.usage, ledger.funding_lines, ledger.recoveries), "corrections")
    out.append(_new_recoveries(ledger, corrections, admin), "recoveries_appended", partition_by=["month"])
    return corrections


def month_end_run(spark: SparkSession, folder: str, first=dt.date(2026, 1, 1), last=dt.date(2026, 3, 1), as_of=dt.date(2026, 4, 1),
                  admin: str = "cost-recovery", store: Store | None = None) -> DataFrame:
    """Correct restated months, close the months due and post everything outstanding; returns what each finance code owes by month.

    Writes the recoveries as they are afterwards, with the corrections, then the
    charges added and all of them posted, and logs the closed months.  A run that
    fails the sequence check gives no rows and writes nothing.
    """
    ledger = Ledger(spark, folder)
    first, last, as_of = as_date(first), as_date(last), as_date(as_of)
    shared_folder(spark)
    if not _run_is_valid(ledger, first, last, as_of):
        return chargeback.posted_charges(ledger.recoveries.limit(0))
    corrections = chargeback.true_up(ledger.usage, ledger.funding_lines, ledger.recoveries).checkpoint()
    caps_used = ledger.recoveries.select("finance_id", "amount").unionByName(corrections.select("finance_id", "amount"))
    # Corrections are of months before the run, so they get the lower ids.
    added = _new_recoveries(ledger, corrections.unionByName(_charge_months(ledger, caps_used, first, last)), admin)
    out = store or Store(spark, job="month-end")
    outstanding = F.col("date_recovered").isNull()
    posted_at = F.lit(as_timestamp(as_of.isoformat()))
    recoveries = ledger.recoveries.unionByName(added, allowMissingColumns=True).withColumns({
        "date_recovered": F.coalesce("date_recovered", posted_at),
        "time_updated": F.when(outstanding, F.current_timestamp()).otherwise(F.col("time_updated"))})
    out.write(recoveries, "recoveries", partition_by=["month"])
    _log_closed(out, first, last, admin)
    return chargeback.posted_charges(ledger.recoveries.unionByName(added, allowMissingColumns=True).filter(outstanding))


def recovery_export(spark: SparkSession, folder: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Charges in a recovery period with each subscription's latest name."""
    ledger = Ledger(spark, folder)
    return reports.recovery_export(ledger.recoveries, details.latest_names(ledger.status_reports), as_date(start), as_date(end))


def recovered_usage_export(spark: SparkSession, folder: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Monthly spend in a recovery period of subscriptions ever charged back, with latest names."""
    ledger = Ledger(spark, folder)
    return reports.recovered_usage_export(
        ledger.usage, ledger.recoveries, details.latest_names(ledger.status_reports), as_date(start), as_date(end)
    )


def recoverable_finance_export(spark: SparkSession, folder: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Funding lines overlapping a recovery period, with latest names."""
    ledger = Ledger(spark, folder)
    return reports.recoverable_finance_export(
        ledger.funding_lines, details.latest_names(ledger.status_reports), as_date(start), as_date(end)
    )


def audit_date_drift(spark: SparkSession, folder: str, since=dt.date(2025, 4, 1)) -> DataFrame:
    """Period mismatches between approvals and funding lines sharing subscription and ticket."""
    ledger = Ledger(spark, folder)
    return reports.audit_date_drift(ledger.funding_lines, ledger.approvals, details.latest_names(ledger.status_reports), as_date(since))


def audit_unfunded_approvals(spark: SparkSession, folder: str, since=dt.date(2025, 4, 1)) -> DataFrame:
    """Approvals whose ticket starts no funding line's ticket anywhere."""
    ledger = Ledger(spark, folder)
    return reports.audit_unfunded_approvals(
        ledger.approvals, ledger.funding_lines, details.latest_names(ledger.status_reports), as_date(since)
    )


def audit_unapproved_finance(spark: SparkSession, folder: str, since=dt.date(2025, 10, 1)) -> DataFrame:
    """Funding lines whose ticket starts no approval's ticket anywhere."""
    ledger = Ledger(spark, folder)
    return reports.audit_unapproved_finance(ledger.funding_lines, ledger.approvals, as_date(since))


def audit_unrecovered_spend(spark: SparkSession, folder: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Spend of subscription-months with no charge-back row, largest first."""
    ledger = Ledger(spark, folder)
    return reports.audit_unrecovered_spend(ledger.usage, ledger.recoveries, as_date(start), as_date(end))


def recovery_statement(spark: SparkSession, folder: str, sub_ids=None) -> DataFrame:
    """Charge-back statement per subscription, latest month first."""
    return reports.recovery_statement(Ledger(spark, folder).recoveries, sub_ids)


def allocation_statement(spark: SparkSession, folder: str, sub_ids=None) -> DataFrame:
    """Allocation statement per subscription, newest first."""
    return reports.allocation_statement(Ledger(spark, folder).allocations, sub_ids)


def approval_statement(spark: SparkSession, folder: str, sub_ids=None) -> DataFrame:
    """Approval statement per subscription, latest period end first."""
    return reports.approval_statement(Ledger(spark, folder).approvals, sub_ids)


def finance_statement(spark: SparkSession, folder: str, sub_ids=None, finance_ids=None) -> DataFrame:
    """Funding-line statement per subscription, latest end first."""
    return reports.finance_statement(Ledger(spark, folder).funding_lines, sub_ids, finance_ids)
