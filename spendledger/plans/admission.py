"""Admission of budget, persistence and funding-line requests, and the ledger rows they append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendledger.config import EXPIRY_ADJUSTMENT_TICKET, LEDGER_CURRENCY
from spendledger.functions.frames import assign_ids
from spendledger.operators import admission as ops
from spendledger.plans.ledger import Ledger
from spendledger.sources.store import Store


def _budget_verdicts(ledger: Ledger) -> DataFrame:
    return ops.budget_verdicts(ledger.ledger_requests, ledger.summary_counted)


def validate_approvals(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and first failing rule of every approval request, each seeing those accepted before it."""
    return ops.approval_verdicts(_budget_verdicts(Ledger(spark, folder)))


def validate_allocations(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and first failing rule of every allocation request, each seeing those accepted before it."""
    return ops.allocation_verdicts(_budget_verdicts(Ledger(spark, folder)))


def _next_id(df: DataFrame) -> int:
    return df.agg(F.max("id")).first()[0] or 0


def admit_budget_requests(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Append accepted approvals and allocations, with their clawbacks, state changes and notices."""
    ledger = Ledger(spark, folder)
    verdicts = _budget_verdicts(ledger).cache()
    rows = ops.budget_ledger_rows(verdicts)
    adjustments = ops.budget_adjustment_rows(verdicts, EXPIRY_ADJUSTMENT_TICKET)
    out = store or Store(spark, job="admit-budget")
    requests = verdicts.select("seq", "admin", "received_at")
    appended = rows.withColumn("_order", F.lit(0)).unionByName(adjustments.withColumn("_order", F.lit(1))).join(requests, "seq")
    for ledger_name, table in (("approvals", ledger.approvals), ("allocations", ledger.allocations)):
        part = appended.filter(F.col("ledger") == ledger_name).select(
            "subscription_id", "admin", "ticket", F.col("amount").cast("decimal(28,15)").alias("amount"),
            F.lit(LEDGER_CURRENCY).alias("currency"), "date_from", "date_to",
            F.col("received_at").alias("time_created"), F.lit(None).cast("timestamp").alias("time_updated"),
            "seq", "_order",
        )
        if ledger_name == "allocations":
            part = part.drop("date_from", "date_to")
        numbered = assign_ids(part, _next_id(table), ["seq", "_order"]).drop("seq", "_order")
        out.append(numbered, f"{ledger_name}_appended")
    transitions = ops.budget_state_transitions(verdicts, ledger.desired_states)
    out.write(transitions, "desired_state_changes")
    out.write(ops.ledger_event_notices(verdicts=verdicts), "notices_due")
    result = rows.select("seq", "ledger", "subscription_id", "ticket", "amount", "date_from", "date_to")
    verdicts.unpersist()
    return result


def record_persistence(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Append every always-on request of a registered subscription to the persistence log."""
    ledger = Ledger(spark, folder)
    kept = ops.recorded_persistence(ledger.ledger_requests, ledger.subscriptions)
    out = store or Store(spark, job="record-persistence")
    stamped = kept.join(ledger.ledger_requests.select("seq", "received_at"), "seq").select(
        "seq", "subscription_id", "admin", "always_on",
        F.col("received_at").alias("time_created"), F.lit(None).cast("timestamp").alias("time_updated"),
    )
    out.append(assign_ids(stamped, _next_id(ledger.persistence_log), ["seq"]).drop("seq"), "persistence_log_appended")
    out.write(ops.ledger_event_notices(persistence=kept), "notices_due")
    return kept


def ledger_event_notices(spark: SparkSession, folder: str) -> DataFrame:
    """One notice per accepted budget, allocation or persistence request."""
    ledger = Ledger(spark, folder)
    kept = ops.recorded_persistence(ledger.ledger_requests, ledger.subscriptions)
    return ops.ledger_event_notices(_budget_verdicts(ledger), kept)


def validate_finance_create(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of new funding lines after widening their dates to whole months."""
    ledger = Ledger(spark, folder)
    verdicts = ops.finance_create_verdicts(ledger.ledger_requests, ledger.recoveries)
    return verdicts.select("seq", "accepted", "reject_code", "date_from", "date_to")


def _finance_fold(ledger: Ledger):
    return ops.fold_finance_changes(ledger.ledger_requests, ledger.funding_lines, ledger.recoveries)


def validate_finance_update(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of funding-line edits, which may not move a boundary across a closed month."""
    verdicts, _ = _finance_fold(Ledger(spark, folder))
    return verdicts.filter(F.col("kind") == ops.FINANCE_UPDATE).select("seq", "accepted", "reject_code")


def validate_finance_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of funding-line deletions, refused once any charge exists against the line."""
    verdicts, _ = _finance_fold(Ledger(spark, folder))
    return verdicts.filter(F.col("kind") == ops.FINANCE_DELETE).select("seq", "accepted", "reject_code")


def _finance_verdicts(ledger: Ledger, verdicts: DataFrame) -> DataFrame:
    creates = ops.finance_create_verdicts(ledger.ledger_requests, ledger.recoveries).select(
        "seq", "kind", "accepted", "reject_code"
    )
    return creates.unionByName(verdicts.select("seq", "kind", "accepted", "reject_code"))


def apply_finance_changes(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Funding lines after all accepted creates, updates and deletes; writes the funding-line table."""
    ledger = Ledger(spark, folder)
    _, lines = _finance_fold(ledger)
    out = store or Store(spark, job="finance-changes")
    return out.write(lines, "funding_lines")


def capture_finance_history(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Before-image of a funding line for every accepted update or delete; appends the history table."""
    ledger = Ledger(spark, folder)
    verdicts, _ = _finance_fold(ledger)
    out = store or Store(spark, job="finance-history")
    return out.append(ops.finance_history(verdicts), "finance_history")


def admit_finance_changes(spark: SparkSession, folder: str, store: Store | None = None) -> DataFrame:
    """Admit funding-line changes in arrival order, apply the accepted ones and keep before-images."""
    ledger = Ledger(spark, folder)
    verdicts, lines = _finance_fold(ledger)
    out = store or Store(spark, job="admit-finance")
    out.write(lines, "funding_lines")
    out.append(ops.finance_history(verdicts), "finance_history")
    return _finance_verdicts(ledger, verdicts)
