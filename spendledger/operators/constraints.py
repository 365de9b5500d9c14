"""Integrity audit: rows the ledger's keys, references, not-null rules and enumerations would refuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendledger.config import BILLING_REASONS, LEDGER_CURRENCY, SUBSCRIPTION_STATES
from spendledger.schemas import USAGE_REQUIRED_FIELDS
from spendledger.functions.frames import broadcast_bounded
from spendledger.operators.usage import valid_usage_lines

# Tables whose first column is their key.
KEYED_TABLES = ("subscriptions", "desired_states", "persistence_log", "approvals", "allocations", "funding_lines", "recoveries", "notices")
# Tables whose subscription_id must be registered.
REFERENCING_TABLES = ("approvals", "allocations", "persistence_log", "desired_states", "funding_lines", "recoveries", "notices")


def _counted(df: DataFrame, table: str, rule: str, column: str, key: str) -> DataFrame:
    return df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), "key_value", "n"
    )


def check_constraints(tables: dict[str, DataFrame], registry_rows: int | None = None) -> DataFrame:
    """One row per (table, rule, column, key value) with the number of offending rows.

    ``registry_rows`` bounds the registry's size; when given and small
    enough, the registry is broadcast, so checking references of the usage
    lines never shuffles them.
    """
    parts = []
    for name in KEYED_TABLES:
        df = tables[name]
        key = df.columns[0]
        dupes = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        parts.append(dupes.select(
            F.lit(name).alias("table_name"), F.lit("pk").alias("rule"), F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("key_value"), "n",
        ))
    registered = tables["subscriptions"].select("subscription_id").distinct()
    if registry_rows is not None:
        registered = broadcast_bounded(registered, registry_rows)
    referencing = {name: tables[name] for name in REFERENCING_TABLES}
    referencing["usage_lines"] = valid_usage_lines(tables["usage_lines"])
    for name, df in referencing.items():
        orphans = df.filter(F.col("subscription_id").isNotNull()).join(registered, "subscription_id", "left_anti")
        parts.append(_counted(orphans, name, "fk", "subscription_id", df.columns[0]))
    lines = tables["funding_lines"].select(F.col("id").alias("finance_id")).distinct()
    orphans = tables["recoveries"].join(lines, "finance_id", "left_anti")
    parts.append(_counted(orphans, "recoveries", "fk", "finance_id", "id"))
    usage = tables["usage_lines"]
    for column in USAGE_REQUIRED_FIELDS:
        parts.append(_counted(usage.filter(F.col(column).isNull()), "usage_lines", "not_null", column, "id"))
    for name in ("approvals", "allocations"):
        df = tables[name]
        wrong = df.filter(~F.coalesce(F.col("currency") == LEDGER_CURRENCY, F.lit(False)))
        parts.append(_counted(wrong, name, "enum", "currency", df.columns[0]))
    desired = tables["desired_states"]
    parts.append(_counted(
        desired.filter(F.col("reason").isNotNull() & ~F.col("reason").isin(*BILLING_REASONS)),
        "desired_states", "enum", "reason", desired.columns[0],
    ))
    reports = tables["status_reports"]
    parts.append(_counted(
        reports.filter(F.col("state").isNull() | ~F.col("state").isin(*SUBSCRIPTION_STATES)),
        "status_reports", "enum", "state", reports.columns[0],
    ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
