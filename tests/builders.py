"""Small ledger tables built row by row for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

D = dt.date
MONEY = "decimal(28,15)"


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def usage_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Usage lines; each row needs upload_id, subscription_id, date and total_cost."""
    full = []
    for i, r in enumerate(rows):
        full.append((
            r["upload_id"], r.get("id", f"line-{i}"), r["subscription_id"], r["date"],
            money(r.get("cost", r.get("total_cost"))), money(r.get("amortised_cost", 0)), money(r.get("total_cost")),
            r.get("invoice_section", "inv"), r.get("monthly_upload"), r.get("subscription_name"), r.get("resource_id"),
        ))
    schema = (
        f"upload_id long, id string, subscription_id string, date date, cost {MONEY}, amortised_cost {MONEY}, "
        f"total_cost {MONEY}, invoice_section string, monthly_upload date, subscription_name string, resource_id string"
    )
    return spark.createDataFrame(full, schema)


def uploads(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(upload_id, kind, start_date, end_date[, received_at])."""
    full = [(r[0], r[1], r[2], r[3], r[4] if len(r) > 4 else dt.datetime(2025, 1, 1) + dt.timedelta(hours=r[0])) for r in rows]
    return spark.createDataFrame(full, "upload_id long, kind string, start_date date, end_date date, received_at timestamp")


def funding(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(id, subscription_id, date_from, date_to, amount, priority)."""
    full = [(r[0], r[1], r[2], r[3], money(r[4]), f"T-{r[0]}", r[5], f"FC{r[0]}", "admin") for r in rows]
    return spark.createDataFrame(
        full, f"id long, subscription_id string, date_from date, date_to date, amount {MONEY}, ticket string, "
              f"priority int, finance_code string, admin string"
    )


def recoveries(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(id, finance_id, subscription_id, month, amount)."""
    full = [(r[0], r[1], r[2], r[3], money(r[4]), f"FC{r[1]}") for r in rows]
    return spark.createDataFrame(
        full, f"id long, finance_id long, subscription_id string, month date, amount {MONEY}, finance_code string"
    )


def summary_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Subscription summary rows with defaults for every column."""
    full = []
    for r in rows:
        full.append((
            r["subscription_id"], r.get("abolished", False), r.get("name"), r.get("status", "Enabled"),
            r.get("approved_from"), r.get("approved_to"), money(r.get("approved", 0)), money(r.get("allocated", 0)),
            money(r.get("total_cost", 0)), r.get("always_on"), r.get("desired_status"), r.get("desired_status_info"),
            r.get("approvals", 0),
        ))
    return spark.createDataFrame(
        full,
        "subscription_id string, abolished boolean, name string, status string, approved_from date, approved_to date, "
        "approved decimal(38,15), allocated decimal(38,15), total_cost decimal(38,15), always_on boolean, "
        "desired_status boolean, desired_status_info string, approvals long",
    )


def notices(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """(id, subscription_id, type, time_created[, extra_info]); the recipient address is made up."""
    full = [(r[0], r[1], 202, r[2], "someone@example.org", r[4] if len(r) > 4 else None, r[3]) for r in rows]
    return spark.createDataFrame(
        full, "id long, subscription_id string, status int, type string, recipients string, extra_info string, time_created timestamp"
    )
