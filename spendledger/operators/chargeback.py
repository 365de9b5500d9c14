"""Charge-back of monthly spend to funding lines.

In a month, each subscription's spend is charged across its active funding
lines in priority order (ties by line id), each up to what is left of its
cap; nothing is clamped, so credits and cut caps give negative charges.
The walk ``S_i = min(S_(i-1) + r_i, U)`` has the closed form
``S_i = C_i - max(0, M_i - U)`` with ``C`` the running sum of remaining caps
and ``M`` its running maximum, so a month is one window over each
subscription's lines rather than a loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendledger.functions import money
from spendledger.functions.folding import fold_by
from spendledger.functions.frames import within_dates

CHARGE_COLUMNS = ["finance_id", "subscription_id", "month", "finance_code", "amount"]


def month_spend(store: DataFrame, month: dt.date) -> DataFrame:
    """Each subscription's total_cost dated in the month starting on ``month``."""
    last = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    return (
        within_dates(store, month, last, end_inclusive=True)
        .groupBy("subscription_id")
        .agg(money.sum_or_zero("total_cost").alias("spend"))
    )


def remaining_caps(funding: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Each funding line's amount minus all its recoveries rows, of any month."""
    charged = recoveries.groupBy("finance_id").agg(money.sum_or_zero("amount").alias("charged"))
    return funding.join(charged, funding["id"] == charged["finance_id"], "left").select(
        funding["*"], money.minus("amount", F.coalesce("charged", money.zero())).alias("remaining")
    )


def charge_month(store: DataFrame, funding: DataFrame, recoveries: DataFrame, month: dt.date) -> DataFrame:
    """Charges for one month: one row per active line, zeros included."""
    m = F.lit(month)
    active = remaining_caps(
        funding.filter(F.col("subscription_id").isNotNull() & (F.col("date_from") <= m) & (F.col("date_to") >= m)),
        recoveries,
    )
    spend = month_spend(store, month)
    lines = active.join(spend, "subscription_id", "left").withColumn("spend", F.coalesce("spend", money.zero()))
    order = Window.partitionBy("subscription_id").orderBy("priority", "id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = lines.withColumn("_c", F.sum("remaining").over(upto).cast("decimal(38,15)"))
    running = running.withColumn("_m", F.max("_c").over(upto))
    covered = money.minus("_c", F.greatest(money.zero(), money.minus("_m", "spend")))
    running = running.withColumn("_s", covered)
    charge = money.minus("_s", F.coalesce(F.lag("_s").over(order), money.zero()))
    return running.select(
        F.col("id").alias("finance_id"), "subscription_id", m.alias("month"), "finance_code", charge.alias("amount")
    )


def month_run(first: dt.date, last: dt.date) -> list[dt.date]:
    months, m = [], first
    while m <= last:
        months.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return months


def previous_month(day: dt.date) -> dt.date:
    return (day.replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def next_month(day: dt.date) -> dt.date:
    return (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def run_is_valid(last_closed: dt.date | None, first: dt.date, last: dt.date, as_of: dt.date) -> bool:
    """A run must start right after the last closed month and end before the month of ``as_of``."""
    if first > last:
        return False
    if last_closed is not None and first != next_month(last_closed):
        return False
    return last <= previous_month(as_of)


def closed_month_differences(store: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Spend less charges of every subscription and month with a recoveries row, where they differ."""
    charged = recoveries.filter(F.col("subscription_id").isNotNull()).groupBy("subscription_id", "month").agg(money.sum_or_zero("amount").alias("charged"))
    spent = store.groupBy("subscription_id", F.trunc("date", "month").alias("month")).agg(money.sum_or_zero("total_cost").alias("spend"))
    return charged.join(spent, ["subscription_id", "month"], "left").select(
        "subscription_id", "month", money.minus(F.coalesce("spend", money.zero()), "charged").alias("difference")).filter("difference != 0")


def true_up(store: DataFrame, funding: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Corrections that bring closed months' charges to their spend, as far as caps allow; credits come back as negative amounts.

    A subscription's months are taken in order, and each spreads its difference
    over the lines active in it as ``charge_month`` spreads spend, with what
    earlier corrections left of their caps.
    """
    differences = closed_month_differences(store, recoveries)
    lines = remaining_caps(funding, recoveries).join(differences, "subscription_id", "left_semi").select(
        "subscription_id", "priority", "id", "date_from", "date_to", "finance_code", "remaining")
    rows = lines.unionByName(differences, allowMissingColumns=True)
    return fold_by(rows, "subscription_id", ["month", "priority", "id"], _corrections,
                   "finance_id long, month date, finance_code string, amount decimal(38,15)").select(*CHARGE_COLUMNS)


def _corrections(rows: Iterator[dict]) -> Iterator[dict]:
    months, lines = [], []
    for row in rows:
        (lines if row["month"] is None else months).append(row)
    for month in months:
        covered = Decimal(0)
        for line in lines:
            if line["date_from"] <= month["month"] <= line["date_to"]:
                amount = min(line["remaining"], month["difference"] - covered)
                covered += amount
                line["remaining"] -= amount
                if amount:
                    yield {"finance_id": line["id"], "month": month["month"], "finance_code": line["finance_code"], "amount": amount}


def posted_charges(recoveries: DataFrame) -> DataFrame:
    """Number and exact sum of the given charges by finance code and month."""
    return recoveries.groupBy("finance_code", "month").agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").cast("decimal(38,15)").alias("amount"))
