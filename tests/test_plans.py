"""Physical plans stay in the JVM, push work into the scan and never pair two large inputs."""

import datetime as dt

import pytest

from spendledger.operators import spend
from spendledger.plans import summary, usage
from spendledger.plans.ledger import Ledger
from spendledger.sources.store import Store


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _scans(plan: str, table: str) -> list[dict[str, str]]:
    """What each scan of a table reads and filters."""
    found, current = [], {}
    for line in plan.splitlines():
        if line.startswith("Location:"):
            current = {}
            if table in line:
                found.append(current)
        name, _, value = line.partition(": ")
        if name in ("PartitionFilters", "PushedFilters", "ReadSchema"):
            current[name] = value
    return found


def test_usage_scan_reads_only_needed_columns(spark, sf001):
    scans = _scans(_plan(usage.usage_totals(spark, sf001)), "usage_lines")
    assert scans
    for scan in scans:
        assert not any(column in scan["ReadSchema"] for column in ("additional_info", "tags", "resource_id"))


def test_period_filters_reach_the_scan(spark, sf001):
    scans = _scans(_plan(usage.total_usage(spark, sf001)), "usage_lines")
    summed = [scan for scan in scans if "amortised_cost" in scan["ReadSchema"]]
    assert summed
    for scan in summed:
        assert "GreaterThanOrEqual(date,2025-01-01)" in scan["PushedFilters"] and "LessThan(date,2026-04-01)" in scan["PushedFilters"]


def test_a_store_kept_by_month_is_read_by_month(spark, sf001, tmp_path):
    stored = Store(spark, root=str(tmp_path)).write(Ledger(spark, sf001).usage, "usage_by_month", partition_by=["month"])
    scans = _scans(_plan(spend.total_usage(stored, dt.date(2025, 6, 1), dt.date(2025, 7, 1))), "usage_by_month")
    assert scans and all("month" in scan["PartitionFilters"] for scan in scans)
