import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from spendledger.operators.enforcement import enforcement_lag
from spendledger.plans import enforcement
from spendledger.plans.ledger import Ledger
from tests.builders import D, usage_lines
from tests.plain_replay import rows


def at(day, hour=12):
    return dt.datetime(2025, 1, day, hour)


def _desired(spark, entries):
    return spark.createDataFrame(entries, "id long, subscription_id string, active boolean, reason string, time_created timestamp")


def _reports(spark, entries):
    return spark.createDataFrame(entries, "report_id long, subscription_id string, state string, received_at timestamp")


def test_spend_before_and_after_the_stop(spark):
    desired = _desired(spark, [
        (1, "a", False, "EXPIRED", at(2)), (2, "a", False, "OVER_BUDGET", at(3)), (3, "a", True, None, at(8)), (4, "a", False, "EXPIRED", at(9)),
        (5, "b", False, "EXPIRED", at(2)), (6, "c", False, "EXPIRED", at(2)), (7, "c", True, None, at(4)),
    ])
    reports = _reports(spark, [
        (1, "a", "Enabled", at(1)), (2, "a", "PastDue", at(3)), (4, "a", "Disabled", at(5)),
        (3, "a", "Enabled", at(6)),  # late: a newer report has said otherwise
        (5, "a", "Enabled", at(8, 13)), (6, "b", "Disabled", at(1)), (7, "c", "Disabled", at(4)),
    ])
    store = usage_lines(spark, [{"upload_id": 1, "subscription_id": s, "date": D(2025, 1, d), "total_cost": 10 ** (d - 1)} for s in "ab" for d in range(1, 10)])
    got = {r["id"]: (r["stopped_at"], r["off_until"], int(r["running_cost"]), int(r["stopped_cost"])) for r in rows(enforcement_lag(desired, reports, store))}
    assert got == {
        1: (at(5), at(8), 11100, 11100000),
        4: (None, None, 0, 0),
        5: (at(2), None, 0, 111111100),
        6: (None, at(4), 0, 0),
    }


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_equals_a_walk_through_each_subscription(spark, folder, request):
    folder = request.getfixturevalue(folder)
    ledger = Ledger(spark, folder)
    desired, reports = _by_subscription(ledger.desired_states), _by_subscription(ledger.status_reports.drop("role_assignments"))
    spent = _by_subscription(ledger.usage.select("subscription_id", "date", "total_cost"))
    want = {}
    for sub, entries in desired.items():
        entries.sort(key=lambda r: r["id"])
        for i, row in enumerate(entries):
            if row["active"] or (i and not entries[i - 1]["active"]):
                continue
            start, until = row["time_created"], next((r["time_created"] for r in entries[i + 1:] if r["active"]), None)
            moments = sorted({start} | {r["received_at"] for r in reports[sub] if r["received_at"] > start})
            stopped = None
            for moment in moments:
                known = [r for r in reports[sub] if r["received_at"] <= moment]
                state = max(known, key=lambda r: r["report_id"])["state"] if known else None
                if (until is None or moment < until) and state not in (None, "Enabled", "PastDue"):
                    stopped = moment
                    break
            far = dt.date.max
            end = until.date() if until else far
            stop = stopped.date() if stopped else end
            cost = lambda after, upto: sum((r["total_cost"] for r in spent[sub] if after < r["date"] <= upto), Decimal(0))
            want[row["id"]] = (stopped, until, cost(start.date(), stop), cost(stop, end) if stopped else Decimal(0))
    got = {r["id"]: (r["stopped_at"], r["off_until"], r["running_cost"], r["stopped_cost"]) for r in rows(enforcement.enforcement_lag(spark, folder))}
    assert got == want
    assert want or folder.endswith("odd")


def _by_subscription(table):
    groups = defaultdict(list)
    for row in rows(table):
        groups[row["subscription_id"]].append(row)
    return groups
