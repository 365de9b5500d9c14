import datetime as dt
import json
from decimal import Decimal

from spendledger.operators import digest
from spendledger.plans import digest as jobs

MONEY = "decimal(28,15)"


def test_payloads_have_one_fixed_form(spark):
    at = dt.datetime(2026, 1, 2, 3, 4, 5, 999999)
    new = spark.createDataFrame(
        [("a", "Zoë / \"x\"", None, dt.date(2026, 1, 1), None, Decimal("-5"), Decimal("0.125"))],
        "subscription_id string, name string, status string, approved_from date, approved_to date, approved decimal(38,15), allocated decimal(38,15)")
    changes = spark.createDataFrame([("a", None, "N", "Enabled", "Disabled")], "subscription_id string, old_name string, new_name string, old_state string, new_state string")
    budget = spark.createDataFrame([("a", "N", None, [Decimal("1.005"), Decimal("-0.001")], [])],
                                   f"subscription_id string, name string, state string, approval_amounts array<{MONEY}>, allocation_amounts array<{MONEY}>")
    sent = spark.createDataFrame([("a", "N", 11, "b", at, None), ("a", "N", 2, "z", at, "7")],
                                 "subscription_id string, name string, id long, type string, time_created timestamp, extra_info string")
    finance = spark.createDataFrame([("a", None, 1, at, Decimal("1234567.895"))], f"subscription_id string, name string, id long, time_created timestamp, amount {MONEY}")
    got = {r["section"]: r["payload"] for r in digest.digest_payloads(new, changes, budget, sent, finance).collect()}
    time = '"2026-01-02T03:04:05Z"'
    assert got == {
        "new_subscriptions": '{"name":"Zoë / \\"x\\"","status":null,"approved_from":"2026-01-01","approved_to":null,"approved":"-5.00","allocated":"0.12"}',
        "status_changes": '{"old_name":null,"new_name":"N","old_state":"Enabled","new_state":"Disabled"}',
        "budget_changes": '{"name":"N","state":null,"approvals":["1.00","0.00"],"allocations":[]}',
        "notifications": f'{{"name":"N","emails_sent":[{{"type":"z","time_created":{time},"extra_info":"7"}},{{"type":"b","time_created":{time},"extra_info":null}}]}}',
        "finance": f'{{"name":null,"finance_entry":[{{"time_created":{time},"amount":"1234567.90"}}]}}',
    }


def test_sections_and_subscriptions_are_those_of_the_digest(spark, sf001):
    as_of = dt.datetime(2026, 3, 1)
    counted = {(r["section"], r["subscription_id"]): r["n"] for r in jobs.daily_digest(spark, sf001, as_of).collect()}
    payloads = {(r["section"], r["subscription_id"]): json.loads(r["payload"]) for r in jobs.digest_payloads(spark, sf001, as_of).collect()}
    assert payloads.keys() == counted.keys() and payloads
    lists = {"notifications": ["emails_sent"], "finance": ["finance_entry"], "budget_changes": ["approvals", "allocations"]}
    for key, payload in payloads.items():
        if key[0] in lists:
            assert sum(len(payload[name]) for name in lists[key[0]]) == counted[key]
