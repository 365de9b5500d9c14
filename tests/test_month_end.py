import datetime as dt
from collections import defaultdict
from decimal import Decimal

from spendledger.plans import reports
from spendledger.plans.ledger import Ledger
from spendledger.sources.store import Store
from tests.plain_replay import rows

AS_OF = dt.datetime(2026, 4, 1)


def test_everything_outstanding_is_posted_once(spark, sf0001):
    out = Store(spark, job="month-end-test")
    got = {(r["finance_code"], r["month"]): (r["charges"], r["amount"]) for r in rows(reports.month_end_run(spark, sf0001, store=out))}
    before = {r["id"]: r for r in rows(Ledger(spark, sf0001).recoveries)}
    after = {r["id"]: r for r in rows(out.read("recoveries"))}
    assert before.keys() <= after.keys() and all(r["date_recovered"] for r in after.values())
    posted = defaultdict(lambda: [0, Decimal(0)])
    for key, row in after.items():
        if key in before and before[key]["date_recovered"]:
            assert row == {**before[key], "month": row["month"]}
            continue
        assert row["date_recovered"] == AS_OF
        posted[row["finance_code"], row["month"]][0] += 1
        posted[row["finance_code"], row["month"]][1] += row["amount"]
    assert got == {key: tuple(sums) for key, sums in posted.items()} and got
    assert sorted(after.keys() - before.keys()) == list(range(max(before) + 1, max(after) + 1))
    assert [r["month"].month for r in out.read("cost_recovery_log").orderBy("month").collect()] == [1, 2, 3]


def test_charges_see_what_corrections_took_from_the_caps(spark, sf0001):
    out = Store(spark, job="month-end-test")
    reports.month_end_run(spark, sf0001, store=out).collect()
    ledger = Ledger(spark, sf0001)
    last_known = ledger.recoveries.agg({"month": "max"}).first()[0]
    added = rows(out.read("recoveries").join(ledger.recoveries.select("id"), "id", "left_anti"))
    corrections = {(r["finance_id"], r["month"]): r["amount"] for r in added if r["month"] <= last_known}
    assert corrections == {(r["finance_id"], r["month"]): r["amount"] for r in rows(reports.true_up_recoveries(spark, sf0001))}
    charged = defaultdict(Decimal)
    for r in rows(out.read("recoveries")):
        charged[r["finance_id"]] += r["amount"]
    # A line charged anew is never charged beyond its amount.
    caps = {r["id"]: r["amount"] for r in rows(ledger.funding_lines)}
    assert all(charged[r["finance_id"]] <= caps[r["finance_id"]] for r in added if r["month"] > last_known)


def test_a_run_out_of_sequence_writes_nothing(spark, sf0001):
    out = Store(spark, job="month-end-test")
    assert reports.month_end_run(spark, sf0001, first=dt.date(2026, 2, 1), store=out).collect() == []
    assert not out.exists("recoveries") and not out.exists("cost_recovery_log")
