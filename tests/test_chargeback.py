import random
from decimal import Decimal

from spendledger.operators import chargeback
from tests.builders import D, funding, recoveries, usage_lines


def _store(spark, rows):
    return usage_lines(spark, [{"upload_id": 1, "subscription_id": s, "date": d, "total_cost": c} for s, d, c in rows])


def _charges(df):
    return {r["finance_id"]: float(r["amount"]) for r in df.collect()}


def test_spend_is_capped_by_the_line(spark):
    store = _store(spark, [("a", D(2024, 1, 5), 1), ("a", D(2024, 1, 6), 1)])
    lines = funding(spark, [(1, "a", D(2024, 1, 1), D(2024, 12, 31), 1.5, 100)])
    assert _charges(chargeback.charge_month(store, lines, recoveries(spark, []), D(2024, 1, 1))) == {1: 1.5}


def test_lines_not_yet_started_get_nothing(spark):
    store = _store(spark, [("a", D(2024, 1, 5), 3)])
    lines = funding(spark, [
        (1, "a", D(2024, 1, 1), D(2024, 12, 31), 1, 100),
        (2, "a", D(2024, 1, 1), D(2024, 12, 31), 1, 100),
        (3, "a", D(2024, 2, 1), D(2024, 12, 31), 1, 100),
    ])
    assert _charges(chargeback.charge_month(store, lines, recoveries(spark, []), D(2024, 1, 1))) == {1: 1.0, 2: 1.0}


def test_only_funded_subscriptions_are_charged(spark):
    store = _store(spark, [("a", D(2024, 1, 5), 1), ("b", D(2024, 1, 5), 2)])
    lines = funding(spark, [(1, "b", D(2024, 1, 1), D(2024, 12, 31), 2, 100)])
    assert _charges(chargeback.charge_month(store, lines, recoveries(spark, []), D(2024, 1, 1))) == {1: 2.0}


def test_lower_priority_pays_first(spark):
    store = _store(spark, [("a", D(2024, 1, 5), 3)])
    lines = funding(spark, [(1, "a", D(2024, 1, 1), D(2024, 12, 31), 2, 100), (2, "a", D(2024, 1, 1), D(2024, 12, 31), 2, 99)])
    assert _charges(chargeback.charge_month(store, lines, recoveries(spark, []), D(2024, 1, 1))) == {1: 1.0, 2: 2.0}


def test_credits_and_cut_caps_give_negative_charges(spark):
    m = D(2024, 1, 1)
    store = _store(spark, [("a", D(2024, 1, 5), -5), ("b", D(2024, 1, 5), 8)])
    lines = funding(spark, [
        (1, "a", m, D(2024, 12, 31), 10, 1), (2, "a", m, D(2024, 12, 31), 10, 2),
        (3, "b", m, D(2024, 12, 31), 0, 1), (4, "b", m, D(2024, 12, 31), 20, 2),
        (5, "c", m, D(2024, 12, 31), 10, 1),
    ])
    # Line 3 had a cap of 0 but was charged 2 earlier, so 2 is owed back.
    earlier = recoveries(spark, [(1, 3, "b", D(2023, 12, 1), 2)])
    got = _charges(chargeback.charge_month(store, lines, earlier, m))
    assert got == {1: -5.0, 2: 0.0, 3: -2.0, 4: 10.0, 5: 0.0}


def test_run_check():
    assert not chargeback.run_is_valid(None, D(2001, 6, 1), D(2001, 6, 1), D(2001, 6, 1))
    assert not chargeback.run_is_valid(None, D(2001, 7, 1), D(2001, 7, 1), D(2001, 6, 1))
    assert chargeback.run_is_valid(None, D(2001, 5, 1), D(2001, 5, 1), D(2001, 6, 1))
    assert not chargeback.run_is_valid(D(2001, 1, 1), D(2001, 3, 1), D(2001, 3, 1), D(2001, 6, 1))
    assert chargeback.run_is_valid(D(2001, 1, 1), D(2001, 2, 1), D(2001, 3, 1), D(2001, 6, 1))
    assert not chargeback.run_is_valid(None, D(2001, 3, 1), D(2001, 2, 1), D(2001, 6, 1))


def _walk(remaining, spend):
    charged, out = Decimal(0), []
    for r in remaining:
        charge = min(r, spend - charged)
        out.append(charge)
        charged += charge
    return out


def test_window_form_equals_the_recurrence(spark):
    rng = random.Random(7)
    m = D(2024, 3, 1)
    line_rows, store_rows, expected = [], [], {}
    next_id = 1
    for s in range(60):
        sub = f"s{s}"
        n = rng.randint(1, 6)
        caps = [Decimal(rng.randint(-300, 900)) / 100 for _ in range(n)]
        prios = [rng.choice([1, 2, 2, 3]) for _ in range(n)]
        ids = list(range(next_id, next_id + n))
        next_id += n
        for i, c, p in zip(ids, caps, prios):
            line_rows.append((i, sub, D(2024, 1, 1), D(2024, 12, 31), float(c), p))
        spend = Decimal(rng.randint(-500, 3000)) / 100 if rng.random() > 0.1 else Decimal(0)
        if spend:
            store_rows.append((sub, D(2024, 3, rng.randint(1, 31)), float(spend)))
        order = sorted(zip(prios, ids, caps))
        for (p, i, c), charge in zip(order, _walk([c for _, _, c in order], spend)):
            expected[i] = float(charge)
    got = _charges(chargeback.charge_month(_store(spark, store_rows), funding(spark, line_rows), recoveries(spark, []), m))
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in expected)


def test_months_carry_caps_forward(spark):
    store = _store(spark, [("a", D(2024, 1, 5), 1), ("a", D(2024, 2, 5), 2)])
    lines = funding(spark, [(1, "a", D(2024, 1, 1), D(2024, 2, 29), 2, 1)])
    charged = recoveries(spark, []).select("finance_id", "amount")
    out = []
    for month in chargeback.month_run(D(2024, 1, 1), D(2024, 2, 1)):
        charges = chargeback.charge_month(store, lines, charged, month)
        out.extend((r["month"], float(r["amount"])) for r in charges.collect())
        charged = charged.unionByName(charges.select("finance_id", "amount"))
    assert out == [(D(2024, 1, 1), 1.0), (D(2024, 2, 1), 1.0)]


def test_closing_a_run_equals_month_by_month_walks(spark, sf001):
    from collections import defaultdict

    from spendledger.plans import reports
    from spendledger.plans.ledger import Ledger

    months = [D(2026, 1, 1), D(2026, 2, 1), D(2026, 3, 1)]
    got = {(r["finance_id"], r["month"]): r["amount"] for r in reports.close_recovery_months(spark, sf001).collect()}
    ledger = Ledger(spark, sf001)
    spend = defaultdict(Decimal)
    for r in ledger.usage.select("subscription_id", "date", "total_cost").collect():
        spend[(r["subscription_id"], r["date"].replace(day=1))] += r["total_cost"]
    charged = defaultdict(Decimal)
    for r in ledger.recoveries.collect():
        charged[r["finance_id"]] += r["amount"]
    lines = [r.asDict() for r in ledger.funding_lines.filter("subscription_id IS NOT NULL").collect()]
    want = {}
    for m in months:
        by_sub = defaultdict(list)
        for line in lines:
            if line["date_from"] <= m <= line["date_to"]:
                by_sub[line["subscription_id"]].append(line)
        for sub, active in by_sub.items():
            active.sort(key=lambda x: (x["priority"], x["id"]))
            charges = _walk([x["amount"] - charged[x["id"]] for x in active], spend[(sub, m)])
            for line, charge in zip(active, charges):
                want[(line["id"], m)] = charge
        for (line_id, month), charge in list(want.items()):
            if month == m:
                charged[line_id] += charge
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < Decimal("1e-12") for k in want)
