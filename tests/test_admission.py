import datetime as dt
import random

import pytest
from decimal import Decimal


from spendledger.operators import admission
from tests.builders import D, funding, money, recoveries, summary_rows

REQUEST_SCHEMA = (
    "seq long, kind string, subscription_id string, ticket string, amount decimal(28,15), currency string, "
    "date_from date, date_to date, allocate boolean, force boolean, always_on boolean, finance_id long, "
    "finance_code string, priority int, admin string, received_at timestamp"
)


def _requests(spark, rows):
    full = []
    for r in rows:
        full.append((
            r["seq"], r["kind"], r["subscription_id"], r.get("ticket", f"T{r['seq']}"), money(r.get("amount")),
            r.get("currency", "GBP"), r.get("date_from"), r.get("date_to"), r.get("allocate"), r.get("force"),
            r.get("always_on"), r.get("finance_id"), r.get("finance_code", "FC"), r.get("priority", 100), "admin",
            r.get("received_at", dt.datetime(2026, 3, 1, 12)),
        ))
    return spark.createDataFrame(full, REQUEST_SCHEMA)


def _verdicts(spark, requests, summary):
    rows = admission.budget_verdicts(_requests(spark, requests), summary_rows(spark, summary)).collect()
    return {r["seq"]: (r["accepted"], r["reject_code"]) for r in rows}


def test_approve_then_return_with_allocation(spark):
    summary = [{"subscription_id": "a"}]
    period = {"date_from": D(2026, 3, 1), "date_to": D(2026, 12, 31)}
    got = _verdicts(spark, [
        {"seq": 1, "kind": "approval", "subscription_id": "a", "amount": 100, "allocate": True, **period},
        {"seq": 2, "kind": "approval", "subscription_id": "a", "amount": -100, "allocate": True, **period},
    ], summary)
    assert got == {1: (True, None), 2: (True, None)}


def test_allocation_above_approved_is_refused(spark):
    summary = [{"subscription_id": "a", "approved": 100, "approvals": 1, "approved_from": D(2026, 1, 1), "approved_to": D(2026, 12, 31)}]
    got = _verdicts(spark, [{"seq": 1, "kind": "allocation", "subscription_id": "a", "amount": 200}], summary)
    assert got == {1: (False, 5)}


def test_rejected_requests_do_not_count(spark):
    summary = [{"subscription_id": "a", "approved": 100, "approvals": 1, "approved_from": D(2026, 1, 1), "approved_to": D(2026, 12, 31)}]
    got = _verdicts(spark, [
        {"seq": 1, "kind": "allocation", "subscription_id": "a", "amount": 500},
        {"seq": 2, "kind": "allocation", "subscription_id": "a", "amount": 60},
        {"seq": 3, "kind": "allocation", "subscription_id": "a", "amount": 60},
        {"seq": 4, "kind": "allocation", "subscription_id": "nobody", "amount": 1},
        {"seq": 5, "kind": "allocation", "subscription_id": "a", "amount": 0},
        {"seq": 6, "kind": "allocation", "subscription_id": "a", "amount": 10, "currency": "EUR"},
        {"seq": 7, "kind": "allocation", "subscription_id": "a", "amount": 10, "currency": None},
    ], summary)
    assert got == {1: (False, 5), 2: (True, None), 3: (False, 5), 4: (False, 1), 5: (False, 4), 6: (False, 3), 7: (True, None)}


TOL = Decimal("0.001")


def _simulate(requests, summary):
    """Requests applied one at a time, as a plain loop."""
    state = {s["subscription_id"]: dict(
        approved=Decimal(str(s.get("approved", 0))), allocated=Decimal(str(s.get("allocated", 0))),
        frm=s.get("approved_from"), to=s.get("approved_to"), has=s.get("approvals", 0) > 0,
        spent=Decimal(str(s.get("total_cost", 0))), always_on=bool(s.get("always_on")), abolished=s.get("abolished", False),
    ) for s in summary}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        st = state.get(r["subscription_id"])
        amount = Decimal(str(r["amount"]))
        force, allocate = bool(r.get("force")), bool(r.get("allocate"))
        as_of = r.get("received_at", dt.datetime(2026, 3, 1, 12)).date()
        code = None
        if r["kind"] == "approval":
            f, t = r["date_from"], r["date_to"]
            if st is None:
                code = 1
            elif st["abolished"] and not force:
                code = 2
            elif t is None or t < as_of:
                code = 3
            elif f is None or f > t:
                code = 4
            elif r.get("currency", "GBP") != "GBP":
                code = 5
            elif amount >= 0:
                if not force and f < as_of - dt.timedelta(days=30):
                    code = 6
                elif st["has"] and t < st["to"]:
                    code = 7
                elif st["has"] and f > st["to"]:
                    code = 8
            else:
                size = -amount
                if not st["has"]:
                    code = 9
                elif (f, t) != (st["frm"], st["to"]):
                    code = 10
                elif st["approved"] - st["spent"] < size:
                    code = 11
                elif st["approved"] - st["allocated"] + (size if allocate else 0) < size:
                    code = 12
            if code is None:
                st["approved"] += amount
                st["frm"] = f if st["frm"] is None else min(st["frm"], f)
                st["to"] = t if st["to"] is None else max(st["to"], t)
                st["has"] = True
                if allocate:
                    st["allocated"] += amount
        else:
            cur = r.get("currency", "GBP")
            if st is None:
                code = 1
            elif not st["has"]:
                code = 2
            elif cur is not None and cur != "GBP":
                code = 3
            elif amount == 0:
                code = 4
            elif amount > 0 and amount > st["approved"] - st["allocated"]:
                code = 5
            elif amount < 0 and -amount > st["allocated"] - st["spent"]:
                code = 6
            if code is None:
                st["allocated"] += amount
        if code is None and not st["always_on"] and (st["to"] is None or st["to"] <= as_of):
            if st["approved"] - st["spent"] >= TOL and st["frm"] is not None:
                st["approved"] = st["spent"]
            if st["allocated"] - st["spent"] >= TOL:
                st["allocated"] = st["spent"]
        out[r["seq"]] = (code is None, code)
    return out


def test_fold_equals_one_at_a_time(spark):
    rng = random.Random(11)
    summary, requests = [], []
    for s in range(25):
        has = rng.random() < 0.7
        frm = D(2026, 1, 1) + dt.timedelta(days=rng.randint(-60, 30))
        to = frm + dt.timedelta(days=rng.randint(10, 400))
        approved = rng.randint(0, 2000)
        summary.append({
            "subscription_id": f"s{s}", "abolished": rng.random() < 0.1, "always_on": rng.random() < 0.2,
            "approved": approved if has else 0, "allocated": rng.randint(0, approved) if has else 0,
            "approved_from": frm if has else None, "approved_to": to if has else None, "approvals": 1 if has else 0,
            "total_cost": rng.randint(0, 1500),
        })
    seq = 0
    for _ in range(400):
        seq += 1
        sub = f"s{rng.randint(0, 27)}"
        at = dt.datetime(2026, 3, 1, 9) + dt.timedelta(hours=seq)
        if rng.random() < 0.5:
            frm = D(2026, 3, 1) + dt.timedelta(days=rng.randint(-45, 60))
            requests.append({
                "seq": seq, "kind": "approval", "subscription_id": sub, "amount": rng.choice([rng.randint(-300, 900), 0]),
                "date_from": frm, "date_to": frm + dt.timedelta(days=rng.randint(-5, 300)), "allocate": rng.random() < 0.5,
                "force": rng.random() < 0.2, "currency": rng.choice(["GBP", "GBP", "GBP", "USD"]), "received_at": at,
            })
        else:
            requests.append({
                "seq": seq, "kind": "allocation", "subscription_id": sub, "amount": rng.randint(-400, 600),
                "currency": rng.choice(["GBP", None, "GBP", "EUR"]), "received_at": at,
            })
    assert _verdicts(spark, requests, summary) == _simulate(requests, summary)


def _fold(spark, requests, lines, charges):
    verdicts, after = admission.fold_finance_changes(_requests(spark, requests), funding(spark, lines), recoveries(spark, charges))
    v = {r["seq"]: (r["accepted"], r["reject_code"]) for r in verdicts.collect()}
    creates = admission.finance_create_verdicts(_requests(spark, requests), recoveries(spark, charges))
    v.update({r["seq"]: (r["accepted"], r["reject_code"]) for r in creates.collect()})
    return v, {r["id"]: (r["subscription_id"], r["date_from"], r["date_to"], float(r["amount"]), r["last_seq"]) for r in after.collect()}


def test_create_widens_to_whole_months(spark):
    v = admission.finance_create_verdicts(
        _requests(spark, [{"seq": 1, "kind": "finance_create", "subscription_id": "a", "amount": 0,
                           "date_from": D(2024, 7, 19), "date_to": D(2024, 7, 23)}]),
        recoveries(spark, []),
    ).collect()[0]
    assert (v["accepted"], v["date_from"], v["date_to"]) == (True, D(2024, 7, 1), D(2024, 7, 31))


def test_finance_changes_fold_in_order(spark):
    lines = [(1, "a", D(2024, 1, 1), D(2024, 12, 31), 100, 1), (2, "b", D(2025, 1, 1), D(2025, 12, 31), 50, 1)]
    charges = [(1, 1, "a", D(2024, 6, 1), 0)]
    requests = [
        {"seq": 1, "kind": "finance_update", "subscription_id": "a", "finance_id": 1, "amount": 80,
         "date_from": D(2024, 1, 1), "date_to": D(2024, 12, 31)},
        {"seq": 2, "kind": "finance_update", "subscription_id": "a", "finance_id": 1, "amount": 80,
         "date_from": D(2024, 7, 1), "date_to": D(2024, 12, 31)},
        {"seq": 3, "kind": "finance_delete", "subscription_id": "a", "finance_id": 1},
        {"seq": 4, "kind": "finance_delete", "subscription_id": "a", "finance_id": 2},
        {"seq": 5, "kind": "finance_delete", "subscription_id": "b", "finance_id": 2},
        {"seq": 6, "kind": "finance_update", "subscription_id": "b", "finance_id": 2, "amount": 5,
         "date_from": D(2025, 1, 1), "date_to": D(2025, 12, 31)},
        {"seq": 7, "kind": "finance_create", "subscription_id": "c", "amount": 10,
         "date_from": D(2025, 3, 3), "date_to": D(2025, 4, 4)},
        {"seq": 8, "kind": "finance_update", "subscription_id": "c", "finance_id": 3, "amount": 20,
         "date_from": D(2025, 3, 1), "date_to": D(2025, 6, 30)},
        {"seq": 9, "kind": "finance_update", "subscription_id": "a", "finance_id": 1, "amount": -1,
         "date_from": D(2024, 1, 1), "date_to": D(2024, 12, 31)},
        {"seq": 10, "kind": "finance_create", "subscription_id": "d", "amount": 1,
         "date_from": D(2025, 5, 3), "date_to": D(2025, 5, 4)},
    ]
    verdicts, after = _fold(spark, requests, lines, charges)
    assert verdicts == {
        1: (True, None), 2: (False, 5), 3: (False, 3), 4: (False, 2), 5: (True, None), 6: (False, 3),
        7: (True, None), 8: (True, None), 9: (False, 2), 10: (True, None),
    }
    assert after == {
        1: ("a", D(2024, 1, 1), D(2024, 12, 31), 80.0, 1),
        3: ("c", D(2025, 3, 1), D(2025, 6, 30), 20.0, 8),
        4: ("d", D(2025, 5, 1), D(2025, 5, 31), 1.0, 10),
    }


def test_history_holds_before_images(spark):
    lines = [(1, "a", D(2024, 1, 1), D(2024, 12, 31), 100, 1)]
    requests = [
        {"seq": 1, "kind": "finance_update", "subscription_id": "a", "finance_id": 1, "amount": 80,
         "date_from": D(2024, 1, 1), "date_to": D(2024, 12, 31)},
        {"seq": 2, "kind": "finance_delete", "subscription_id": "a", "finance_id": 1},
    ]
    verdicts, _ = admission.fold_finance_changes(_requests(spark, requests), funding(spark, lines), recoveries(spark, []))
    history = {r["seq"]: float(r["amount"]) for r in admission.finance_history(verdicts).collect()}
    assert history == {1: 100.0, 2: 80.0}


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_fold_equals_one_at_a_time_on_stored_requests(spark, request, name):
    from spendledger.plans.ledger import Ledger

    ledger = Ledger(spark, request.getfixturevalue(name))
    summary = [
        {**r.asDict(), "always_on": bool(r["always_on"]), "approvals": r["approvals"]}
        for r in ledger.summary_counted.select(
            "subscription_id", "abolished", "always_on", "approved", "allocated", "approved_from", "approved_to",
            "approvals", "total_cost",
        ).collect()
    ]
    requests = [r.asDict() for r in ledger.ledger_requests.filter("kind IN ('approval', 'allocation')").collect()]
    got = {r["seq"]: (r["accepted"], r["reject_code"]) for r in
           admission.budget_verdicts(ledger.ledger_requests, ledger.summary_counted).collect()}
    assert got == _simulate(requests, summary)


def _lt(a, b):
    return a is not None and b is not None and a < b


def _le(a, b):
    return a is not None and b is not None and a <= b


def _simulate_finance(requests, lines, recoveries):
    """Funding-line requests applied one at a time, with SQL's null comparisons."""
    closed = max((r["month"] for r in recoveries), default=None)
    last_month = {}
    for r in sorted(recoveries, key=lambda r: r["id"]):
        last_month[r["subscription_id"]] = r["month"]
    charged = {r["finance_id"] for r in recoveries}
    fields = ("subscription_id", "date_from", "date_to", "amount", "ticket", "priority", "finance_code")
    state = {r["id"]: {**{f: r[f] for f in fields}, "last_seq": None} for r in lines}
    top = max(state, default=0)
    verdicts = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        code = None
        if r["kind"] == "finance_create":
            start = r["date_from"].replace(day=1)
            end = (r["date_to"].replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
            last = last_month.get(r["subscription_id"])
            if start > end:
                code = 1
            elif _lt(r["amount"], 0):
                code = 2
            elif last is not None and start <= last:
                code = 3
            if code is None:
                top += 1
                state[top] = {**{f: r[f] for f in fields}, "date_from": start, "date_to": end, "last_seq": r["seq"]}
        elif r["kind"] == "finance_update":
            line = state.get(r["finance_id"])
            if _le(r["date_to"], r["date_from"]):
                code = 1
            elif _lt(r["amount"], 0):
                code = 2
            elif line is None:
                code = 3
            elif r["subscription_id"] != line["subscription_id"]:
                code = 4
            elif closed is not None and r["date_from"] != line["date_from"] and _le(line["date_from"], closed):
                code = 5
            elif closed is not None and r["date_from"] != line["date_from"] and _le(r["date_from"], closed):
                code = 6
            elif closed is not None and r["date_to"] != line["date_to"] and _le(r["date_to"], closed):
                code = 7
            elif closed is not None and r["date_to"] != line["date_to"] and _le(line["date_to"], closed):
                code = 8
            if code is None:
                line.update({f: r[f] for f in fields})
                line["last_seq"] = r["seq"]
        elif r["kind"] == "finance_delete":
            line = state.get(r["finance_id"])
            if line is None:
                code = 1
            elif line["subscription_id"] is None or r["subscription_id"] != line["subscription_id"]:
                code = 2
            elif r["finance_id"] in charged:
                code = 3
            if code is None:
                del state[r["finance_id"]]
        else:
            continue
        verdicts[r["seq"]] = (code is None, code)
    return verdicts, {k: (v["subscription_id"], v["date_from"], v["date_to"], v["amount"], v["last_seq"]) for k, v in state.items()}


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_finance_fold_equals_one_at_a_time_on_stored_requests(spark, request, name):
    from spendledger.plans import admission as jobs
    from spendledger.plans.ledger import Ledger

    folder = request.getfixturevalue(name)
    ledger = Ledger(spark, folder)
    want_verdicts, want_lines = _simulate_finance(
        [r.asDict() for r in ledger.ledger_requests.collect()],
        [r.asDict() for r in ledger.funding_lines.collect()],
        [r.asDict() for r in ledger.recoveries.collect()],
    )
    got_verdicts = {r["seq"]: (r["accepted"], r["reject_code"]) for r in jobs.admit_finance_changes(spark, folder).collect()}
    assert got_verdicts == want_verdicts
    got_lines = {r["id"]: (r["subscription_id"], r["date_from"], r["date_to"], r["amount"], r["last_seq"])
                 for r in jobs.apply_finance_changes(spark, folder).collect()}
    assert got_lines == want_lines
