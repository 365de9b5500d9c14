"""Positions, policy and alerts at every moment, against a plain replay that starts over each time."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal, getcontext
from statistics import median

import pyarrow.parquet as pq
import pytest

from spendledger.operators import usage as ops
from spendledger.plans import reports, usage
from spendledger.plans.ledger import Ledger
from spendledger.sources.store import Store

TABLES = ["subscriptions", "usage_uploads", "usage_lines", "status_reports", "desired_states", "persistence_log", "approvals", "allocations",
          "funding_lines", "recoveries", "notices"]
REQUIRED = ["id", "subscription_id", "date", "total_cost", "invoice_section"]
TOLERANCE = Decimal("0.001")


class Plain:
    """The tables of a folder as Python rows, and the usage store after each upload."""

    def __init__(self, folder):
        getcontext().prec = 60
        wanted = {"usage_lines": [*REQUIRED, "upload_id", "cost", "amortised_cost", "monthly_upload"]}
        for name in TABLES:
            rows = pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=wanted.get(name)).to_pylist()
            for row in rows:
                row.update({k: v.replace(tzinfo=None) for k, v in row.items() if isinstance(v, dt.datetime)})
            setattr(self, name, rows)
        lines = defaultdict(list)
        for row in self.usage_lines:
            if all(row[c] is not None for c in REQUIRED):
                lines[row["upload_id"]].append(row)
        self.uploads = sorted({u["upload_id"]: u for u in self.usage_uploads}.values(), key=lambda u: u["upload_id"])
        self.carried, self.applied, self.totals, store = {}, set(), [], []
        for upload in self.uploads:
            own = lines[upload["upload_id"]]
            self.carried[upload["upload_id"]] = {row["subscription_id"] for row in own}
            span = upload["start_date"], upload["end_date"]
            if upload["kind"] == "monthly":
                good = own and all(row["monthly_upload"] for row in own)
                span = (min(r["date"] for r in own), max(r["date"] for r in own)) if good else None
            if span:
                self.applied.add(upload["upload_id"])
                store = [row for row in store if not span[0] <= row["date"] <= span[1]] + own
            totals = {}
            for row in store:
                t = totals.setdefault(row["subscription_id"], [row["date"], row["date"], 0, 0, 0])
                t[0], t[1] = min(t[0], row["date"]), max(t[1], row["date"])
                for i, c in enumerate(("cost", "amortised_cost", "total_cost"), 2):
                    t[i] += row[c] or 0
            self.totals.append((upload, totals))
        self.store = store

    def spent(self, sub, keep):
        found = [totals for upload, totals in self.totals if keep(upload)]
        return found[-1].get(sub, [0] * 5)[4] if found else 0

    def position(self, sub, known, keep, clawbacks=True):
        """What a subscription has by the rows that are ``known`` and the uploads to ``keep``."""
        mine = lambda table: [r for r in table if r["subscription_id"] == sub and known(r.get("time_created") or r.get("received_at"))]
        ledger = lambda table: [r for r in mine(table) if clawbacks or r["ticket"] != "Expiry adjustment"]
        approvals, allocations = ledger(self.approvals), ledger(self.allocations)
        latest = lambda table, key: max(mine(table), key=lambda r: r[key], default=defaultdict(lambda: None))
        report = latest(self.status_reports, "report_id")
        return {
            "approved": sum(r["amount"] for r in approvals), "allocated": sum(r["amount"] for r in allocations), "total_cost": self.spent(sub, keep),
            "approved_from": min((r["date_from"] for r in approvals), default=None), "approved_to": max((r["date_to"] for r in approvals), default=None),
            "always_on": latest(self.persistence_log, "id")["always_on"], "name": report["display_name"] and report["display_name"].replace("\0", "NUL"),
            "status": report["state"], "desired": latest(self.desired_states, "id")["active"], "reason": latest(self.desired_states, "id")["reason"],
        }


def reason_of(p, today):
    expired = not p["always_on"] and (p["approved_to"] is None or p["approved_to"] <= today)
    over = not p["always_on"] and p["allocated"] + TOLERANCE < p["total_cost"]
    return expired, {(True, True): "OVER_BUDGET_AND_EXPIRED", (True, False): "EXPIRED", (False, True): "OVER_BUDGET"}.get((expired, over))


def decide(p, state, today):
    """One policy run over a position; ``state`` holds what the run decided before. Returns adjustments and the new desired state."""
    p = p | {"approved": p["approved"] + state["approved"], "allocated": p["allocated"] + state["allocated"]}
    expired, _ = reason_of(p, today)
    found = {}
    for ledger in ("approved", "allocated"):
        if expired and p[ledger] - p["total_cost"] >= TOLERANCE and (ledger == "allocated" or p["approved_to"]):
            found[ledger] = p["total_cost"] - p[ledger]
            state[ledger] += found[ledger]
            p[ledger] = p["total_cost"]
    _, reason = reason_of(p, today)
    wanted = (reason is None, reason)
    change = None if state["latest"] == wanted else wanted
    previous = state["latest"][1] if state["latest"] else None
    state["latest"] = wanted
    return found, change, previous


def fresh():
    return defaultdict(lambda: {"approved": 0, "allocated": 0, "latest": None})


@pytest.fixture(scope="module")
def plain(odd):
    return Plain(odd)


@pytest.fixture(scope="module")
def restated(sf001):
    """Tables with restatements of whole months that are applied."""
    return Plain(sf001)


def same(found, expected):
    found, expected = (sorted((tuple(r) for r in rows), key=repr) for rows in (found, expected))
    assert len(found) == len(expected) and [a for a, b in zip(found, expected) if a != b][:3] == [b for a, b in zip(found, expected) if a != b][:3]


def exact(value):
    """Money with all its decimal places, so that rows compare as text as well."""
    return None if value is None else Decimal(value).quantize(Decimal("1e-15"))


@pytest.mark.parametrize("tables, folder", [("plain", "odd"), ("restated", "sf001")])
def test_usage_totals_log(spark, request, tables, folder):
    expected, before = [], {}
    for upload, totals in request.getfixturevalue(tables).totals:
        for sub in before.keys() | totals.keys():
            if before.get(sub) != totals.get(sub):
                now = totals.get(sub)
                expected.append((upload["upload_id"], sub, *(now[:2] if now else (None, None)), *(map(exact, now[2:]) if now else (None,) * 3)))
        before = totals
    same(usage.usage_totals_log(spark, request.getfixturevalue(folder)).collect(), expected)


def batches_of(plain):
    batches = defaultdict(list)
    for report in plain.status_reports:
        batches[report["batch_id"]].append(report)
    return [(batch, max(r["received_at"] for r in rows), rows) for batch, rows in sorted(batches.items())]


def test_true_up_recoveries(spark, odd, plain):
    charged, closed, spend, expected = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal), []
    for row in plain.recoveries:
        charged[row["finance_id"]] += row["amount"]
        closed[row["subscription_id"], row["month"]] += row["amount"]
    for row in plain.store:
        spend[row["subscription_id"], row["date"].replace(day=1)] += row["total_cost"]
    for (sub, month), amount in sorted(closed.items(), key=lambda x: x[0][1]):
        left = spend[sub, month] - amount
        if not left:
            continue
        for line in sorted((f for f in plain.funding_lines if f["subscription_id"] == sub), key=lambda f: (f["priority"], f["id"])):
            if line["date_from"] <= month <= line["date_to"]:
                part = min(line["amount"] - charged[line["id"]], left)
                left -= part
                charged[line["id"]] += part
                if part:
                    expected.append((line["id"], sub, month, line["finance_code"], exact(part)))
    same(reports.true_up_recoveries(spark, odd).collect(), expected)


def test_spend_spikes(spark, odd, plain):
    days, expected = defaultdict(lambda: defaultdict(Decimal)), []
    for row in plain.store:
        days[row["subscription_id"]][row["date"]] += row["total_cost"]
    for sub, spent in days.items():
        dates = sorted(spent)
        for i in range(5, len(dates)):
            usual = median(spent[d] for d in dates[i - 5 : i])
            if spent[dates[i]] > 0 and spent[dates[i]] > 2 * usual:
                expected.append((sub, dates[i], exact(spent[dates[i]]), exact(usual), exact(spent[dates[i]] - usual)))
    assert expected
    same(usage.spend_spikes(spark, odd, window=5, factor=2).collect(), expected)


def test_double_counted_usage(spark, odd, plain):
    copies = defaultdict(list)
    for row in plain.store:
        copies[row["subscription_id"], row["date"], row["id"]].append((row["upload_id"], row["total_cost"]))
    expected = [(*key, len(rows), len({u for u, _ in rows}), exact(sum(c for _, c in rows)), exact(max(rows)[1]), exact(sum(c for _, c in rows) - max(rows)[1]))
                for key, rows in copies.items() if len(rows) > 1]
    assert expected
    same(usage.audit_double_counted_usage(spark, odd).collect(), expected)


def test_withdrawn_uploads(spark, sf001, restated, tmp_path):
    """A restatement is withdrawn, and later ingests leave it out."""
    withdrawn = max(u["upload_id"] for u in restated.uploads if u["kind"] == "monthly" and u["upload_id"] in restated.applied)
    uploads, lines = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("usage_uploads", "usage_lines"))
    columns = ["upload_id", "subscription_id", "date", "id", "total_cost"]
    after = Counter(tuple(r) for r in ops.usage_store(uploads.filter(f"upload_id != {withdrawn}"), lines.filter(f"upload_id != {withdrawn}")).select(columns).collect())
    before = Counter(tuple(row[c] for c in columns) for row in restated.store)
    days = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for place, rows in ((0, before - after), (1, after - before)):
        for row, n in rows.items():
            days[row[1], row[2]][place] += n
    for place, rows in ((2, before), (3, after)):
        for row, n in rows.items():
            if (row[1], row[2]) in days:
                days[row[1], row[2]][place] += n * row[4]
    store = Store(spark, root=str(tmp_path / "store"))
    assert days
    same(usage.withdraw_upload(spark, sf001, withdrawn, store).collect(), [(*key, *v[:2], exact(v[2]), exact(v[3])) for key, v in days.items()])
    assert Counter(tuple(r) for r in store.read("usage").select(columns).collect()) == after
    assert usage.without_withdrawn(Ledger(spark, sf001), store).usage.count() == sum(after.values())
