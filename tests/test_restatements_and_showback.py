from collections import defaultdict
from decimal import Decimal

import pytest

from spendledger.operators import spend
from spendledger.operators.usage import applied_uploads, restated_resources
from spendledger.plans import usage
from spendledger.plans.ledger import Ledger
from tests.builders import D, uploads, usage_lines
from tests.plain_replay import replay, rows


def test_restatement_names_the_resources_that_changed(spark):
    month = D(2025, 1, 1)
    line = lambda upload, day, resource, cost, **more: {
        "upload_id": upload, "subscription_id": "a", "date": D(2025, 1, day), "resource_id": resource, "total_cost": cost, **more}
    lines = usage_lines(spark, [
        line(1, 1, "/VM", 5), line(1, 2, "/vm", 5), line(1, 2, "/disk", 1), line(1, 2, None, 2), line(1, 9, "/vm", 100),
        line(2, 1, "/vm", 7, monthly_upload=month), line(2, 2, "/disk", 1, monthly_upload=month), line(2, 2, "/disk ", 1, monthly_upload=month),
        line(3, 1, "/vm", 50),  # not marked as monthly: the upload is skipped
    ])
    ups = uploads(spark, [(1, "regular", D(2025, 1, 1), D(2025, 1, 9)), (2, "monthly", month, month), (2, "monthly", month, month), (3, "monthly", month, month)])
    got = {r["resource_id"]: (r["upload_id"], r["old_cost"], r["new_cost"], r["change"]) for r in rows(restated_resources(applied_uploads(ups, lines), lines))}
    assert got == {"/vm": (2, 10, 7, -3), "/disk ": (2, 0, 1, 1), None: (2, 2, 0, -2)}


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_restatements_equal_a_plain_replay(spark, folder, request):
    folder = request.getfixturevalue(folder)
    ledger = Ledger(spark, folder)
    want = {}

    def restated(upload, deleted, added):
        if upload["kind"] != "monthly":
            return
        sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
        for side, lines in enumerate((deleted, added)):
            for r in lines:
                sums[upload["upload_id"], r["subscription_id"], r["resource_id"] and r["resource_id"].lower()][side] += r["total_cost"]
        want.update({key: tuple(costs) for key, costs in sums.items() if costs[0] != costs[1]})

    replay(rows(ledger.usage_uploads), rows(ledger.usage_lines), restated)
    got = {(r["upload_id"], r["subscription_id"], r["resource_id"]): (r["old_cost"], r["new_cost"]) for r in rows(usage.explain_restatements(spark, folder))}
    assert got == want
    assert want or folder.endswith("odd")


def test_untagged_spend_is_shared_by_own_spend(spark):
    day = D(2025, 1, 5)
    store = spark.createDataFrame([
        ("a", day, {" Project": " Red "}, Decimal(30)), ("a", day, {"project": "blue", "PROJECT": None}, Decimal(10)),
        ("a", day, {"project": "credit"}, Decimal(-5)), ("a", day, {"project": "  "}, Decimal(6)), ("a", day, None, Decimal(2)),
        ("a", day, {"PROJECT": "red", "project": "zinc"}, Decimal(0)),
        ("b", day, {"owner": "x"}, Decimal(4)), ("b", day, {"project": "idle"}, Decimal(0)),
    ], "subscription_id string, date date, tags map<string, string>, total_cost decimal(28,15)")
    got = {(r["subscription_id"], r["project"]): (float(r["own_cost"]), r["shared_cost"]) for r in rows(spend.showback_by_tag(store, "project"))}
    assert got == {("a", "red"): (30, 6), ("a", "blue"): (10, 2), ("a", "credit"): (-5, 0), ("b", "idle"): (0, 0), ("b", None): (0, 4)}


def test_showback_adds_up_to_the_spend(spark, odd):
    month = defaultdict(float)
    for r in rows(Ledger(spark, odd).usage.select("subscription_id", "month", "total_cost")):
        month[r["subscription_id"], r["month"]] += float(r["total_cost"])
    shown = defaultdict(float)
    for r in rows(usage.showback_by_tag(spark, odd)):
        shown[r["subscription_id"], r["month"]] += float(r["own_cost"]) + r["shared_cost"]
    assert shown == pytest.approx(month)
