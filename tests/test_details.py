import datetime as dt

import pytest

from spendledger.operators import details
from spendledger.schemas import STATUS_REPORT

# Names, principals and addresses below are made up for the tests.


def role(name, who, mail=None, scope="/subscriptions/a"):
    return ("def", name, f"p-{who}", who, mail, scope)


def _reports(spark, rows):
    full = [(i + 1, 1, dt.datetime(2026, 1, 1) + dt.timedelta(hours=i), sub, name, state, roles)
            for i, (sub, name, state, roles) in enumerate(rows)]
    return spark.createDataFrame(full, STATUS_REPORT)


def _subs(spark, ids):
    return spark.createDataFrame([(i, False) for i in ids], "subscription_id string, abolished boolean")


def test_cleaning_reaches_role_fields(spark):
    rows = _reports(spark, [("a", "x\u0000y", "Enabled", [role("Own\u0000er", "Ann\u0000", "a@example.org")]), ("b", "n", "Enabled", None)])
    got = details.clean_status_reports(rows).orderBy("report_id").collect()
    assert got[0]["display_name"] == "xNULy"
    assert got[0]["role_assignments"][0]["role_name"] == "OwnNULer"
    assert got[0]["role_assignments"][0]["display_name"] == "AnnNUL"
    assert got[1]["role_assignments"] is None


def test_log_keeps_first_and_changed_reports(spark):
    r1 = [role("Contributor", "Ann", "ann@example.org")]
    rows = _reports(spark, [
        ("a", "n", "Enabled", r1), ("a", "n", "Enabled", r1), ("a", "n", "Disabled", r1),
        ("a", "n", "Disabled", None), ("a", "n", "Disabled", []), ("a", "n", "Disabled", []),
        ("b", "m", "Enabled", None),
    ])
    log = details.details_log(rows)
    assert sorted(r["report_id"] for r in log.collect()) == [1, 3, 4, 5, 7]
    assert details.detect_detail_changes(log, details.clean_status_reports(rows)).count() == 0
    early = details.details_log(rows.filter("report_id <= 3"))
    rest = details.detect_detail_changes(early, details.clean_status_reports(rows.filter("report_id > 3")))
    assert sorted(r["report_id"] for r in rest.collect()) == [4, 5, 7]


def test_role_changes_keep_order_and_repeats(spark):
    ann, bob = role("Contributor", "Ann", "ann@example.org"), role("Reader", "Bob", "bob@example.org")
    rows = _reports(spark, [("a", "n", "Enabled", [ann, bob]), ("a", "n", "Enabled", [ann, ann, bob, role("Reader", "Cy")]), ("a", "n", "Enabled", None)])
    got = {r["report_id"]: ([tuple(x) for x in r["added"]], [tuple(x) for x in r["removed"]]) for r in details.role_changes(details.details_log(rows)).collect()}
    assert got[2] == ([("Reader", "Cy", None)], [])
    assert got[3] == ([], [("Contributor", "Ann", "ann@example.org"), ("Contributor", "Ann", "ann@example.org"),
                           ("Reader", "Bob", "bob@example.org"), ("Reader", "Cy", None)])


def test_recipients_are_notifiable_mail_scoped_to_the_subscription(spark):
    roles = [
        role("Reader", "R", "r@example.org"),
        role("Contributor", "NoMail", None),
        role("Contributor", "Root", "root@example.org", scope="/"),
        role("Contributor", "One", "one@example.org", scope="/subscriptions/a/resourceGroups/x"),
        role("Contributor", "NoScope", "ns@example.org", scope=None),
        role("Contributor", "Two", "two@example.org", scope="/subscriptions/a"),
    ]
    got = details.notification_recipients(_subs(spark, ["a"]), _reports(spark, [("a", "n", "Enabled", roles)]), ["Contributor"]).collect()
    assert got[0]["recipients"] == ["one@example.org", "two@example.org"]


def test_current_names_only(spark):
    rows = _reports(spark, [("a", "old", "Enabled", []), ("a", "new", "Enabled", []), ("b", "same", "Enabled", []), ("c", "same", "Enabled", [])])
    names = spark.createDataFrame([("old",), ("same",)], "name string")
    got = sorted(tuple(r) for r in details.resolve_subscription_names(rows, names).collect())
    assert got == [("same", "b"), ("same", "c")]


def test_roster_order_and_hidden_service_identities(spark):
    roles = [role("Reader", "R"), role("Owner", "O2"), role("Custom", "C"), role("Owner", "svc-function-x"), role("Contributor", None), role("Owner", "O1")]
    got = [(r["position"], r["role_name"], r["display_name"]) for r in
           details.role_roster(_subs(spark, ["a"]), _reports(spark, [("a", "n", "Enabled", roles)])).orderBy("position").collect()]
    assert got == [(1, "Owner", "O2"), (2, "Owner", "O1"), (3, "Contributor", None), (4, "Reader", "R")]


def test_visibility(spark):
    rows = _reports(spark, [("a", "n", "Enabled", [role("Reader", "Ann", "ann@example.org")]), ("b", "m", "Enabled", [])])
    users = details.role_mail_users(rows)
    got = sorted(tuple(r) for r in details.visible_subscriptions(_subs(spark, ["a", "b"]), rows, users, ["boss@example.org"]).collect())
    assert got == [("ann@example.org", "a"), ("boss@example.org", "a"), ("boss@example.org", "b")]


@pytest.mark.parametrize("name", ["odd", "sf001"])
def test_role_changes_equal_a_loop_over_the_log(spark, request, name):
    folder = request.getfixturevalue(name)
    log = details.details_log(spark.read.parquet(f"{folder}/status_reports.parquet"))
    rows = sorted(log.collect(), key=lambda r: (r["subscription_id"], r["report_id"]))
    keys = lambda roles: [None if x is None else (x["role_name"], x["display_name"], x["mail"]) for x in (roles or [])]
    want, previous = {}, {}
    for r in rows:
        old = previous.get(r["subscription_id"])
        previous[r["subscription_id"]] = r
        if old is None:
            continue
        new_keys, old_keys = keys(r["role_assignments"]), keys(old["role_assignments"])
        added = [k for k in new_keys if k not in old_keys]
        removed = [k for k in old_keys if k not in new_keys]
        if added or removed:
            want[r["report_id"]] = (added, removed)
    got = {r["report_id"]: ([None if x is None else tuple(x) for x in r["added"]], [None if x is None else tuple(x) for x in r["removed"]])
           for r in details.role_changes(log).collect()}
    assert got == want
