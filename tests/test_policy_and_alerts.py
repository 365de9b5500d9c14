import datetime as dt

from pyspark.sql import functions as F
from spendledger.operators import policy
from tests.builders import D, notices, summary_rows

T = D(2026, 4, 1)


def _reasons(spark, rows):
    out = policy.billing_status(summary_rows(spark, rows), T).collect()
    return {r["subscription_id"]: r["reason"] for r in out}


def test_billing_status_cases(spark):
    rows = [
        {"subscription_id": "nothing"},
        {"subscription_id": "ended", "approved": 100, "approved_to": T - dt.timedelta(days=1)},
        {"subscription_id": "over", "approved": 100, "approved_to": T + dt.timedelta(days=1), "total_cost": 101},
        {"subscription_id": "both", "approved": 100, "approved_to": T - dt.timedelta(days=1), "total_cost": 101},
        {"subscription_id": "fine", "approved": 100, "approved_to": T + dt.timedelta(days=1), "allocated": 0},
        {"subscription_id": "always", "always_on": True, "approved_to": T - dt.timedelta(days=1), "total_cost": 101},
        {"subscription_id": "edge", "approved_to": T + dt.timedelta(days=1), "allocated": 100, "total_cost": "100.001"},
        {"subscription_id": "today", "approved_to": T, "allocated": 80, "total_cost": 50},
    ]
    assert _reasons(spark, rows) == {
        "nothing": "EXPIRED", "ended": "EXPIRED", "over": "OVER_BUDGET", "both": "OVER_BUDGET_AND_EXPIRED",
        "fine": None, "always": None, "edge": None, "today": "EXPIRED",
    }


def _adjust(spark, row):
    out = policy.expiry_adjustments(summary_rows(spark, [row]), T).collect()
    return {r["ledger"]: float(r["amount"]) for r in out}


def test_expiry_adjustments_bring_ledgers_to_spend(spark):
    base = {"subscription_id": "a", "approved": 100, "approved_from": D(2025, 1, 1), "approved_to": T, "allocated": 80}
    assert _adjust(spark, {**base, "total_cost": 50}) == {"approvals": -50.0, "allocations": -30.0}
    assert _adjust(spark, {**base, "total_cost": 90}) == {"approvals": -10.0}
    assert _adjust(spark, {**base, "total_cost": 110}) == {}


def test_transitions_are_idempotent(spark):
    rows = [
        {"subscription_id": "a", "approved_to": T - dt.timedelta(days=3)},
        {"subscription_id": "b", "approved_to": T + dt.timedelta(days=3), "desired_status": False, "desired_status_info": "EXPIRED"},
        {"subscription_id": "c", "approved_to": T + dt.timedelta(days=3)},
        {"subscription_id": "d", "approved_to": T - dt.timedelta(days=3), "desired_status": False, "desired_status_info": "EXPIRED"},
        {"subscription_id": "e", "approved_to": T + dt.timedelta(days=3), "desired_status": True},
    ]
    first = policy.desired_state_transitions(summary_rows(spark, rows), T)
    got = {r["subscription_id"]: (r["active"], r["reason"]) for r in first.collect()}
    assert got == {"a": (False, "EXPIRED"), "b": (True, None), "c": (True, None)}
    applied = [dict(r, desired_status=got[r["subscription_id"]][0], desired_status_info=got[r["subscription_id"]][1])
               if r["subscription_id"] in got else r for r in rows]
    assert policy.desired_state_transitions(summary_rows(spark, applied), T).count() == 0
    kinds = {r["subscription_id"]: r["type"] for r in policy.state_transition_notices(first).collect()}
    assert kinds == {"a": "subscription disabled", "b": "subscription enabled", "c": "subscription enabled"}


def test_threshold_alerts_from_the_timeline_match_the_definition(spark):
    import tempfile

    from spendledger.plans import usage as usage_jobs
    from spendledger.plans.reference_sql import reference_sql
    from tests.builders import uploads, usage_lines
    from tests.compare import assert_same_rows

    folder = tempfile.mkdtemp(prefix="threshold-")
    spark.createDataFrame(
        [(s, "adm", False, dt.datetime(2024, 1, 1), None) for s in "abcde"],
        "subscription_id string, admin string, abolished boolean, time_created timestamp, time_updated timestamp",
    ).write.parquet(f"{folder}/subscriptions.parquet")
    spark.createDataFrame(
        [(1, "a", "100"), (2, "b", "100"), (3, "c", "0"), (4, "d", "-5"), (5, "e", "100")],
        "id long, subscription_id string, amount string",
    ).select("id", "subscription_id", F.col("amount").cast("decimal(28,15)").alias("amount")).write.parquet(f"{folder}/allocations.parquet")
    uploads(spark, [(1, "regular", D(2024, 4, 1), D(2024, 4, 3)), (2, "regular", D(2024, 4, 2), D(2024, 4, 4))]).write.parquet(
        f"{folder}/usage_uploads.parquet")
    usage_lines(spark, [
        {"upload_id": 1, "subscription_id": "a", "date": D(2024, 4, 1), "total_cost": 40},
        {"upload_id": 2, "subscription_id": "a", "date": D(2024, 4, 2), "total_cost": 52},
        {"upload_id": 1, "subscription_id": "b", "date": D(2024, 4, 3), "total_cost": 60},
        {"upload_id": 2, "subscription_id": "b", "date": D(2024, 4, 3), "total_cost": 30},
        {"upload_id": 2, "subscription_id": "c", "date": D(2024, 4, 4), "total_cost": 1},
        {"upload_id": 2, "subscription_id": "d", "date": D(2024, 4, 4), "total_cost": 1},
        {"upload_id": 1, "subscription_id": "e", "date": D(2024, 4, 1), "total_cost": 80},
        {"upload_id": 2, "subscription_id": "e", "date": D(2024, 4, 4), "total_cost": 16},
    ]).write.parquet(f"{folder}/usage_lines.parquet")
    got = usage_jobs.threshold_alerts(spark, folder)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("a", 90), ("c", 50), ("c", 75), ("c", 90), ("c", 95), ("e", 95),
    ]
    assert_same_rows(usage_jobs.threshold_alerts(spark, folder), folder, reference_sql("threshold_alerts"))


def test_digest_cursor_is_the_last_summary_before_the_digest(spark):
    from spendledger.operators import digest

    at = dt.datetime(2026, 4, 1, 16, tzinfo=dt.timezone.utc)
    sent = notices(spark, [
        (1, None, "summary", dt.datetime(2026, 3, 30, 16)),
        (2, None, "summary", dt.datetime(2026, 3, 31, 16, 5)),
        (3, None, "summary", dt.datetime(2026, 4, 2, 16)),
        (4, "a", "time-based", dt.datetime(2026, 3, 31, 18)),
    ])
    assert digest.digest_cursor(sent, at).first()["since"] == dt.datetime(2026, 3, 31, 16, 5)
    none = notices(spark, [(4, "a", "time-based", dt.datetime(2026, 3, 31, 18))])
    assert digest.digest_cursor(none, at).first()["since"] == dt.datetime(2026, 3, 31, 16)


def test_abolishment_settles_both_ledgers_to_spend(spark):
    from spendledger.schemas import STATUS_REPORT
    from spendledger.operators import details

    reports = spark.createDataFrame([
        (1, 1, dt.datetime(2025, 12, 1, 9), "a", "n", "Disabled", []),
        (2, 1, dt.datetime(2026, 3, 1, 9), "b", "m", "Disabled", []),
        (3, 1, dt.datetime(2025, 11, 1, 9), "c", "k", "Disabled", []),
    ], STATUS_REPORT)
    subs = spark.createDataFrame([("a", False), ("b", False), ("c", True)], "subscription_id string, abolished boolean")
    inactive = policy.inactive_subscriptions(subs, details.details_log(reports), T)
    assert [r[0] for r in inactive.collect()] == ["a"]
    summary = summary_rows(spark, [{"subscription_id": "a", "approved": 100, "allocated": 80, "total_cost": 110, "approvals": 1,
                                    "approved_from": D(2025, 1, 1), "approved_to": D(2025, 12, 31)}])
    row = policy.abolishment_adjustments(summary, inactive).collect()[0]
    assert (float(row["approval_adjustment"]), float(row["allocation_adjustment"])) == (10.0, 30.0)
    flagged = {r["subscription_id"]: (r["abolished"], r["changed"]) for r in policy.abolish_subscriptions(subs, inactive).collect()}
    assert flagged == {"a": (True, True), "b": (False, False), "c": (True, False)}
