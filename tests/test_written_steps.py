"""What jobs write besides the rows they return."""

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import DataFrameWriter

from spendledger.operators import spend
from spendledger.plans import enforcement, summary
from spendledger.plans import notices as plans_notices
from spendledger.sources.store import Store
from tests.builders import D, money, usage_lines


def test_expiry_adjustments_are_appended_to_both_ledgers(spark, odd):
    store = Store(spark, root=tempfile.mkdtemp(prefix="expiry-"))
    rows = summary.expiry_adjustments(spark, odd, store=store).collect()
    assert rows
    for ledger in ("approvals", "allocations"):
        top = spark.read.parquet(f"{odd}/{ledger}.parquet").agg({"id": "max"}).first()[0]
        added = store.read(f"{ledger}_appended").collect()
        want = Counter((r["subscription_id"], r["amount"], r["ticket"]) for r in rows if r["ledger"] == ledger)
        assert Counter((r["subscription_id"], r["amount"], r["ticket"]) for r in added) == want
        assert sorted(r["id"] for r in added) == list(range(top + 1, top + 1 + len(added)))


def test_one_abolishment_notice_lists_every_retired_subscription(spark, odd):
    store = Store(spark, root=tempfile.mkdtemp(prefix="abolish-"))
    # Late enough for some disabled subscriptions to be inactive.
    changed = enforcement.abolish_inactive_subscriptions(spark, odd, as_of=dt.date(2027, 1, 1), store=store).filter("changed")
    notice = store.read("notices_appended").collect()
    assert len(notice) == 1 and notice[0]["subscription_id"] is None
    assert notice[0]["extra_info"].split(", ") == sorted(r["subscription_id"] for r in changed.collect())


def test_forecast_keeps_funded_subscriptions_without_usage(spark):
    store = usage_lines(spark, [{"upload_id": 1, "subscription_id": "a", "date": D(2026, 3, 31), "total_cost": 30}])
    allocated = spark.createDataFrame(
        [("a", money(0)), ("b", money(50)), ("c", money(0))], "subscription_id string, allocated decimal(38,15)")
    rows = {r["subscription_id"]: r for r in spend.month_end_forecast(store, allocated, D(2026, 3, 31)).collect()}
    assert rows.keys() == {"a", "b"}
    assert (rows["a"]["month_to_date"], rows["a"]["daily_rate"], rows["a"]["remaining"]) == (30, 1.0, -30)
    assert (rows["b"]["total_cost"], rows["b"]["remaining"], rows["b"]["exhaustion_date"]) == (0, 50, None)


def test_forecast_gives_no_day_past_the_calendar(spark):
    store = usage_lines(spark, [{"upload_id": 1, "subscription_id": "a", "date": D(2026, 3, 31), "total_cost": "0.000001"}])
    allocated = spark.createDataFrame([("a", money(5000))], "subscription_id string, allocated decimal(38,15)")
    row = spend.month_end_forecast(store, allocated, D(2026, 3, 31)).first()
    assert row["daily_rate"] > 0 and row["exhaustion_date"] is None


def test_every_failed_notice_gets_a_mail_file(spark, odd):
    store = Store(spark, root=tempfile.mkdtemp(prefix="mail-"))
    failed = plans_notices.resend_failed_notices(spark, odd, store=store).count()
    assert failed == spark.read.parquet(f"{odd}/notices.parquet").filter("status != 202").count()
    files = spark.read.text(store.path("mail"), wholetext=True).collect()
    assert len(files) == failed and all(r["value"].startswith("To: ") and "\nSubject: " in r["value"] for r in files)


def test_partitions_are_written_side_by_side(spark, tmp_path, monkeypatch):
    key, write, during = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def recorded(writer, path):
        during.append(int(spark.conf.get(key)))
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    before = spark.conf.get(key)
    # More partitions than a task keeps open.
    rows = spark.range(1000, numPartitions=2).selectExpr("id", "id % 90 AS part")
    written = Store(spark, root=str(tmp_path)).write(rows, "rows", partition_by=["part"])
    assert during[0] > 0 and spark.conf.get(key) == before
    assert sorted(map(tuple, written.select("id", "part").collect())) == [(i, i % 90) for i in range(1000)]
