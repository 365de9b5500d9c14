"""Streams equal the batch jobs, however the input is split and however often they restart."""

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spendledger.operators import usage as ops
from spendledger.plans import ingest
from spendledger.sources.monthly import MonthlyTables
from spendledger.sources.store import Store
from spendledger.streaming import status_stream, usage_stream


def _third(df, key, n):
    """One of three parts of a table, cutting through uploads and batches."""
    return df.filter(F.pmod(F.xxhash64(key), F.lit(3)) == n).coalesce(1)


def _rows(df):
    return Counter(str(r) for r in df.collect())


def _same_tables(streamed, batch, names):
    for name in names:
        want = batch.read(name)
        assert _rows(streamed.read(name).select(want.columns)) == _rows(want), name
    ids = [Counter(r[0] for r in s.read("subscriptions").select("subscription_id").collect()) for s in (streamed, batch)]
    assert ids[0] == ids[1]


def test_usage_stream_counts_lines_and_uploads_in_any_order(spark, odd):
    uploads = spark.read.parquet(f"{odd}/usage_uploads.parquet")
    lines = spark.read.parquet(f"{odd}/usage_lines.parquet")
    root = tempfile.mkdtemp(prefix="usage-stream-")
    up_dir, line_dir = f"{root}/uploads", f"{root}/lines"
    store = Store(spark, root=f"{root}/store")

    # Two thirds of the upload rows come before most of their lines, the last third after.
    for n in (0, 1):
        _third(uploads, "upload_id", n).write.mode("append").parquet(up_dir)
    _third(lines, "id", 0).write.mode("append").parquet(line_dir)
    early = usage_stream.run_usage_stream(spark, up_dir, line_dir, store, odd)
    seen = uploads.filter(F.pmod(F.xxhash64("upload_id"), F.lit(3)) < 2)
    key = ["upload_id", "id", "date", "total_cost"]
    assert _rows(early.select(key)) == _rows(ops.usage_store(seen, _third(lines, "id", 0)).select(key))

    _third(lines, "id", 1).write.mode("append").parquet(line_dir)
    usage_stream.land_usage(spark, up_dir, line_dir, store, max_files_per_trigger=1)

    _third(lines, "id", 2).write.mode("append").parquet(line_dir)
    _third(uploads, "upload_id", 2).write.mode("append").parquet(up_dir)
    # Upload rows that were sent before.
    _third(uploads, "upload_id", 0).write.mode("append").parquet(up_dir)
    final = usage_stream.run_usage_stream(spark, up_dir, line_dir, store, odd, max_files_per_trigger=1)

    batch = Store(spark, root=f"{root}/batch")
    ingest.ingest_usage_uploads(spark, odd, store=batch)
    _same_tables(store, batch, ["usage_quarantine", "usage_totals_log", "usage_alerts", "decisions", "approvals_appended",
                                "allocations_appended", "desired_states_appended", "state_notices"])
    assert _rows(final.select(key)) == _rows(batch.read("usage").select(key))


def test_usage_stream_reads_only_changed_months_and_survives_a_stop(spark, odd, monkeypatch):
    """A run that stops before its months are committed changes nothing; the next one does its work."""
    uploads, lines = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("usage_uploads", "usage_lines"))
    root = tempfile.mkdtemp(prefix="usage-months-")
    store, early = Store(spark, root=f"{root}/store"), uploads.agg(F.expr("percentile_approx(upload_id, 0.97)")).first()[0]
    parts = lambda of: [df.filter(of(F.col("upload_id"))).coalesce(1).write.mode("append").parquet(f"{root}/{name}")
                        for name, df in (("uploads", uploads), ("lines", lines))]
    run = lambda: usage_stream.run_usage_stream(spark, f"{root}/uploads", f"{root}/lines", store, odd)
    parts(lambda u: u <= early)
    run()
    before = MonthlyTables(store, "usage_months")
    parts(lambda u: u > early)
    write = Store.write

    def stopping(self, df, name, *more, **options):
        if "/changes/version" in name:
            raise InterruptedError
        return write(self, df, name, *more, **options)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Store, "write", stopping)
        run()
    assert MonthlyTables(store, "usage_months").versions == before.versions
    final = run()
    after = MonthlyTables(store, "usage_months")
    assert 0 < sum(v == after.run for v in after.versions.values()) < len(after.versions) / 2
    assert _rows(final.select("upload_id", "id", "date", "total_cost")) == _rows(ops.usage_store(uploads, lines).select("upload_id", "id", "date", "total_cost"))
    run()
    assert MonthlyTables(store, "usage_months").run == after.run


def test_ingest_registers_subscriptions_whose_lines_were_replaced(spark, odd):
    uploads = spark.read.parquet(f"{odd}/usage_uploads.parquet")
    lines = spark.read.parquet(f"{odd}/usage_lines.parquet")
    store = Store(spark, root=tempfile.mkdtemp(prefix="registry-"))
    ingest.ingest_usage_uploads(spark, odd, store=store)
    applied = {r[0] for r in ops.applied_uploads(uploads, lines).select("upload_id").collect()}
    carried = {r["subscription_id"] for r in ops.valid_usage_lines(lines).select("upload_id", "subscription_id").collect()
               if r["upload_id"] in applied}
    assert carried <= {r["subscription_id"] for r in store.read("subscriptions").select("subscription_id").collect()}


def test_status_stream_places_late_rows_in_their_batch(spark, odd):
    reports = spark.read.parquet(f"{odd}/status_reports.parquet")
    root = tempfile.mkdtemp(prefix="status-stream-")
    source, store = f"{root}/reports", Store(spark, root=f"{root}/store")
    for n in (2, 0, 1):
        _third(reports, "report_id", n).write.mode("append").parquet(source)
        log = status_stream.run_status_stream(spark, source, store, odd)
    batch = Store(spark, root=f"{root}/batch")
    assert _rows(log) == _rows(ingest.ingest_status_reports(spark, odd, store=batch))
    _same_tables(store, batch, ["status_notices", "alerts_due", "decisions", "approvals_appended", "allocations_appended",
                                "desired_states_appended", "state_notices"])
