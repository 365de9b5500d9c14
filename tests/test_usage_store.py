from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spendledger.functions.frames import latest_by
from spendledger.operators import usage as ops
from tests.builders import D, uploads, usage_lines

REQUIRED = ["id", "subscription_id", "date", "total_cost", "invoice_section"]


def _costs(df):
    return sorted((r["date"], float(r["total_cost"])) for r in df.collect())


def test_reupload_replaces_its_range(spark):
    ups = uploads(spark, [(1, "regular", D(2024, 4, 1), D(2024, 4, 3)), (2, "regular", D(2024, 4, 2), D(2024, 4, 2))])
    lines = usage_lines(spark, [
        {"upload_id": 1, "subscription_id": "a", "date": D(2024, 4, 1), "total_cost": 1},
        {"upload_id": 1, "subscription_id": "a", "date": D(2024, 4, 2), "total_cost": 2},
        {"upload_id": 1, "subscription_id": "a", "date": D(2024, 4, 3), "total_cost": 4},
        {"upload_id": 2, "subscription_id": "a", "date": D(2024, 4, 2), "total_cost": 4},
    ])
    assert _costs(ops.usage_store(ups, lines)) == [(D(2024, 4, 1), 1.0), (D(2024, 4, 2), 4.0), (D(2024, 4, 3), 4.0)]


def test_repeated_ids_are_kept(spark):
    ups = uploads(spark, [(1, "regular", D(2024, 4, 1), D(2024, 4, 1))])
    lines = usage_lines(spark, [
        {"upload_id": 1, "id": "x", "subscription_id": "a", "date": D(2024, 4, 1), "total_cost": 1},
        {"upload_id": 1, "id": "x", "subscription_id": "a", "date": D(2024, 4, 1), "total_cost": 1},
    ])
    assert ops.usage_store(ups, lines).count() == 2


def test_monthly_upload_needs_lines_and_labels(spark):
    ups = uploads(spark, [
        (1, "regular", D(2024, 4, 1), D(2024, 4, 30)),
        (2, "monthly", D(2024, 4, 1), D(2024, 4, 30)),
        (3, "monthly", D(2024, 4, 1), D(2024, 4, 30)),
    ])
    lines = usage_lines(spark, [
        {"upload_id": 1, "subscription_id": "a", "date": D(2024, 4, 10), "total_cost": 1},
        {"upload_id": 3, "subscription_id": "a", "date": D(2024, 4, 11), "total_cost": 7},
    ])
    verdicts = {r["upload_id"]: (r["accepted"], r["lines"]) for r in ops.restatement_verdicts(ups, lines).collect()}
    assert verdicts == {2: (False, 0), 3: (False, 0)}
    assert _costs(ops.usage_store(ups, lines)) == [(D(2024, 4, 10), 1.0)]


def test_monthly_upload_replaces_the_span_of_its_lines(spark):
    ups = uploads(spark, [(1, "regular", D(2024, 4, 1), D(2024, 4, 30)), (2, "monthly", D(2024, 4, 1), D(2024, 4, 30))])
    lines = usage_lines(spark, [
        {"upload_id": 1, "subscription_id": "a", "date": D(2024, 4, 2), "total_cost": 1},
        {"upload_id": 1, "subscription_id": "a", "date": D(2024, 4, 10), "total_cost": 2},
        {"upload_id": 1, "subscription_id": "b", "date": D(2024, 4, 29), "total_cost": 3},
        {"upload_id": 2, "subscription_id": "a", "date": D(2024, 4, 5), "total_cost": 5, "monthly_upload": D(2024, 4, 1)},
        {"upload_id": 2, "subscription_id": "a", "date": D(2024, 4, 20), "total_cost": 6, "monthly_upload": D(2024, 4, 1)},
    ])
    assert _costs(ops.usage_store(ups, lines)) == [(D(2024, 4, 2), 1.0), (D(2024, 4, 5), 5.0), (D(2024, 4, 20), 6.0), (D(2024, 4, 29), 3.0)]


def _replay(uploads_pd: pd.DataFrame, lines_pd: pd.DataFrame) -> Counter:
    """Apply uploads one by one with plain pandas."""
    store = lines_pd.iloc[0:0]
    valid = lines_pd.dropna(subset=REQUIRED)
    for row in uploads_pd.drop_duplicates("upload_id").sort_values("upload_id").itertuples():
        batch = valid[valid.upload_id == row.upload_id]
        if row.kind == "monthly":
            if batch.empty or batch.monthly_upload.isna().any():
                continue
            start, end = batch.date.min(), batch.date.max()
        else:
            start, end = row.start_date, row.end_date
        store = pd.concat([store[(store.date < start) | (store.date > end)], batch])
    return Counter(zip(store.upload_id, store.id, store.date, store.total_cost.astype(str)))


@pytest.mark.parametrize("name", ["odd", "sf0001"])
def test_store_equals_a_sequential_replay(spark, request, name):
    folder = request.getfixturevalue(name)
    ups = spark.read.parquet(f"{folder}/usage_uploads.parquet")
    lines = spark.read.parquet(f"{folder}/usage_lines.parquet")
    cols = ["upload_id", "id", "subscription_id", "date", "total_cost", "invoice_section", "monthly_upload"]
    expected = _replay(ups.toPandas(), lines.select(*cols).toPandas())
    got = ops.usage_store(ups, lines).select(*cols).toPandas()
    assert Counter(zip(got.upload_id, got.id, got.date, got.total_cost.astype(str))) == expected


def test_totals_log_gives_the_totals_after_any_upload(spark, odd):
    ups = spark.read.parquet(f"{odd}/usage_uploads.parquet")
    lines = spark.read.parquet(f"{odd}/usage_lines.parquet")
    log = ops.usage_totals_log(ops.usage_changes(ops.applied_uploads(ups, lines), lines)).cache()
    ids = sorted(r[0] for r in ops.distinct_uploads(ups).select("upload_id").collect())
    for cut in (ids[len(ids) // 4], ids[len(ids) // 2], ids[-1]):
        got = latest_by(log.filter(F.col("upload_id") <= cut), "subscription_id", "upload_id", list(ops.TOTALS)).drop("upload_id")
        want = ops.usage_totals(ops.usage_store(ups, lines, through=cut))
        assert {tuple(r) for r in got.filter("first_usage IS NOT NULL").collect()} == {tuple(r) for r in want.collect()}


def test_timeline_totals_match_the_store_at_each_upload(spark, odd):
    ups = spark.read.parquet(f"{odd}/usage_uploads.parquet")
    lines = spark.read.parquet(f"{odd}/usage_lines.parquet")
    timeline = ops.usage_total_timeline(ops.usage_changes(ops.applied_uploads(ups, lines), lines)).cache()
    ids = sorted(r[0] for r in timeline.select("upload_id").distinct().collect())
    for u in [ids[3], ids[len(ids) // 2], ids[-1]]:
        after = {r["subscription_id"]: float(r["total_after"]) for r in timeline.filter(F.col("upload_id") == u).collect()}
        store = {r["subscription_id"]: float(r["total_cost"]) for r in ops.usage_totals(ops.usage_store(ups, lines, through=u)).collect()}
        before = {r["subscription_id"]: float(r["total_cost"]) for r in ops.usage_totals(ops.usage_store(ups, lines, through=u - 1)).collect()}
        for sub, value in after.items():
            assert abs(store.get(sub, 0.0) - value) < 1e-6
        for r in timeline.filter(F.col("upload_id") == u).collect():
            assert abs(before.get(r["subscription_id"], 0.0) - float(r["total_before"])) < 1e-6


def test_resource_counts_exact_and_sketched(spark, sf001):
    from spendledger.operators import spend
    from spendledger.plans.ledger import Ledger

    store = Ledger(spark, sf001).usage
    exact = {(r[0], r[1]): r[2] for r in spend.approx_resource_counts(store).collect()}
    sketched = {(r[0], r[1]): r[2] for r in spend.approx_resource_counts(store, relative_error=0.01).collect()}
    truth = {}
    for r in store.select("subscription_id", "date", "resource_id").collect():
        key = (r[0], r[1].replace(day=1))
        truth.setdefault(key, set())
        if r[2] is not None:
            truth[key].add(r[2])
    assert exact == {k: float(len(v)) for k, v in truth.items()}
    assert sketched.keys() == exact.keys()
    assert all(abs(sketched[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
