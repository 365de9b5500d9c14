"""The usage store: metered line items replayed from uploads.

An upload either declares a date range (``regular``) or restates the range
its own lines span (``monthly``).  Applying uploads in ``upload_id`` order
deletes stored rows dated inside each range and appends the upload's valid
lines.  Instead of replaying uploads one by one, the store is computed in
one pass: a valid line of an applied upload survives exactly when no later
applied upload's range covers its date.  The latest covering upload of every
date is a table with at most one row per calendar day, broadcast to a
map-only scan of the lines.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from heapq import heappop, heappush
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendledger.functions import money
from spendledger.functions.folding import fold_by
from spendledger.functions.frames import CALENDAR_DAYS, broadcast_bounded, latest_by, month_start
from spendledger.schemas import USAGE_REQUIRED_FIELDS

REGULAR = "regular"
MONTHLY = "monthly"

STORE_COLUMNS = ["upload_id", "id", "subscription_id", "date", "cost", "amortised_cost", "total_cost", "monthly_upload"]


def usage_reject_reason() -> Column:
    """Name of the first required field that is null, or null when all are present."""
    return F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in USAGE_REQUIRED_FIELDS])


def is_valid_line() -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in USAGE_REQUIRED_FIELDS])


def classify_usage_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``valid`` and ``reject_reason``; exact repeats are kept."""
    reason = usage_reject_reason()
    return lines.withColumn("reject_reason", reason).withColumn("valid", F.col("reject_reason").isNull())


def valid_usage_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_valid_line())


def quarantined_usage_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines with their upload and the reason they were refused."""
    return classify_usage_lines(lines).filter(~F.col("valid")).drop("valid")


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    """One row per upload; repeated upload rows are exact copies."""
    return uploads.dropDuplicates(["upload_id"])


def _upload_bound(uploads: DataFrame) -> int:
    return uploads.count()


def upload_statistics(lines: DataFrame) -> DataFrame:
    """Per upload and month: first and last date of its valid lines, how many they are, and how many lack ``monthly_upload``."""
    return valid_usage_lines(lines).groupBy("upload_id", month_start("date").alias("month")).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("monthly_upload").isNull()).alias("unlabelled"))


def monthly_upload_verdicts(uploads: DataFrame, statistics: DataFrame) -> DataFrame:
    """Acceptance and range of every monthly upload, from ``upload_statistics`` of all its lines.

    Accepted when it has a valid line and no valid line lacks ``monthly_upload``;
    the range is then the span of its valid lines' dates.
    """
    monthly = uploads.filter(F.col("kind") == MONTHLY).select("upload_id").distinct()
    whole = statistics.groupBy("upload_id").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), F.sum("n").alias("n"), F.sum("unlabelled").alias("unlabelled"))
    accepted = (F.coalesce("n", F.lit(0)) > 0) & (F.coalesce("unlabelled", F.lit(0)) == 0)
    return monthly.join(whole, "upload_id", "left").select(
        "upload_id",
        accepted.alias("accepted"),
        F.when(accepted, F.col("first_date")).alias("range_start"),
        F.when(accepted, F.col("last_date")).alias("range_end"),
        F.when(accepted, F.col("n")).otherwise(F.lit(0)).cast("long").alias("lines"),
    )


def restatement_verdicts(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted flag, replaced range and valid line count of each monthly upload; only their lines are summed up."""
    monthly = uploads.filter(F.col("kind") == MONTHLY).select("upload_id")
    return monthly_upload_verdicts(uploads, upload_statistics(lines.join(broadcast_bounded(monthly, _upload_bound(uploads)), "upload_id", "left_semi")))


def applied_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Uploads that change the store, with the date range each one replaces.

    Regular uploads replace their declared range, even without lines; monthly
    ones the span of their lines, and only when accepted.  A repeated upload
    row may give a repeated row here; every use of this table (a date's latest
    covering upload, membership of an upload) is unaffected by repeats.
    """
    return with_ranges(uploads, restatement_verdicts(uploads, lines))


def with_ranges(uploads: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The applied uploads, given the verdicts on monthly ones."""
    regular = uploads.filter(F.col("kind") == REGULAR).select(
        "upload_id", "kind", F.col("start_date").alias("range_start"), F.col("end_date").alias("range_end")
    )
    return regular.unionByName(verdicts.filter("accepted").select("upload_id", F.lit(MONTHLY).alias("kind"), "range_start", "range_end"))


def date_cover(applied: DataFrame) -> DataFrame:
    """For every date inside some applied range, the highest upload_id covering it."""
    return (
        applied.select("upload_id", F.explode(F.sequence("range_start", "range_end")).alias("date"))
        .groupBy("date")
        .agg(F.max("upload_id").alias("last_cover"))
    )


def keep_uncovered(lines: DataFrame, cover: DataFrame) -> DataFrame:
    """Lines whose date no upload after their own covers, given ``date_cover`` of the applied uploads."""
    # A date and a number for each calendar day at most: under 100 MB even if every day of the calendar is covered.
    covered = lines.join(F.broadcast(cover), "date", "left")
    return covered.filter(F.coalesce(F.col("last_cover"), F.lit(-1)) <= F.col("upload_id")).drop("last_cover")


def usage_store(uploads: DataFrame, lines: DataFrame, through: int | None = None, applied: DataFrame | None = None,
                upload_bound: int | None = None) -> DataFrame:
    """Rows kept after applying every upload in order (or those up to ``through``).

    All columns of ``lines`` are kept; repeated lines and ids stay.
    ``upload_bound`` is the row count of ``uploads`` when already known.
    """
    bound = _upload_bound(uploads) if upload_bound is None else upload_bound
    if through is not None:
        uploads = uploads.filter(F.col("upload_id") <= F.lit(through))
        lines = lines.filter(F.col("upload_id") <= F.lit(through))
    if applied is None:
        applied = applied_uploads(uploads, lines)
    kept = valid_usage_lines(lines).join(broadcast_bounded(applied.select("upload_id"), bound), "upload_id", "left_semi")
    return keep_uncovered(kept, date_cover(applied))


def double_counted_usage(store: DataFrame) -> DataFrame:
    """Lines stored more than once (equal subscription, date and id), and what their older copies add to spend.

    The copy of the latest upload is the current one, the dearest if there are several.
    """
    newest = F.max(F.struct("upload_id", "total_cost"))["total_cost"]
    copies = store.groupBy("subscription_id", "date", "id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("upload_id").alias("uploads"),
        F.sum("total_cost").cast("decimal(38,15)").alias("counted_cost"), newest.cast("decimal(38,15)").alias("current_cost"))
    return copies.filter("copies > 1").withColumn("excess_cost", money.minus("counted_cost", "current_cost"))


def withdrawal_effects(uploads: DataFrame, lines: DataFrame, upload_id: int) -> DataFrame:
    """Per subscription and date, which lines go and come back if an upload had never been received.

    One pass over the lines: each is judged by the latest upload that covers its
    date, with and without the withdrawn one.
    """
    applied = applied_uploads(uploads, lines)
    withdrawn = F.col("upload_id") == upload_id
    covers = date_cover(applied).join(date_cover(applied.filter(~withdrawn)).withColumnRenamed("last_cover", "other_cover"), "date", "left")
    stands = lambda cover: F.coalesce(F.col(cover), F.lit(-1)) <= F.col("upload_id")
    judged = (
        valid_usage_lines(lines).join(broadcast_bounded(applied.select("upload_id").distinct(), _upload_bound(uploads)), "upload_id", "left_semi")
        .join(broadcast_bounded(covers, CALENDAR_DAYS), "date", "left")
        .select("subscription_id", "date", "total_cost", withdrawn.alias("own"), stands("last_cover").alias("before"), (stands("other_cover") & ~withdrawn).alias("after"))
    )
    cost = lambda when: F.coalesce(F.sum(F.when(F.col(when), F.col("total_cost"))), money.zero()).cast("decimal(38,15)").alias(f"cost_{when}")
    return judged.groupBy("subscription_id", "date").agg(
        F.count_if(F.col("own") & F.col("before")).alias("lines_removed"), F.count_if(F.col("after") & ~F.col("before")).alias("lines_restored"),
        cost("before"), cost("after")).filter("lines_removed > 0 OR lines_restored > 0")


def replace_usage_range(store: DataFrame, batch_lines: DataFrame, start, end) -> DataFrame:
    """Drop stored rows of every subscription with ``start <= date <= end``, then append the batch.

    Batch lines dated outside the range are appended too; nothing is
    de-duplicated, and an empty batch only deletes.
    """
    kept = store.filter(~F.col("date").between(F.lit(start), F.lit(end)))
    return kept.unionByName(valid_usage_lines(batch_lines), allowMissingColumns=True)


def apply_upload_batch(store: DataFrame, batch_uploads: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Apply a batch of uploads, in upload_id order, to a store holding only earlier uploads."""
    bound = _upload_bound(batch_uploads)
    applied = applied_uploads(batch_uploads, batch_lines)
    fresh = valid_usage_lines(batch_lines).join(
        broadcast_bounded(applied.select("upload_id"), bound), "upload_id", "left_semi"
    )
    return keep_uncovered(store.unionByName(fresh, allowMissingColumns=True), date_cover(applied))


def usage_totals(store: DataFrame) -> DataFrame:
    """Per subscription: first and latest usage day and the three cost sums, repeats counted."""
    return store.groupBy("subscription_id").agg(
        F.min("date").alias("first_usage"),
        F.max("date").alias("latest_usage"),
        money.sum_or_zero("cost").alias("cost"),
        money.sum_or_zero("amortised_cost").alias("amortised_cost"),
        money.sum_or_zero("total_cost").alias("total_cost"),
    )


def touched_months(statistics: DataFrame, uploads: DataFrame, affected: DataFrame) -> DataFrame:
    """The months in which ``affected`` uploads (with new rows or lines) can change the store.

    Those their lines fall in, those of the ranges they declare, and those between
    a monthly upload's first and last line; ``statistics`` is of all their lines.
    """
    months = lambda rows, first, last: rows.filter(F.col(first).isNotNull() & F.col(last).isNotNull() & (F.col(first) <= F.col(last))).select(
        F.explode(F.sequence(month_start(first), month_start(last), F.expr("interval 1 month"))).alias("month"))
    own = statistics.join(affected, "upload_id", "left_semi")
    spans = own.groupBy("upload_id").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    declared = uploads.join(affected, "upload_id", "left_semi").filter(F.col("kind") == REGULAR)
    return own.select("month").unionByName(months(spans, "first_date", "last_date")).unionByName(months(declared, "start_date", "end_date")).distinct()


def provider_reports(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """One provider total per regular upload and subscription among its valid lines."""
    regular = distinct_uploads(uploads).filter(F.col("kind") == REGULAR).select("upload_id", "start_date", "end_date")
    bound = _upload_bound(uploads)
    sums = (
        valid_usage_lines(lines)
        .groupBy("upload_id", "subscription_id")
        .agg(money.sum_or_zero("total_cost").alias("cost"))
    )
    return sums.join(broadcast_bounded(regular, bound), "upload_id")


def upsert_provider_totals(current: DataFrame | None, reports: DataFrame) -> DataFrame:
    """Keep one row per subscription; a report from a later upload replaces every other field."""
    rows = reports if current is None else current.unionByName(reports)
    return latest_by(rows, "subscription_id", "upload_id", ["start_date", "end_date", "cost"]).select(
        "subscription_id", "upload_id", "start_date", "end_date", "cost"
    )


def register_subscriptions(subscriptions: DataFrame, seen_ids: DataFrame, system_admin: str, now=None) -> DataFrame:
    """The registry with every unseen id added, not abolished, under ``system_admin``.

    Ids are compared exactly.  ``registered_now`` marks the added rows.
    Feeds register this way: known ids are simply ignored.
    """
    known = subscriptions.select("subscription_id", "admin", "abolished", "time_created", "time_updated")
    fresh = (
        seen_ids.filter(F.col("subscription_id").isNotNull())
        .select("subscription_id")
        .distinct()
        .join(known.select("subscription_id"), "subscription_id", "left_anti")
        .select(
            "subscription_id",
            F.lit(system_admin).alias("admin"),
            F.lit(False).alias("abolished"),
            (F.current_timestamp() if now is None else F.lit(now).cast("timestamp")).alias("time_created"),
            F.lit(None).cast("timestamp").alias("time_updated"),
            F.lit(True).alias("registered_now"),
        )
    )
    return known.withColumn("registered_now", F.lit(False)).unionByName(fresh)


def create_subscriptions(subscriptions: DataFrame, requests: DataFrame, now=None) -> tuple[DataFrame, DataFrame]:
    """Explicit creation: (registry, rejects).

    ``requests`` has subscription_id and admin.  Unlike feed registration, a
    request for an id that is already registered, or repeated in the
    request, is rejected with a reason instead of being ignored.
    """
    counted = requests.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("_n"), F.min("admin").alias("admin"))
    known = subscriptions.select("subscription_id").withColumn("_known", F.lit(True))
    judged = counted.join(known, "subscription_id", "left").withColumn(
        "reason", F.when(F.col("_known"), F.lit("already registered")).when(F.col("_n") > 1, F.lit("repeated in request"))
    )
    accepted = judged.filter(F.col("reason").isNull()).select(
        "subscription_id", "admin", F.lit(False).alias("abolished"),
        (F.current_timestamp() if now is None else F.lit(now).cast("timestamp")).alias("time_created"),
        F.lit(None).cast("timestamp").alias("time_updated"),
    )
    rejects = judged.filter(F.col("reason").isNotNull()).select("subscription_id", "reason")
    registry = subscriptions.select("subscription_id", "admin", "abolished", "time_created", "time_updated").unionByName(accepted)
    return registry, rejects


def covering_uploads(applied: DataFrame) -> DataFrame:
    """For every covered date, the sorted ids of all applied uploads whose range covers it."""
    return (
        applied.select("upload_id", F.explode(F.sequence("range_start", "range_end")).alias("date"))
        .groupBy("date")
        .agg(F.array_sort(F.collect_list("upload_id")).alias("covers"))
    )


AMOUNTS = ("cost", "amortised_cost", "total_cost")


def line_lifetimes(applied: DataFrame, lines: DataFrame, *keys: Column | str, amounts=AMOUNTS) -> DataFrame:
    """Sums of an applied upload's lines by ``keys`` and date, and the upload that ends their time in the store.

    A stored line lives from its upload until the next applied upload whose range
    covers its date (``ended_by``, null if none), so nothing outside a date's own
    lines matters for it.
    """
    daily = (
        valid_usage_lines(lines)
        .join(applied.select("upload_id").distinct(), "upload_id", "left_semi")
        .groupBy(*keys, "upload_id", "date")
        .agg(*[money.sum_or_zero(c).alias(c) for c in amounts])
    )
    # One row per covered calendar day.
    later = F.filter(F.coalesce("covers", F.array().cast("array<bigint>")), lambda x: x > F.col("upload_id"))
    return daily.join(broadcast_bounded(covering_uploads(applied), CALENDAR_DAYS), "date", "left").withColumn("ended_by", F.array_min(later)).drop("covers")


def usage_changes(applied: DataFrame, lines: DataFrame) -> DataFrame:
    """What each applied upload (``at``) adds to and takes from the stored amounts of a subscription and date.

    ``spans`` counts the uploads whose lines begin or cease to be stored, and
    ``carried`` says whether the upload has lines of its own there.  Lines are
    summed first, so a subscription with many lines costs no more than one with few.
    """
    spans = line_lifetimes(applied, lines, "subscription_id")
    keys = ["subscription_id", "date"]
    started = spans.select(*keys, F.col("upload_id").alias("at"), F.lit(1).alias("spans"), F.lit(True).alias("carried"), *AMOUNTS)
    ended = spans.filter(F.col("ended_by").isNotNull()).select(
        *keys, F.col("ended_by").alias("at"), F.lit(-1).alias("spans"), F.lit(False).alias("carried"), *[money.negate(c).alias(c) for c in AMOUNTS])
    return started.unionByName(ended).groupBy(*keys, "at").agg(
        F.sum("spans").alias("spans"), F.max("carried").alias("carried"), *[F.sum(c).cast("decimal(38,15)").alias(c) for c in AMOUNTS])


def restated_resources(applied: DataFrame, lines: DataFrame) -> DataFrame:
    """The resources whose cost each accepted monthly upload changed, with what it deleted and what it put in place.

    Resources are told apart whatever their letter case; lines that name none
    count as one resource of their subscription.
    """
    spans = line_lifetimes(applied, lines, "subscription_id", F.lower("resource_id").alias("resource_id"), amounts=["total_cost"])
    cost = F.col("total_cost")
    sides = F.array(
        F.struct(F.col("upload_id"), money.zero().alias("old_cost"), cost.alias("new_cost")),
        F.struct(F.col("ended_by").alias("upload_id"), cost.alias("old_cost"), money.zero().alias("new_cost")))
    monthly = applied.filter(F.col("kind") == MONTHLY).select("upload_id").distinct()
    restated = spans.select("subscription_id", "resource_id", F.explode(sides).alias("side")).select("subscription_id", "resource_id", "side.*")
    return restated.join(monthly, "upload_id", "left_semi").groupBy("upload_id", "subscription_id", "resource_id").agg(
        money.sum_or_zero("old_cost").alias("old_cost"), money.sum_or_zero("new_cost").alias("new_cost")
    ).filter("old_cost != new_cost").withColumn("change", money.minus("new_cost", "old_cost"))


def carried_subscriptions(changes: DataFrame) -> DataFrame:
    """Which subscriptions the lines of each applied upload are about."""
    return changes.filter("carried").select(F.col("at").alias("upload_id"), "subscription_id").distinct()


def usage_total_timeline(changes: DataFrame) -> DataFrame:
    """Each subscription's stored total_cost just before and just after every upload that changed its lines."""
    per_upload = changes.groupBy("subscription_id", "at").agg(F.sum("total_cost").cast("decimal(38,15)").alias("change"))
    running = Window.partitionBy("subscription_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum("change").over(running).cast("decimal(38,15)")
    return per_upload.select(
        "subscription_id", F.col("at").alias("upload_id"), money.minus(after, "change").alias("total_before"), after.alias("total_after"))


TOTALS = ("first_usage", "latest_usage", *AMOUNTS)


def usage_totals_log(changes: DataFrame) -> DataFrame:
    """Each subscription's usage totals after every upload that changed them; nulls when no usage is left.

    The row with the highest upload_id up to any upload gives the totals after it.
    """
    # Most uploads send most days again unchanged.
    moved = reduce(lambda a, b: a | b, [F.col(c) != 0 for c in ("spans", *AMOUNTS)])
    return fold_by(changes.filter(moved), "subscription_id", ["at"], _totals_after_each,
                   "upload_id long, first_usage date, latest_usage date, " + ", ".join(f"{c} decimal(38,15)" for c in AMOUNTS))


def _totals_after_each(rows: Iterator[dict]) -> Iterator[dict]:
    """Walk through one subscription's changes; the days with usage are kept in two heaps, from either end."""
    live, first, latest, sums, before = Counter(), [], [], [Decimal(0)] * 3, (None,) * 5
    for upload_id, changes in groupby(rows, key=lambda row: row["at"]):
        for row in changes:
            day = row["date"].toordinal()
            if not live[day]:
                heappush(first, day)
                heappush(latest, -day)
            live[day] += row["spans"]
            sums = [total + row[c] for total, c in zip(sums, AMOUNTS)]
        while first and not live[first[0]]:
            heappop(first)
        while latest and not live[-latest[0]]:
            heappop(latest)
        now = (dt.date.fromordinal(first[0]), dt.date.fromordinal(-latest[0]), *sums) if first else (None,) * 5
        if now != before:
            yield {"upload_id": upload_id, **dict(zip(TOTALS, now))}
            before = now
