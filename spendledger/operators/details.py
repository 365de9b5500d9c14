"""Observed subscription details: the status feed and its change log.

The status feed reports each subscription's name, state and role
assignments, mostly unchanged from the previous report.  The details log
keeps only a subscription's first report and those that differ from the
report just before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendledger.config import ROSTER_HIDDEN_MARK, ROSTER_ROLES
from spendledger.functions.frames import latest_by
from spendledger.functions.text import clean_roles, clean_text, list_difference, role_keys

DETAIL_FIELDS = ["display_name", "state", "role_assignments"]
LOG_COLUMNS = ["report_id", "subscription_id", "display_name", "state", "role_assignments", "received_at"]


def clean_status_reports(reports: DataFrame) -> DataFrame:
    """Replace U+0000 with NUL in every string, role fields included; nothing else changes."""
    return reports.withColumns({
        "subscription_id": clean_text("subscription_id"),
        "display_name": clean_text("display_name"),
        "state": clean_text("state"),
        "role_assignments": clean_roles("role_assignments"),
    })


def _details(df: DataFrame):
    return F.struct(*[F.col(c) for c in DETAIL_FIELDS])


def detect_detail_changes(log: DataFrame | None, reports: DataFrame) -> DataFrame:
    """Reports that are a subscription's first or differ from the report before them.

    ``log`` is the stored details log (or None); its latest row per
    subscription is the predecessor of the batch's first newer report, and
    reports at or below that row's report_id were seen before and are
    skipped.  Lists are compared whole and in order, nulls equal to nulls,
    and a null list differs from an empty one.  Reports must already be
    cleaned.
    """
    batch = reports.select(*LOG_COLUMNS).withColumn("_stored", F.lit(False))
    if log is not None:
        previous = latest_by(log, "subscription_id", "report_id", ["display_name", "state", "role_assignments", "received_at"])
        seen = previous.select("subscription_id", F.col("report_id").alias("_seen"))
        batch = batch.join(seen, "subscription_id", "left").filter(
            F.col("_seen").isNull() | (F.col("report_id") > F.col("_seen"))
        ).drop("_seen")
        batch = previous.select(*LOG_COLUMNS).withColumn("_stored", F.lit(True)).unionByName(batch)
    order = Window.partitionBy("subscription_id").orderBy("report_id")
    compared = batch.withColumn("_prev", F.lag(_details(batch)).over(order))
    changed = F.col("_prev").isNull() | ~_details(compared).eqNullSafe(F.col("_prev"))
    return compared.filter(~F.col("_stored") & changed).select(*LOG_COLUMNS)


def details_log(reports: DataFrame) -> DataFrame:
    """The details log built from the whole status feed."""
    return detect_detail_changes(None, clean_status_reports(reports))


def latest_report(reports: DataFrame) -> DataFrame:
    """The highest report_id report of every reported subscription, cleaned."""
    latest = latest_by(reports, "subscription_id", "report_id", ["display_name", "state", "role_assignments"])
    return clean_status_reports(latest)


def latest_details(subscriptions: DataFrame, reports: DataFrame) -> DataFrame:
    """Name, state and roles of every registered subscription from its latest report; nulls if none."""
    latest = latest_report(reports).select(
        "subscription_id", F.col("display_name").alias("name"), "state", "role_assignments", "report_id"
    )
    return subscriptions.select("subscription_id").join(latest, "subscription_id", "left")


def latest_names(reports: DataFrame) -> DataFrame:
    """subscription_id and its latest cleaned display_name, for reported subscriptions only."""
    return latest_report(reports).select("subscription_id", "display_name")


def resolve_subscription_names(reports: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """(name, subscription_id) where the subscription's current name equals ``name`` exactly."""
    current = latest_names(reports).select(F.col("display_name").alias("name"), "subscription_id")
    if names is None:
        names = clean_status_reports(reports).select(F.col("display_name").alias("name")).distinct()
    return names.select("name").distinct().join(current, "name")


def name_history(log: DataFrame) -> DataFrame:
    """Every name a subscription carried in its details log, repeats kept."""
    return log.select("report_id", "subscription_id", "display_name").orderBy("subscription_id", "report_id")


def role_changes(log: DataFrame) -> DataFrame:
    """Roles added and removed between consecutive log rows of a subscription.

    Roles are compared on (role_name, display_name, mail) with nulls equal;
    order and repeats are kept and a null list counts as empty.
    """
    order = Window.partitionBy("subscription_id").orderBy("report_id")
    paired = log.select(
        "report_id", "subscription_id",
        role_keys("role_assignments").alias("_new"),
        F.lag(role_keys("role_assignments")).over(order).alias("_old"),
        F.lag("report_id").over(order).alias("_prev_id"),
    ).filter(F.col("_prev_id").isNotNull())
    diff = paired.select(
        "report_id", "subscription_id",
        list_difference(F.col("_new"), F.col("_old")).alias("added"),
        list_difference(F.col("_old"), F.col("_new")).alias("removed"),
    )
    return diff.filter((F.size("added") > 0) | (F.size("removed") > 0))


HOLDING = ["principal_id", "role_name", "scope"]


def access_history(log: DataFrame) -> DataFrame:
    """Who held which role in which scope, from the first report that lists it to the next one that doesn't.

    ``log`` is the details log: reports that repeat the one before them neither
    begin nor end a period.  A role that is lost and regained has two periods;
    an empty list entry is no role.
    """
    reports = Window.partitionBy("subscription_id").orderBy("report_id")
    chained = log.withColumns({"previous": F.lag("report_id").over(reports), "next_at": F.lead("received_at").over(reports)})
    # Spark would apply windows of the same select to the single roles.
    listed = chained.select(
        "subscription_id", "report_id", "received_at", "previous", "next_at", F.posexplode("role_assignments").alias("place", "role")
    ).filter(F.col("role").isNotNull()).select("*", *[F.col("role")[c].alias(c) for c in HOLDING])
    holding = Window.partitionBy("subscription_id", *HOLDING).orderBy("report_id", "place")
    before = F.lag("report_id").over(holding)
    # A report may list a holding twice.
    goes_on = F.coalesce((before == F.col("report_id")) | (before == F.col("previous")), F.lit(False))
    periods = listed.withColumn("starts", F.when(~goes_on, F.col("report_id")))
    periods = periods.withColumn("from_report_id", F.last("starts", ignorenulls=True).over(holding))
    latest = F.max_by(F.struct("next_at", "role"), F.struct("report_id", -F.col("place")))
    return periods.groupBy("subscription_id", *HOLDING, "from_report_id").agg(
        F.min_by("received_at", "report_id").alias("held_from"), latest.alias("last")
    ).select("subscription_id", *HOLDING, "from_report_id", "held_from", F.col("last.next_at").alias("held_until"),
             F.col("last.role.display_name").alias("display_name"), F.col("last.role.mail").alias("mail"))


def notification_recipients(subscriptions: DataFrame, reports: DataFrame, notifiable_roles) -> DataFrame:
    """Mail of current roles that are notifiable and scoped to the subscription, in list order."""
    roles = F.array(*[F.lit(r) for r in notifiable_roles]) if notifiable_roles else F.array().cast("array<string>")
    latest = latest_report(reports).join(subscriptions.select("subscription_id"), "subscription_id", "left_semi")
    keep = F.filter(
        F.coalesce(F.col("role_assignments"), F.array()),
        lambda r: F.array_contains(roles, r["role_name"])
        & r["mail"].isNotNull()
        & (r["mail"] != F.lit(""))
        & r["scope"].isNotNull()
        & F.coalesce(r["scope"].contains(F.col("subscription_id")), F.lit(False)),
    )
    return latest.select("subscription_id", F.transform(keep, lambda r: r["mail"]).alias("recipients"))


def role_roster(subscriptions: DataFrame, reports: DataFrame) -> DataFrame:
    """Current role assignments for display, ordered by role importance then list position."""
    ranks = F.array(*[F.lit(r) for r in ROSTER_ROLES])
    latest = latest_report(reports).join(subscriptions.select("subscription_id"), "subscription_id", "left_semi")
    exploded = latest.select("subscription_id", F.posexplode("role_assignments").alias("_pos", "_role"))
    kept = exploded.filter(
        F.array_contains(ranks, F.col("_role.role_name"))
        & ~F.coalesce(F.col("_role.display_name").contains(ROSTER_HIDDEN_MARK), F.lit(False))
    ).withColumn("_rank", F.array_position(ranks, F.col("_role.role_name")))
    order = Window.partitionBy("subscription_id").orderBy("_rank", "_pos")
    return kept.select(
        "subscription_id",
        F.row_number().over(order).cast("int").alias("position"),
        F.col("_role.role_name").alias("role_name"),
        F.col("_role.display_name").alias("display_name"),
        F.col("_role.mail").alias("mail"),
        F.col("_role.principal_id").alias("principal_id"),
    )


def visible_subscriptions(subscriptions: DataFrame, reports: DataFrame, users: DataFrame, admins=()) -> DataFrame:
    """(username, subscription_id) pairs a user may see.

    ``users`` holds non-admin ``username`` values; they see the registered
    subscriptions where a role of the current report carries their username
    as mail, exactly.  ``admins`` is the configured list of admin usernames,
    each of whom sees every registered subscription.
    """
    registered = subscriptions.select("subscription_id")
    latest = latest_report(reports).join(registered, "subscription_id", "left_semi")
    mails = latest.select("subscription_id", F.explode("role_assignments").alias("_role")).select(
        "subscription_id", F.col("_role.mail").alias("username")
    ).filter(F.col("username").isNotNull())
    by_role = mails.join(users.select("username").distinct(), "username").select("username", "subscription_id")
    if not admins:
        return by_role.distinct()
    admin_list = F.array(*[F.lit(a) for a in admins])
    every = registered.select(F.explode(admin_list).alias("username"), "subscription_id")
    return by_role.unionByName(every).distinct()


def role_mail_users(reports: DataFrame) -> DataFrame:
    """Every distinct non-empty role mail in a current report, as a non-admin user."""
    latest = latest_report(reports)
    return (
        latest.select(F.explode("role_assignments").alias("_role"))
        .select(F.col("_role.mail").alias("username"))
        .filter(F.col("username").isNotNull() & (F.col("username") != ""))
        .distinct()
    )


def detail_log_latest_by_time(log: DataFrame) -> DataFrame:
    """Rows of each subscription's log that share its latest received_at."""
    latest = log.groupBy("subscription_id").agg(F.max("received_at").alias("_latest"))
    return log.join(latest, "subscription_id").filter(F.col("received_at") == F.col("_latest")).drop("_latest")


def log_names_by_time(log: DataFrame) -> DataFrame:
    """display_name of the log row with the latest received_at (highest report_id on ties)."""
    packed = F.struct("received_at", "report_id", "display_name")
    return log.groupBy("subscription_id").agg(F.max(packed).alias("_l")).select(
        "subscription_id", F.col("_l.display_name").alias("name")
    )
