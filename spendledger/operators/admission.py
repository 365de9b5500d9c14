"""Admitting requests to change the ledgers.

Requests arrive in ``seq`` order and each one sees the effect of those
accepted before it, while a rejected one changes nothing.  That order
dependence is a fold: each subscription's (or funding line's) requests are
gathered, sorted by ``seq`` and folded with ``aggregate`` over a small state
struct, inside the JVM.  A group holds one key's requests, never usage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendledger.config import (
    BACKDATING_DAYS,
    LEDGER_CURRENCY,
    NOTICE_ALLOCATION,
    NOTICE_APPROVAL,
    NOTICE_PERSISTENCE,
)
from spendledger.functions import money
from spendledger.functions.frames import assign_ids, latest_by, month_start
from spendledger.operators.policy import reason_of

APPROVAL = "approval"
ALLOCATION = "allocation"
PERSISTENCE = "persistence"
FINANCE_CREATE = "finance_create"
FINANCE_UPDATE = "finance_update"
FINANCE_DELETE = "finance_delete"

_TOTAL = "decimal(38,15)"


def _t(col: Column) -> Column:
    return col.cast(_TOTAL)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A fold step refers to its intermediate results many times; binding them
    keeps the expression tree linear in the number of rules.
    """
    return F.transform(F.array(value), body)[0]


def _budget_step(acc: Column, x: Column) -> Column:
    """One request folded into a subscription's budget state."""
    amount = x["amount"]
    size = F.abs(amount)
    force = F.coalesce(x["force"], F.lit(False))
    allocate = F.coalesce(x["allocate"], F.lit(False))
    known, has = acc["known"], acc["has_approvals"]
    approved, allocated, spent = acc["approved"], acc["allocated"], acc["total_cost"]
    as_of = x["as_of"]
    is_approval = x["kind"] == APPROVAL

    approval_code = (
        F.when(~known, 1)
        .when(acc["abolished"] & ~force, 2)
        .when(F.coalesce(x["date_to"] < as_of, F.lit(True)), 3)
        .when(F.coalesce(x["date_from"] > x["date_to"], F.lit(True)), 4)
        .when(~F.coalesce(x["currency"] == LEDGER_CURRENCY, F.lit(False)), 5)
        .when((amount >= 0) & ~force & (x["date_from"] < F.date_sub(as_of, BACKDATING_DAYS)), 6)
        .when((amount >= 0) & has & (x["date_to"] < acc["approved_to"]), 7)
        .when((amount >= 0) & has & (x["date_from"] > acc["approved_to"]), 8)
        .when((amount < 0) & ~has, 9)
        .when(
            (amount < 0)
            & ~(x["date_from"].eqNullSafe(acc["approved_from"]) & x["date_to"].eqNullSafe(acc["approved_to"])),
            10,
        )
        .when((amount < 0) & (money.minus(approved, spent) < size), 11)
        .when(
            (amount < 0)
            & (money.plus(money.minus(approved, allocated), F.when(allocate, size).otherwise(F.lit(0))) < size),
            12,
        )
    )
    allocation_code = (
        F.when(~known, 1)
        .when(~has, 2)
        .when(x["currency"].isNotNull() & (x["currency"] != LEDGER_CURRENCY), 3)
        .when(amount == 0, 4)
        .when((amount > 0) & (amount > money.minus(approved, allocated)), 5)
        .when((amount < 0) & (size > money.minus(allocated, spent)), 6)
    )
    code = F.when(is_approval, approval_code).otherwise(allocation_code).cast("int")

    def absorbed(c: Column) -> Column:
        ok = c.isNull()
        return F.struct(
            ok.alias("ok"),
            c.alias("code"),
            _t(F.when(ok & is_approval, money.plus(approved, amount)).otherwise(approved)).alias("approved"),
            _t(F.when(ok & (~is_approval | allocate), money.plus(allocated, amount)).otherwise(allocated)).alias("allocated"),
            F.when(ok & is_approval, F.least(acc["approved_from"], x["date_from"])).otherwise(acc["approved_from"]).alias("approved_from"),
            F.when(ok & is_approval, F.greatest(acc["approved_to"], x["date_to"])).otherwise(acc["approved_to"]).alias("approved_to"),
            (has | (ok & is_approval)).alias("has_approvals"),
        )

    def adjusted(n: Column) -> Column:
        # Expiry clawback after an accepted request.
        expired = ~acc["always_on"] & (n["approved_to"].isNull() | (n["approved_to"] <= as_of))
        claw_approved = (
            n["ok"] & expired & (money.minus(n["approved"], spent) >= money.tolerance())
            & n["approved_from"].isNotNull() & n["approved_to"].isNotNull()
        )
        claw_allocated = n["ok"] & expired & (money.minus(n["allocated"], spent) >= money.tolerance())
        return F.struct(
            n.alias("n"),
            expired.alias("expired"),
            claw_approved.alias("claw_approved"),
            claw_allocated.alias("claw_allocated"),
        )

    def finish(e: Column) -> Column:
        n = e["n"]
        final_approved = _t(F.when(e["claw_approved"], spent).otherwise(n["approved"]))
        final_allocated = _t(F.when(e["claw_allocated"], spent).otherwise(n["allocated"]))
        over = ~acc["always_on"] & (money.plus(final_allocated, money.tolerance()) < spent)
        verdict = F.struct(
            x["seq"].alias("seq"),
            n["ok"].alias("accepted"),
            n["code"].alias("reject_code"),
            _t(F.when(e["claw_approved"], money.minus(spent, n["approved"]))).alias("approval_adjustment"),
            _t(F.when(e["claw_allocated"], money.minus(spent, n["allocated"]))).alias("allocation_adjustment"),
            n["approved_from"].alias("approved_from"),
            n["approved_to"].alias("approved_to"),
            F.when(n["ok"], reason_of(e["expired"], over)).alias("reason"),
        )
        return F.struct(
            known.alias("known"),
            acc["abolished"].alias("abolished"),
            acc["always_on"].alias("always_on"),
            acc["total_cost"].alias("total_cost"),
            n["has_approvals"].alias("has_approvals"),
            final_approved.alias("approved"),
            final_allocated.alias("allocated"),
            n["approved_from"].alias("approved_from"),
            n["approved_to"].alias("approved_to"),
            F.concat(acc["verdicts"], F.array(verdict)).alias("verdicts"),
        )

    return let(code, lambda c: let(absorbed(c), lambda n: let(adjusted(n), finish)))


_VERDICT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reject_code", T.IntegerType()),
    T.StructField("approval_adjustment", T.DecimalType(38, 15)),
    T.StructField("allocation_adjustment", T.DecimalType(38, 15)),
    T.StructField("approved_from", T.DateType()),
    T.StructField("approved_to", T.DateType()),
    T.StructField("reason", T.StringType()),
])


def budget_verdicts(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Verdicts of approval and allocation requests, folded per subscription in seq order.

    ``summary`` is the subscription summary with an ``approvals`` count.  Each
    row gives the request's verdict, the expiry clawbacks that followed it
    and, for accepted ones, the billing reason after it.
    """
    wanted = requests.filter(F.col("kind").isin(APPROVAL, ALLOCATION)).select(
        "subscription_id",
        F.struct(
            F.col("seq"), F.col("kind"), F.col("amount").cast(_TOTAL).alias("amount"), F.col("currency"),
            F.col("date_from"), F.col("date_to"), F.col("allocate"), F.col("force"),
            F.to_date("received_at").alias("as_of"),
        ).alias("request"),
    )
    grouped = wanted.groupBy("subscription_id").agg(F.array_sort(F.collect_list("request")).alias("requests"))
    state = summary.select(
        "subscription_id",
        F.lit(True).alias("known"),
        "abolished",
        F.coalesce("always_on", F.lit(False)).alias("always_on"),
        _t(F.col("total_cost")).alias("total_cost"),
        (F.col("approvals") > 0).alias("has_approvals"),
        _t(F.col("approved")).alias("approved"),
        _t(F.col("allocated")).alias("allocated"),
        "approved_from",
        "approved_to",
    )
    joined = grouped.join(state, "subscription_id", "left")
    start = F.struct(
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("abolished", F.lit(False)).alias("abolished"),
        F.coalesce("always_on", F.lit(False)).alias("always_on"),
        F.coalesce("total_cost", money.zero()).alias("total_cost"),
        F.coalesce("has_approvals", F.lit(False)).alias("has_approvals"),
        F.coalesce("approved", money.zero()).alias("approved"),
        F.coalesce("allocated", money.zero()).alias("allocated"),
        F.col("approved_from"),
        F.col("approved_to"),
        F.array().cast(T.ArrayType(_VERDICT)).alias("verdicts"),
    )
    folded = joined.select("subscription_id", F.aggregate("requests", start, _budget_step)["verdicts"].alias("v"))
    verdicts = folded.select("subscription_id", F.inline("v"))
    return verdicts.join(requests.select("seq", "kind", "ticket", "amount", "date_from", "date_to", "allocate", "force", "admin", "received_at"), "seq")


def approval_verdicts(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("kind") == APPROVAL).select("seq", "accepted", "reject_code")


def allocation_verdicts(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("kind") == ALLOCATION).select("seq", "accepted", "reject_code")


def budget_ledger_rows(verdicts: DataFrame) -> DataFrame:
    """Ledger rows appended for accepted requests.

    An approval appends an approvals row, its ticket suffixed `` (forced)``
    when forced, and with ``allocate`` an equal allocations row under the
    plain ticket; an allocation appends an allocations row.
    """
    accepted = verdicts.filter("accepted")
    force = F.coalesce(F.col("force"), F.lit(False))
    approvals = accepted.filter(F.col("kind") == APPROVAL).select(
        "seq", F.lit("approvals").alias("ledger"), "subscription_id",
        F.when(force, F.concat(F.col("ticket"), F.lit(" (forced)"))).otherwise(F.col("ticket")).alias("ticket"),
        money.money("amount").alias("amount"), "date_from", "date_to",
    )
    with_allocation = accepted.filter((F.col("kind") == APPROVAL) & F.coalesce("allocate", F.lit(False))).select(
        "seq", F.lit("allocations").alias("ledger"), "subscription_id", "ticket",
        money.money("amount").alias("amount"), F.lit(None).cast("date").alias("date_from"), F.lit(None).cast("date").alias("date_to"),
    )
    allocations = accepted.filter(F.col("kind") == ALLOCATION).select(
        "seq", F.lit("allocations").alias("ledger"), "subscription_id", "ticket",
        money.money("amount").alias("amount"), F.lit(None).cast("date").alias("date_from"), F.lit(None).cast("date").alias("date_to"),
    )
    return approvals.unionByName(with_allocation).unionByName(allocations)


def budget_adjustment_rows(verdicts: DataFrame, ticket: str) -> DataFrame:
    """Expiry clawbacks that followed accepted requests, as ledger rows."""
    approvals = verdicts.filter(F.col("approval_adjustment").isNotNull()).select(
        "seq", F.lit("approvals").alias("ledger"), "subscription_id", F.lit(ticket).alias("ticket"),
        F.col("approval_adjustment").alias("amount"), "approved_from", "approved_to",
    ).withColumnsRenamed({"approved_from": "date_from", "approved_to": "date_to"})
    allocations = verdicts.filter(F.col("allocation_adjustment").isNotNull()).select(
        "seq", F.lit("allocations").alias("ledger"), "subscription_id", F.lit(ticket).alias("ticket"),
        F.col("allocation_adjustment").alias("amount"), F.lit(None).cast("date").alias("date_from"), F.lit(None).cast("date").alias("date_to"),
    )
    return approvals.unionByName(allocations)


def recorded_persistence(requests: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every always-on request of a registered subscription, unchanged settings included."""
    return (
        requests.filter(F.col("kind") == PERSISTENCE)
        .join(subscriptions.select("subscription_id"), "subscription_id", "left_semi")
        .select("seq", "subscription_id", "always_on", "admin")
    )


def ledger_event_notices(verdicts: DataFrame | None = None, persistence: DataFrame | None = None) -> DataFrame:
    """One notice per accepted approval, allocation or persistence request."""
    parts = []
    if verdicts is not None:
        parts.append(verdicts.filter("accepted").select(
            "seq", "subscription_id",
            F.when(F.col("kind") == APPROVAL, F.lit(NOTICE_APPROVAL)).otherwise(F.lit(NOTICE_ALLOCATION)).alias("type"),
            money.money("amount").alias("amount"),
        ))
    if persistence is not None:
        parts.append(persistence.select(
            "seq", "subscription_id", F.lit(NOTICE_PERSISTENCE).alias("type"),
            F.lit(None).cast("decimal(28,15)").alias("amount"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def budget_state_transitions(verdicts: DataFrame, desired: DataFrame) -> DataFrame:
    """Desired-state rows appended as accepted requests change each subscription's billing reason."""
    from pyspark.sql import Window

    accepted = verdicts.filter("accepted").select("subscription_id", "seq", "reason")
    latest = latest_by(desired, "subscription_id", "id", ["active", "reason"]).select(
        "subscription_id", F.col("active").alias("_start_active"), F.col("reason").alias("_start_reason")
    )
    order = Window.partitionBy("subscription_id").orderBy("seq")
    chained = accepted.join(latest, "subscription_id", "left").select(
        "*",
        F.lag("reason").over(order).alias("_prev_reason"),
        F.lag("seq").over(order).alias("_prev_seq"),
    )
    first = F.col("_prev_seq").isNull()
    prev_active = F.when(first, F.col("_start_active")).otherwise(F.col("_prev_reason").isNull())
    prev_reason = F.when(first, F.col("_start_reason")).otherwise(F.col("_prev_reason"))
    disable = F.col("reason").isNotNull() & ~F.coalesce((prev_active == F.lit(False)) & prev_reason.eqNullSafe(F.col("reason")), F.lit(False))
    enable = F.col("reason").isNull() & F.coalesce(~prev_active, F.lit(True))
    return chained.filter(disable | enable).select(
        "seq", "subscription_id", F.col("reason").isNull().alias("active"), "reason", prev_reason.alias("previous_reason")
    )


# Funding lines.

_LINE_FIELDS = ["subscription_id", "date_from", "date_to", "amount", "ticket", "priority", "finance_code"]


def finance_create_verdicts(requests: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Create requests with dates widened to whole months and their verdicts."""
    last = latest_by(recoveries, "subscription_id", "id", ["month"]).select(
        "subscription_id", F.col("month").alias("_last_month")
    )
    creates = requests.filter(F.col("kind") == FINANCE_CREATE).withColumns({
        "date_from": month_start("date_from"),
        "date_to": F.last_day("date_to"),
    }).join(last, "subscription_id", "left")
    code = (
        F.when(F.col("date_from") > F.col("date_to"), 1)
        .when(F.col("amount") < 0, 2)
        .when(F.col("_last_month").isNotNull() & (F.col("date_from") <= F.col("_last_month")), 3)
    ).cast("int")
    return creates.withColumn("reject_code", code).withColumn("accepted", F.col("reject_code").isNull()).drop("_last_month")


def created_lines(create_verdicts: DataFrame, funding: DataFrame) -> DataFrame:
    """Accepted creates as new lines with ids after the largest existing id, in seq order."""
    top = funding.agg(F.max("id")).first()[0]
    return assign_ids(create_verdicts.filter("accepted"), top or 0, ["seq"], name="id")


def _finance_step(L: Column):
    def step(acc: Column, x: Column) -> Column:
        line = acc["line"]
        exists = acc["exists"]
        is_line = x["kind"] == F.lit("line")
        is_update = x["kind"] == FINANCE_UPDATE
        is_delete = x["kind"] == FINANCE_DELETE
        from_changes = ~x["date_from"].eqNullSafe(line["date_from"])
        to_changes = ~x["date_to"].eqNullSafe(line["date_to"])
        closed = L.isNotNull()
        update_code = (
            F.when(x["date_to"] <= x["date_from"], 1)
            .when(x["amount"] < 0, 2)
            .when(~exists, 3)
            .when(~x["subscription_id"].eqNullSafe(line["subscription_id"]), 4)
            .when(closed & from_changes & (line["date_from"] <= L), 5)
            .when(closed & from_changes & (x["date_from"] <= L), 6)
            .when(closed & to_changes & (x["date_to"] <= L), 7)
            .when(closed & to_changes & (line["date_to"] <= L), 8)
        )
        delete_code = (
            F.when(~exists, 1)
            .when(~F.coalesce(x["subscription_id"] == line["subscription_id"], F.lit(False)), 2)
            .when(acc["charged"], 3)
        )
        code = F.when(is_update, update_code).when(is_delete, delete_code).cast("int")

        def finish(c: Column) -> Column:
            ok = ~is_line & c.isNull()
            new_values = F.struct(*[x[f].alias(f) for f in _LINE_FIELDS])
            new_line = F.when(is_line | (ok & is_update), new_values).otherwise(line)
            new_exists = F.when(is_line, F.lit(True)).when(ok & is_delete, F.lit(False)).otherwise(exists)
            verdict = F.struct(
                x["seq"].alias("seq"), x["kind"].alias("kind"), ok.alias("accepted"), c.alias("reject_code"),
                line.alias("before"), x["received_at"].alias("received_at"),
            )
            return F.struct(
                new_exists.alias("exists"),
                acc["charged"].alias("charged"),
                new_line.alias("line"),
                F.when(ok | (is_line & (x["seq"] >= 0)), x["seq"]).otherwise(acc["last_seq"]).alias("last_seq"),
                F.when(is_line, acc["verdicts"]).otherwise(F.concat(acc["verdicts"], F.array(verdict))).alias("verdicts"),
            )

        return let(code, finish)
    return step


def fold_finance_changes(requests: DataFrame, funding: DataFrame, recoveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fold updates and deletes over each funding line in seq order.

    Returns (verdicts, lines): a verdict with the line's before-image per
    update or delete, and the lines after every accepted change with the seq
    of the last accepted request that touched them.  Lines made by accepted
    creates exist from their request's seq on.
    """
    creates = finance_create_verdicts(requests, recoveries)
    made = created_lines(creates, funding)
    last_closed = recoveries.agg(F.max("month")).first()[0]
    charged = recoveries.select(F.col("finance_id").alias("id")).distinct().withColumn("_charged", F.lit(True))

    line_events = funding.select(
        "id", F.lit(-1).cast("long").alias("seq"), F.lit("line").alias("kind"), *_LINE_FIELDS,
        F.lit(None).cast("timestamp").alias("received_at"),
    ).unionByName(made.select(
        "id", "seq", F.lit("line").alias("kind"), *_LINE_FIELDS, F.lit(None).cast("timestamp").alias("received_at"),
    ))
    change_events = requests.filter(F.col("kind").isin(FINANCE_UPDATE, FINANCE_DELETE)).select(
        F.col("finance_id").alias("id"), "seq", "kind",
        *[F.col(c).cast("decimal(28,15)").alias(c) if c == "amount" else F.col(c) for c in _LINE_FIELDS],
        "received_at",
    )
    events = line_events.unionByName(change_events).select(
        "id", F.struct("seq", "kind", *_LINE_FIELDS, "received_at").alias("event")
    )
    grouped = (
        events.groupBy("id").agg(F.array_sort(F.collect_list("event")).alias("events"))
        .join(charged, "id", "left")
    )
    line_type = T.StructType([
        T.StructField("subscription_id", T.StringType()), T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()), T.StructField("amount", T.DecimalType(28, 15)),
        T.StructField("ticket", T.StringType()), T.StructField("priority", T.IntegerType()),
        T.StructField("finance_code", T.StringType()),
    ])
    verdict_type = T.ArrayType(T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("kind", T.StringType()),
        T.StructField("accepted", T.BooleanType()), T.StructField("reject_code", T.IntegerType()),
        T.StructField("before", line_type), T.StructField("received_at", T.TimestampType()),
    ]))
    start = F.struct(
        F.lit(False).alias("exists"),
        F.coalesce("_charged", F.lit(False)).alias("charged"),
        F.lit(None).cast(line_type).alias("line"),
        F.lit(None).cast("long").alias("last_seq"),
        F.array().cast(verdict_type).alias("verdicts"),
    )
    folded = grouped.select("id", F.aggregate("events", start, _finance_step(F.lit(last_closed).cast("date"))).alias("s"))
    verdicts = folded.select("id", F.inline("s.verdicts"))
    lines = folded.filter("s.exists").select("id", "s.line.*", F.col("s.last_seq").alias("last_seq"))
    return verdicts, lines


def finance_history(verdicts: DataFrame) -> DataFrame:
    """Before-images of lines for every accepted update or delete, stamped with the request time."""
    return verdicts.filter("accepted").select(
        "seq", "id", *[F.col("before")[c].alias(c) for c in _LINE_FIELDS], F.col("received_at").alias("time_deleted")
    )
