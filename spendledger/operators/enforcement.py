"""How promptly subscriptions stop after they are to be switched off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendledger.functions import money
from spendledger.operators.spend import spend_up_to

RUNNING_STATES = ("Enabled", "PastDue")


def switch_offs(desired: DataFrame) -> DataFrame:
    """Desired-state rows that turn a subscription off, and when it is next to be on again."""
    rows = Window.partitionBy("subscription_id").orderBy("id")
    backwards = Window.partitionBy("subscription_id").orderBy(F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)
    states = desired.select(
        "id", "subscription_id", "reason", "active", F.col("time_created").alias("off_from"), F.lag("active").over(rows).alias("before"),
        F.last(F.when(F.col("active"), F.col("time_created")), ignorenulls=True).over(backwards).alias("off_until"))
    return states.filter(~F.col("active") & F.coalesce("before", F.lit(True))).drop("active", "before")


def observed_stops(offs: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``stopped_at``, the first moment while it was to be off at which a subscription was seen not running.

    Reports and switch-offs are sorted together by time: the reports received so
    far tell the state at the switch-off, those after it the next stop.
    """
    moments = reports.groupBy("subscription_id", F.col("received_at").alias("at")).agg(F.max(F.struct("report_id", "state")).alias("report"))
    asked = offs.select("subscription_id", F.col("off_from").alias("at"), F.struct("id", "reason", "off_from", "off_until").alias("off"))
    both = moments.unionByName(asked, allowMissingColumns=True).withColumn("asks", F.col("off").isNotNull())
    forward = Window.partitionBy("subscription_id").orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = Window.partitionBy("subscription_id").orderBy(F.desc("at"), F.desc("asks")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A report that arrives after one with a higher id changes nothing.
    both = both.withColumn("state", F.max("report").over(forward)["state"])
    both = both.withColumn("stopped", F.coalesce(~F.col("state").isin(*RUNNING_STATES), F.lit(False)))
    both = both.withColumn("next_stop", F.last(F.when(F.col("stopped"), F.col("at")), ignorenulls=True).over(backward))
    in_time = F.col("off.off_until").isNull() | (F.col("next_stop") < F.col("off.off_until"))
    return both.filter("asks").select("subscription_id", "off.*", F.when(in_time, F.col("next_stop")).alias("stopped_at"))


def enforcement_lag(desired: DataFrame, reports: DataFrame, store: DataFrame) -> DataFrame:
    """Every switch-off with the moment it took effect, and what was spent until then and afterwards.

    Spend is dated by day: the day of the switch-off counts as before it, the day
    of the stop as still running.
    """
    offs = observed_stops(switch_offs(desired), reports)
    day = lambda moment: F.to_date(moment)
    start = day("off_from")
    end = F.greatest(start, F.coalesce(day("off_until"), F.lit("9999-12-31").cast("date")))
    stop = F.coalesce(day("stopped_at"), end)
    bounds = F.array(*[F.struct(F.lit(name).alias("bound"), at.alias("day")) for name, at in (("start", start), ("stop", stop), ("end", end))])
    own = ["id", "subscription_id", "reason", "off_from", "stopped_at", "off_until"]
    asked = offs.select(*own, F.explode(bounds).alias("at")).select(*own, "at.*")
    spent = lambda bound: F.max(F.when(F.col("bound") == bound, F.col("spent")))
    return spend_up_to(asked, store).groupBy(*own).agg(
        money.minus(spent("stop"), spent("start")).alias("running_cost"), money.minus(spent("end"), spent("stop")).alias("stopped_cost"))
