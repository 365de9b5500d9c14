"""Spend reports over the usage store: totals, monthly breakdowns, resource views, forecasts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendledger.functions import money
from spendledger.functions.frames import month_start, within_dates

# Column names of the downloadable usage statement, in file order.
CSV_HEADER = (
    "Account name", "Account owner", "Date", "Product", "Quantity", "Effective price", "Cost",
    "Amortised cost", "Total cost", "Resource location", "Consumed service", "Recourse name",
)
CSV_FIELDS = (
    "account_name", "account_owner_id", "date", "product", "quantity", "effective_price", "cost",
    "amortised_cost", "total_cost", "resource_location", "consumed_service", "resource_name",
)


def total_usage(store: DataFrame, start, end) -> DataFrame:
    """One row: first and latest usage day and cost sums over ``start <= date < end``."""
    rows = within_dates(store, start, end)
    return rows.agg(
        F.min("date").alias("first_usage"),
        F.max("date").alias("latest_usage"),
        money.sum_or_zero("cost").alias("cost"),
        money.sum_or_zero("amortised_cost").alias("amortised_cost"),
        money.sum_or_zero("total_cost").alias("total_cost"),
    )


def usage_since(store: DataFrame, since, sub_ids=None) -> DataFrame:
    """Line items dated on or after ``since`` of the chosen subscriptions, newest first."""
    rows = within_dates(store, since)
    if sub_ids is not None:
        rows = rows.filter(F.col("subscription_id").isin(list(sub_ids)))
    return rows.select(
        "subscription_id", "date", "id", "product", "resource_id", "tags", "cost", "amortised_cost", "total_cost"
    ).orderBy(F.col("date").desc())


def monthly_cost_breakdown(store: DataFrame, since) -> DataFrame:
    """Per subscription and month since ``since``: the three cost sums to 2 places and a label like Sep-2025."""
    rows = within_dates(store, since)
    sums = rows.groupBy("subscription_id", month_start("date").alias("month")).agg(
        money.sum_or_zero("cost").alias("cost"),
        money.sum_or_zero("amortised_cost").alias("amortised_cost"),
        money.sum_or_zero("total_cost").alias("total_cost"),
    )
    cents = "decimal(38,2)"
    return sums.select(
        "subscription_id", "month", F.date_format("month", "MMM-yyyy").alias("label"),
        money.round_half_even("cost").cast(cents).alias("cost"),
        money.round_half_even("amortised_cost").cast(cents).alias("amortised_cost"),
        money.round_half_even("total_cost").cast(cents).alias("total_cost"),
    ).orderBy(F.col("month").desc())


def resource_type() -> "F.Column":
    """The two path segments after /providers/ in resource_id, joined by /, or null."""
    found = F.regexp_extract(F.col("resource_id"), r"/providers/([^/]+/[^/]+)", 1)
    return F.when(found != "", found)


def cost_by_resource(store: DataFrame, start, end, grain: str = "month", accumulate: bool = False) -> DataFrame:
    """Spend by resource type with side totals by service, location and resource group.

    Each line is counted once per dimension; null values form their own group.
    With ``accumulate`` the amount is a running total over periods within
    (dimension, value).
    """
    if grain not in ("day", "month"):
        raise ValueError("grain is day or month")
    rows = within_dates(store, start, end)
    period = F.col("date") if grain == "day" else month_start("date")
    pairs = F.array(
        F.struct(F.lit("resource_type").alias("dimension"), resource_type().alias("value")),
        F.struct(F.lit("service").alias("dimension"), F.col("consumed_service").alias("value")),
        F.struct(F.lit("location").alias("dimension"), F.col("resource_location").alias("value")),
        F.struct(F.lit("resource_group").alias("dimension"), F.col("resource_group").alias("value")),
    )
    exploded = rows.select(period.alias("period"), "total_cost", F.inline(pairs))
    sums = exploded.groupBy("dimension", "value", "period").agg(F.sum("total_cost").cast("decimal(38,15)").alias("amount"))
    if accumulate:
        running = Window.partitionBy("dimension", "value").orderBy("period").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = sums.withColumn("amount", F.sum("amount").over(running).cast("decimal(38,15)"))
    return sums.select("dimension", "value", "period", "amount")


# The resource views the usage page offers: a period relative to a day, its grain and whether it accumulates.
COST_VIEWS = {
    "last_six_months": ("month", False),
    "last_thirty_days": ("day", False),
    "this_month": ("day", True),
    "this_year": ("month", True),
}


def cost_view_period(view: str, as_of) -> tuple:
    """(start, end, grain, accumulate) of a named resource view on day ``as_of`` (end exclusive)."""
    import datetime as dt

    grain, accumulate = COST_VIEWS[view]
    end = as_of + dt.timedelta(days=1)
    if view == "last_six_months":
        month, year = as_of.month - 5, as_of.year
        while month < 1:
            month, year = month + 12, year - 1
        start = dt.date(year, month, 1)
    elif view == "last_thirty_days":
        start = end - dt.timedelta(days=30)
    elif view == "this_month":
        start = as_of.replace(day=1)
    else:
        start = as_of.replace(month=1, day=1)
    return start, end, grain, accumulate


def cost_view(store: DataFrame, view: str, as_of) -> DataFrame:
    """One of the named resource views, as ``cost_by_resource`` rows."""
    start, end, grain, accumulate = cost_view_period(view, as_of)
    return cost_by_resource(store, start, end, grain, accumulate)


def approx_resource_counts(store: DataFrame, relative_error: float | None = None) -> DataFrame:
    """Distinct resource_id values billed per subscription and month, for estate sizing.

    By default the count is exact: distinct (subscription, month, resource)
    tuples are combined map-side and shuffled once, which is cheaper than a
    fine sketch when there are many small groups.  With ``relative_error``
    a HyperLogLog++ sketch of that relative standard error is used instead,
    whose memory per group does not grow with the number of resources.
    """
    month = month_start("date").alias("month")
    if relative_error is None:
        counted = F.count_distinct("resource_id")
    else:
        counted = F.approx_count_distinct("resource_id", rsd=relative_error)
    return store.groupBy("subscription_id", month).agg(counted.cast("double").alias("resources"))


def _csv_text(col) -> "F.Column":
    text = F.col(col).cast("string")
    text = F.regexp_replace(text, "[\r\n]", "")
    text = F.replace(text, F.lit("  "), F.lit(" "))
    return F.coalesce(text, F.lit("None"))


def usage_statement(store: DataFrame, since) -> DataFrame:
    """The twelve statement fields as cleaned text per line since ``since``, newest first."""
    rows = within_dates(store, since)
    return rows.select("subscription_id", *[_csv_text(c).alias(c) for c in CSV_FIELDS]).orderBy(F.col("date").desc())


def write_usage_statements(statement: DataFrame, path: str) -> None:
    """One fully quoted CSV file per subscription, with the statement header."""
    renamed = statement.select("subscription_id", *[F.col(c).alias(h) for c, h in zip(CSV_FIELDS, CSV_HEADER)])
    (
        renamed.repartition("subscription_id")
        .sortWithinPartitions("subscription_id", F.col("Date").desc())
        .write.mode("overwrite")
        .partitionBy("subscription_id")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def month_end_forecast(store: DataFrame, allocations_total: DataFrame, as_of, window_days: int = 30) -> DataFrame:
    """Month-end spend forecast and allocation exhaustion date per subscription.

    The daily run rate is the mean daily spend over the ``window_days`` days
    up to ``as_of``; the month's forecast is its spend so far plus that rate
    for the days left.  Exhaustion is when lifetime spend at that rate would
    reach the allocation: ``as_of`` when it already has, null when the rate
    is not positive or the day lies past the year 9999.  A subscription with an allocation and no usage yet has
    a row as well.
    """
    as_of_col = F.lit(as_of).cast("date")
    first_day = F.trunc(as_of_col, "month")
    window_start = F.date_sub(as_of_col, window_days - 1)
    per_sub = store.filter(F.col("date") <= as_of_col).groupBy("subscription_id").agg(
        money.sum_or_zero("total_cost").alias("total_cost"),
        F.sum(F.when(F.col("date") >= first_day, F.col("total_cost"))).cast("decimal(38,15)").alias("month_to_date"),
        F.sum(F.when(F.col("date") >= window_start, F.col("total_cost"))).cast("decimal(38,15)").alias("recent"),
    )
    rate = (F.coalesce(F.col("recent"), F.lit(0)).cast("double") / F.lit(float(window_days)))
    days_left = F.datediff(F.last_day(as_of_col), as_of_col)
    remaining = money.minus(F.coalesce(F.col("allocated"), money.zero()), "total_cost")
    days_funded = F.ceil(remaining.cast("double") / F.when(rate > 0, rate))
    calendar_left = F.datediff(F.lit("9999-12-31").cast("date"), as_of_col)
    funded = allocations_total.filter(F.col("allocated") != 0)
    joined = per_sub.join(funded, "subscription_id", "full").withColumn("total_cost", F.coalesce("total_cost", money.zero()))
    return joined.select(
        "subscription_id",
        first_day.alias("month"),
        F.coalesce("month_to_date", money.zero()).alias("month_to_date"),
        rate.alias("daily_rate"),
        (F.coalesce(F.col("month_to_date"), F.lit(0)).cast("double") + rate * days_left).alias("forecast_month_end"),
        F.coalesce(F.col("allocated"), money.zero()).alias("allocated"),
        "total_cost",
        remaining.alias("remaining"),
        F.when(remaining <= 0, as_of_col)
        .when(days_funded <= calendar_left, F.date_add(as_of_col, days_funded.cast("int")))
        .alias("exhaustion_date"),
    )


def spend_spikes(store: DataFrame, window: int = 21, factor="3") -> DataFrame:
    """Days on which a subscription spent more than ``factor`` times its usual amount.

    Usual is the median spend of its ``window`` (odd) usage days just before,
    however far back; earlier spikes count among them.  A subscription's lines
    are summed by day before its days are ordered, so many lines cost no more.
    """
    if window < 1 or window % 2 == 0:
        raise ValueError("the median needs an odd number of days")
    daily = store.groupBy("subscription_id", "date").agg(money.sum_or_zero("total_cost").alias("spend"))
    before = Window.partitionBy("subscription_id").orderBy("date").rowsBetween(-window, -1)
    judged = daily.withColumn("_before", F.collect_list("spend").over(before)).filter((F.size("_before") == window) & (F.col("spend") > 0))
    usual = F.element_at(F.sort_array("_before"), window // 2 + 1)
    # Narrower, so that the product keeps every decimal place.
    times = F.col("usual").cast("decimal(32,15)") * F.lit(Decimal(str(factor)))
    return judged.withColumn("usual", usual).filter(F.col("spend") > times).select(
        "subscription_id", "date", "spend", "usual", money.minus("spend", "usual").alias("excess"))


def showback_by_tag(store: DataFrame, tag: str) -> DataFrame:
    """Each subscription's monthly spend by the project its lines name under ``tag``, with untagged spend shared out.

    Keys and values count in lower case without blanks around them; of several
    values for a key the first in code point order counts.  What carries no tag
    is shared among projects in proportion to what they spent, or stays on a row
    without a project when none has spent anything.
    """
    plain = lambda text: F.lower(F.trim(text))
    named = F.filter(F.map_entries("tags"), lambda entry: (plain(entry["key"]) == plain(F.lit(tag))) & (plain(entry["value"]) != ""))
    project = F.array_min(F.transform(named, lambda entry: plain(entry["value"])))
    spent = store.groupBy("subscription_id", month_start("date").alias("month"), project.alias("project")).agg(money.sum_or_zero("total_cost").alias("own"))
    month = Window.partitionBy("subscription_id", "month")
    tagged = F.col("project").isNotNull()
    paying = tagged & (F.col("own") > 0)
    both = spent.withColumns({
        "base": F.sum(F.when(paying, F.col("own"))).over(month), "untagged": F.coalesce(F.sum(F.when(~tagged, F.col("own"))).over(month), money.zero())})
    share = F.when(paying, F.col("untagged").cast("double") * (F.col("own").cast("double") / F.col("base").cast("double")))
    return both.filter(tagged | F.col("base").isNull()).select(
        "subscription_id", "month", "project", F.when(tagged, F.col("own")).otherwise(money.zero()).alias("own_cost"),
        F.when(tagged, F.coalesce(share, F.lit(0.0))).otherwise(F.col("untagged").cast("double")).alias("shared_cost"))


def spend_up_to(questions: DataFrame, store: DataFrame) -> DataFrame:
    """Add ``spent``, the subscription's whole spend dated up to ``day``, to every question.

    Days with spend and questions are sorted together, so one running sum answers
    them all without a join over ranges of dates.
    """
    own = [c for c in questions.columns if c not in ("subscription_id", "day")]
    daily = store.join(questions.select("subscription_id").distinct(), "subscription_id", "left_semi").groupBy(
        "subscription_id", F.col("date").alias("day")).agg(money.sum_or_zero("total_cost").alias("cost"))
    asked = questions.select("subscription_id", "day", F.struct(F.lit(True).alias("asked"), *own).alias("question"))
    # By default a window takes in all rows of the same day.
    upto = Window.partitionBy("subscription_id").orderBy("day")
    answered = daily.unionByName(asked, allowMissingColumns=True).withColumn("spent", F.coalesce(F.sum("cost").over(upto), money.zero()).cast("decimal(38,15)"))
    return answered.filter(F.col("question").isNotNull()).select("subscription_id", "day", "spent", *[F.col("question")[c].alias(c) for c in own])
