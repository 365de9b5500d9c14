"""Reusable DataFrame shapes: latest row per key and id assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendledger.sources.store import Store


def latest_by(df: DataFrame, key: str | list[str], order: str, columns: list[str]) -> DataFrame:
    """One row per key holding ``columns`` of the row with the highest ``order``.

    Written as ``max_by`` so the work is a partial aggregate: a key that holds
    a large share of the rows is combined map-side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(c) for c in [order] + columns])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order)).alias("_latest"))
        .select(*keys, *[F.col("_latest")[c].alias(c) for c in [order] + columns])
    )


def assign_ids(df: DataFrame, start, order: list, name: str = "id") -> DataFrame:
    """Give rows consecutive ids from ``start + 1`` in ``order``, without a single-task window.

    Rows are range-partitioned by ``order``; each partition's row count is a
    small table from which the partitions' offsets are computed.  Which
    partition a row falls in may change from one evaluation to the next, so the
    rows are written with their partition number first, then counted and numbered.
    ``start`` is the largest id already taken.
    """
    placed = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    ordered = Store(df.sparkSession, job="ids").write(placed, "rows")
    # One row per partition: the running sum over it and its broadcast are bounded by the partition count.
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.lit(int(start or 0)) + F.col("_before") + F.row_number().over(within)).cast("long"))
        .drop("_part", "_before")
    )


# Largest number of rows a table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Days between 0001-01-01 and 9999-12-31: no table keyed by one date can have more rows.
CALENDAR_DAYS = 3_652_059


def broadcast_bounded(df: DataFrame, max_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when ``max_rows``, a proven bound on its rows, is within ``limit``.

    Past the limit the join is left to the planner and AQE, which shuffle
    both sides or broadcast at run time from measured sizes.
    """
    return F.broadcast(df) if max_rows <= limit else df


def month_start(col) -> "F.Column":
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def within_dates(df: DataFrame, start=None, end=None, end_inclusive: bool = False) -> DataFrame:
    """Rows with ``start <= date < end`` (or ``<= end``); either bound may be None.

    When the frame carries the store's ``month`` partition column the same
    bounds are applied to it, so whole month partitions are skipped at the scan.
    """
    date = F.col("date")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (date >= F.lit(start))
    if end is not None:
        cond = cond & ((date <= F.lit(end)) if end_inclusive else (date < F.lit(end)))
    if "month" in df.columns:
        if start is not None:
            cond = cond & (F.col("month") >= F.trunc(F.lit(start), "month"))
        if end is not None:
            cond = cond & (F.col("month") <= F.trunc(F.lit(end), "month"))
    return df.filter(cond)
