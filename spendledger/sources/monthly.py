"""Tables kept by month, of which a run replaces whole months at once."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendledger.sources.store import Store


class MonthlyTables:
    """Tables whose months are replaced together.

    A run writes the months it changes next to the old ones and then records,
    in one small table, which version of each month counts and how far the input
    was taken in.  A run that is stopped before has changed nothing, and the next
    one does its work again.
    """

    def __init__(self, store: Store, name: str):
        self.store, self.name = store, name
        self.run = 0
        while store.exists(f"{name}/commits/{self.run + 1}/_SUCCESS"):
            self.run += 1
        rows = store.read(f"{name}/commits/{self.run}").collect() if self.run else []
        self.versions: dict[dt.date, int] = {r["month"]: r["version"] for r in rows if r["month"]}
        self.taken: dict[str, int] = {r["input"]: r["version"] for r in rows if r["input"]}

    def replace(self, months: list[dt.date], taken: dict[str, int], **tables: DataFrame) -> None:
        """Replace ``months`` in every table by the rows given, which have a ``month``; months without rows become empty."""
        self.run += 1
        for table, rows in tables.items():
            self.store.write(rows, f"{self.name}/{table}/version={self.run}", partition_by=["month"])
        self.versions |= dict.fromkeys(months, self.run)
        self.taken |= taken
        rows = [(month, None, version) for month, version in self.versions.items()] + [(None, name, n) for name, n in self.taken.items()]
        self.store.write(self.store.spark.createDataFrame(rows, "month date, input string, version int").coalesce(1), f"{self.name}/commits/{self.run}")

    def read(self, table: str, like: DataFrame) -> DataFrame:
        """The current months of a table with the columns of ``like``; only their folders are scanned."""
        path = f"{self.name}/{table}"
        if not self.versions:
            return like.limit(0)
        by_version: dict[int, list[dt.date]] = {}
        for month, version in self.versions.items():
            by_version.setdefault(version, []).append(month)
        current = reduce(lambda a, b: a | b, [(F.col("version") == v) & F.col("month").isin(months) for v, months in by_version.items()])
        schema = T.StructType([*like.schema.fields, T.StructField("version", T.IntegerType())])
        if "month" not in like.columns:
            schema.add("month", "date")
        return self.store.read(path, schema).filter(current).select(*like.columns)
