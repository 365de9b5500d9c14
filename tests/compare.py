"""Comparing a Spark result with the reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row

from spendledger.sources.tables import LEDGER_TABLES


def _norm(value):
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        if math.isinf(value) or math.isnan(value):
            return value
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LEDGER_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def rows_of(df) -> list[tuple]:
    return [_norm(r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False):
    got = rows_of(df)
    want = [_norm(r) for r in duck(folder, sql)]
    if ordered:
        assert got == want
        return
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} (got {len(got)}, want {len(want)})"
