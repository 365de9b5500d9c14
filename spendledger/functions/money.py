"""Exact money arithmetic.

Money is ``decimal(28,15)`` and sums are ``decimal(38,15)``.  Adding two
``decimal(38,15)`` values in Spark drops to scale 14, so operands are cast to
``decimal(36,15)`` first and results back to ``decimal(38,15)``; no digit is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendledger.config import TOLERANCE
from spendledger.schemas import MONEY, TOTAL

WORK = T.DecimalType(36, 15)


def _c(col) -> Column:
    if isinstance(col, Column):
        return col
    if isinstance(col, str):
        return F.col(col)
    return F.lit(str(col)).cast(WORK)


def total(col) -> Column:
    return _c(col).cast(TOTAL)


def money(col) -> Column:
    return _c(col).cast(MONEY)


def plus(*cols) -> Column:
    out = _c(cols[0]).cast(WORK)
    for col in cols[1:]:
        out = (out + _c(col).cast(WORK)).cast(WORK)
    return out.cast(TOTAL)


def minus(a, b) -> Column:
    return (_c(a).cast(WORK) - _c(b).cast(WORK)).cast(TOTAL)


def negate(a) -> Column:
    return (-_c(a).cast(WORK)).cast(TOTAL)


def tolerance() -> Column:
    return F.lit(TOLERANCE).cast(WORK)


def zero() -> Column:
    return F.lit(0).cast(TOTAL)


def sum_or_zero(col) -> Column:
    """Sum of money; 0 when nothing or only nulls are summed."""
    return F.coalesce(F.sum(_c(col)), F.lit(0)).cast(TOTAL)


def round_half_even(col, scale: int = 2) -> Column:
    return F.bround(_c(col), scale)
