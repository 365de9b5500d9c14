"""Text cleaning for feed strings and role lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendledger.schemas import ROLE_FIELDS, ROLE_KEY_FIELDS

NUL = "\u0000"
NUL_TEXT = "NUL"


def clean_text(col: Column | str) -> Column:
    """Replace every U+0000 with the three characters NUL; nulls stay null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(NUL), F.lit(NUL_TEXT))


def clean_roles(col: Column | str) -> Column:
    """Clean every string field of every role, keeping order, nulls and empty lists."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(
        c,
        lambda role: F.when(role.isNull(), role).otherwise(
            F.struct(*[clean_text(role[name]).alias(name) for name in ROLE_FIELDS])
        ),
    )


def role_keys(col: Column | str) -> Column:
    """Project roles to (role_name, display_name, mail); a null list becomes empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(
        F.coalesce(c, F.array()),
        lambda role: F.struct(*[role[name].alias(name) for name in ROLE_KEY_FIELDS]),
    )


def list_difference(left: Column, right: Column) -> Column:
    """Elements of ``left`` equal to no element of ``right``, order and repeats kept, nulls equal."""
    return F.filter(left, lambda x: ~F.exists(right, lambda y: x.eqNullSafe(y)))


def name_or_id(name: Column, subscription_id: Column) -> Column:
    """The name, or the id when the name is null or empty."""
    return F.coalesce(F.nullif(name, F.lit("")), subscription_id)
