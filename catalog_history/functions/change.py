"""Change rules between a staged row and a stored version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(left: Column, right: Column, null_safe: bool = False) -> Column:
    """Whether two values count as different.

    Default rule: both values present and unequal; a null on either side is
    never a difference. With ``null_safe``, null against a value also differs
    and null against null does not. The result is never null.
    """
    if null_safe:
        return ~left.eqNullSafe(right)
    return F.coalesce(left.isNotNull() & right.isNotNull() & (left != right), F.lit(False))


def any_differs(left: str, right: str, columns: Sequence[str], null_safe: bool = False) -> Column:
    """True when any of ``columns`` differs between the struct/aliases ``left`` and ``right``."""
    out = F.lit(False)
    for c in columns:
        out = out | differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"), null_safe)
    return out


def differing_columns(
    left: str, right: str, columns: Sequence[str], null_safe: bool = False
) -> Column:
    """ARRAY<STRING> of the names in ``columns`` that differ, in the given order."""
    names = [
        F.when(differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"), null_safe), F.lit(c))
        for c in columns
    ]
    return F.filter(F.array(*names), lambda x: x.isNotNull())
