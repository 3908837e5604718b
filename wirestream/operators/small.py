"""Size-checked use of small tables: literal sets and broadcast joins.

A small side is only inlined or broadcast after a bounded count proves it
small (``limit(bound + 1).count()`` reads at most ``bound + 1`` rows). Beyond
the bound the operators fall back to a shuffle join, so nothing unbounded is
ever shipped to the driver or to every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest set inlined as a literal IN-list (becomes a hashed InSet in codegen).
MAX_INLINE_VALUES = 10_000

# Largest table broadcast to every executor.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_count(df: DataFrame, bound: int) -> int:
    """Row count of ``df`` if it is at most ``bound``, else ``bound + 1``."""
    return df.limit(bound + 1).count()


def distinct_values_if_small(df: DataFrame, column: str, bound: int = MAX_INLINE_VALUES) -> list | None:
    """Distinct non-null values of one column, or None when there are more than ``bound``.

    One job reads at most ``bound + 1`` distinct values, so the driver never
    receives more than that.
    """
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    rows = values.limit(bound + 1).collect()
    if len(rows) > bound:
        return None
    return sorted(r[0] for r in rows)


def join_small(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    bound: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join, broadcasting ``right`` only when a bounded count proves it small."""
    if bounded_count(right, bound) <= bound:
        right = F.broadcast(right)
    return left.join(right, on, how)


def drop_members(
    df: DataFrame,
    column: str,
    members: DataFrame,
    member_column: str,
    bound: int = MAX_INLINE_VALUES,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not among ``members[member_column]``.

    Small member sets (the usual stopword list) become a literal set test;
    larger ones an anti-join with a size-checked broadcast.
    """
    values = distinct_values_if_small(members, member_column, bound)
    if values is not None:
        if not values:
            return df
        return df.where(~F.col(column).isin(values))
    other = members.select(F.col(member_column).alias("__member")).distinct()
    return join_small(df, other, F.col(column) == F.col("__member"), "left_anti")
