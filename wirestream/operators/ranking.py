"""Rankings and top-k.

Ties are broken by the key, ascending by code point (Spark compares strings
by UTF-8 bytes, which orders like code points), nulls last, so every ranking
is deterministic. A global top-k plans as ``TakeOrderedAndProject`` (a bounded
heap per task, no full sort); a per-group top-k uses ``row_number`` with a
rank filter, which Spark turns into a partial per-task group limit before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(count_col: str, key_cols: Sequence[str]) -> list[Column]:
    """Count descending, then keys ascending with nulls last."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in key_cols]


def ranked(df: DataFrame, count_col: str, key_cols: Sequence[str]) -> DataFrame:
    """The whole table in ranking order."""
    return df.orderBy(*rank_order(count_col, key_cols))


def top_k(df: DataFrame, k: int, count_col: str, key_cols: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ranking order."""
    return df.orderBy(*rank_order(count_col, key_cols)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    count_col: str,
    key_cols: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Per group, the first ``k`` rows in ranking order with a gapless ``rank``."""
    w = Window.partitionBy(*group_cols).orderBy(*rank_order(count_col, key_cols))
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= k)
    )
