"""Snapshot and table writers.

- ``write_csv_snapshot``: a CSV folder with headers (one part file for short
  rankings), replacing the previous snapshot; an empty result leaves the
  previous snapshot in place.
- ``write_parquet``: a Parquet folder, replacing earlier output.
- ``append_batch``: idempotent append of one micro-batch's rows, as the
  ``batch_id=<n>`` partition of a Parquet folder. A replayed batch rewrites
  its own partition, so every row lands exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirestream.sources.snapshots import CSV_OPTIONS, with_escaped_text


def write_csv_snapshot(
    df: DataFrame,
    path: str,
    keep_previous_if_empty: bool = True,
    order: Sequence[Column] | None = None,
    one_part: bool = True,
) -> bool:
    """Replace the snapshot at ``path`` with ``df``. Returns whether it wrote.

    A ranking is short and goes to one part file, which only the finished rows
    reach. A result that grows with time (``one_part=False``) keeps the parts
    it was computed in. With ``order`` the rows are sorted within each part.
    """
    if keep_previous_if_empty and df.isEmpty():
        return False
    rows = with_escaped_text(df.repartition(1) if one_part else df)
    if order:
        rows = rows.sortWithinPartitions(*order)
    rows.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return True


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def append_batch(df: DataFrame, path: str, batch_id: int, column: str = "batch_id") -> None:
    """Write ``df`` as partition ``<column>=<batch_id>`` of ``path``, replacing only that partition."""
    (
        df.withColumn(column, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
