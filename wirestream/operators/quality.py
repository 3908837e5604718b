"""Feed quality: per-record flags, a daily arrival report and repeated ids.

The checks never drop a row. Repeated ids are found with a partially
aggregated count per id, so an id sent thousands of times is combined inside
each task; the flag is joined back against that compact per-id table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestream.functions.text import blank
from wirestream.functions.time import utc_date

# The topics a well-formed record carries in ``category``, exactly as spelled.
KNOWN_CATEGORIES = ("world", "politics", "business", "tech", "sports", "health", "science")

# A row is late when its timestamp is more than this many seconds before its file's arrival.
LATE_AFTER_SECONDS = 120

VERSION_FIELDS = ("timestamp", "source", "category", "headline", "url")


def _late(ts: str = "timestamp", arrival: str = "file_time", seconds: int = LATE_AFTER_SECONDS):
    return F.coalesce(
        F.col(ts) < F.col(arrival) - F.make_dt_interval(secs=F.lit(seconds)), F.lit(False)
    )


def repeated_ids(records: DataFrame) -> DataFrame:
    """``id``: non-null ids that occur in more than one row."""
    return (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("id")
    )


def validate_records(
    records: DataFrame,
    categories: Sequence[str] = KNOWN_CATEGORIES,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> DataFrame:
    """One row per record: ``id, file_name`` and never-null boolean flags.

    ``missing_id``, ``missing_time``, ``late``, ``future``, ``missing_source``,
    ``unknown_category``, ``empty_headline`` and ``repeated_id``.
    """
    repeated = repeated_ids(records).select("id", F.lit(True).alias("__rep"))
    flagged = records.select(
        "id",
        "file_name",
        blank("id").alias("missing_id"),
        F.col("timestamp").isNull().alias("missing_time"),
        _late(seconds=late_after_seconds).alias("late"),
        F.coalesce(F.col("timestamp") > F.col("file_time"), F.lit(False)).alias("future"),
        blank("source").alias("missing_source"),
        (F.col("category").isNull() | ~F.col("category").isin(list(categories))).alias("unknown_category"),
        blank("headline").alias("empty_headline"),
    )
    # Null ids match nothing; kept out of the join, they do not all land in one of its tasks.
    without_id = flagged.where(F.col("id").isNull()).withColumn("__rep", F.lit(False))
    joined = flagged.where(F.col("id").isNotNull()).join(repeated, "id", "left").unionByName(without_id)
    return joined.select(
        "id",
        "file_name",
        "missing_id",
        "missing_time",
        "late",
        "future",
        "missing_source",
        "unknown_category",
        "empty_headline",
        F.coalesce(F.col("__rep"), F.lit(False)).alias("repeated_id"),
    )


def arrival_quality(records: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC arrival date: rows, files, null fields and late rows."""
    return (
        records.groupBy(utc_date("file_time").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("file_name").alias("n_files"),
            F.count(F.when(F.col("timestamp").isNull(), 1)).alias("null_timestamp"),
            F.count(F.when(F.col("source").isNull(), 1)).alias("null_source"),
            F.count(F.when(F.col("category").isNull(), 1)).alias("null_category"),
            F.count(F.when(F.col("headline").isNull(), 1)).alias("null_headline"),
            F.count(F.when(_late(seconds=late_after_seconds), 1)).alias("late_rows"),
        )
    )


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Ids delivered more than once: rows, files, distinct versions, first/last arrival.

    Versions are distinct combinations of the five content fields with nulls
    equal to each other. Only repeated ids are carried into the wide
    aggregation: a narrow count per id finds them first, so the headline text
    of records sent once is never shuffled. Then two aggregation levels: per
    (id, version, file), which collapses identical copies map-side, and per id.
    """
    keyed = records.join(repeated_ids(records), "id", "left_semi")
    per_copy = keyed.groupBy("id", F.struct(*VERSION_FIELDS).alias("version"), "file_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("file_time").alias("first_file_time"),
        F.max("file_time").alias("last_file_time"),
    )
    per_id = per_copy.groupBy("id").agg(
        F.sum("n").alias("n_rows"),
        F.countDistinct("file_name").alias("n_files"),
        F.countDistinct("version").alias("n_versions"),
        F.min("first_file_time").alias("first_file_time"),
        F.max("last_file_time").alias("last_file_time"),
    )
    return per_id.where(F.col("n_rows") >= 2).select(
        "id",
        F.col("n_rows").cast("long").alias("n_rows"),
        "n_files",
        "n_versions",
        "first_file_time",
        "last_file_time",
    )
