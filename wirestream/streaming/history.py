"""A lasting history of every headline's versions, built from the feed stream.

The stream keeps the newest row of each id and arrival time only until files
arrive later than that; the row is then final, is appended to the history and
leaves the query's memory. Versions are derived from these rows when they are
read, with one shuffle by id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirestream.sinks.live import StateTable
from wirestream.sources.feed import read_feed
from wirestream.sources.snapshots import read_if_present
from wirestream.streaming import queries as Q

VERSION_FIELDS = ("timestamp", "source", "category", "headline", "url")


def versions(rows: DataFrame) -> DataFrame:
    """``id, valid_from, valid_to`` and the version fields, from one row per id and ``file_time``.

    A row begins a version if any field differs from the id's row before it; nulls
    are equal. The current version has no ``valid_to``. Repeated rows change nothing.
    """
    by_time = Window.partitionBy("id").orderBy("file_time")
    fields = F.struct(*VERSION_FIELDS)
    changed = rows.withColumn("same", fields.eqNullSafe(F.lag(fields).over(by_time))).where("not same")
    return changed.select("id", F.col("file_time").alias("valid_from"), F.lead("file_time").over(by_time).alias("valid_to"), *VERSION_FIELDS)


def headlines_at(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of every headline that was in force at ``at``."""
    return history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))


def headline_history(spark, folder, out, ck, arrivals=None, max_files_per_trigger=None) -> DataFrame:
    """Stream the feed into the history under ``out`` and return all versions so far.

    Of an id's rows with one arrival time the greatest counts: by file name, then
    the version fields, null least. Rows without an id have no history.
    """
    records = read_feed(spark, folder, stream=True, max_files_per_trigger=max_files_per_trigger, arrivals=arrivals)
    # Files that arrive in the same millisecond are never late.
    timed = records.where("id is not null").withWatermark("file_time", "1 millisecond")
    newest = timed.groupBy("id", "file_time").agg(F.max(F.struct("file_name", *VERSION_FIELDS)).alias("newest"))
    Q.await_all([Q.start_query(newest, "headline_history", ck, Q.emitted_rows_handler(spark, out), "append")])

    # A row can be in both places after a failure, which versions() allows for.
    parts = [read_if_present(spark, out), StateTable(spark, "headline_history_live", ck, {"max": "newest"}).register()]
    rows = spark.createDataFrame([], newest.schema)
    for part in parts:
        if part is not None:
            rows = rows.unionByName(part.select("id", "file_time", "newest"))
    return versions(rows.select("id", "file_time", "newest.*"))
