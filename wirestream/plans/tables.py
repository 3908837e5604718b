"""The feed warehouse layout: one Parquet table per name under a root folder.

``feed_records`` (typed records with ``file_name`` and ``file_time``),
``feed_lines`` (raw lines with ``file_name``, ``file_time``, ``line_no``) and
``stopwords`` (one column ``word``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirestream.operators.events import with_event_time
from wirestream.sources.feed import read_table

RECORDS = "feed_records"
LINES = "feed_lines"
STOPWORDS = "stopwords"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, RECORDS))


def events(spark: SparkSession, root: str) -> DataFrame:
    """Records with ``event_time``: the timestamp, else the file's arrival time."""
    return with_event_time(records(spark, root))


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, LINES))


def stopwords(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, STOPWORDS))
