"""Fixed schemas of the feed and of the four standing results.

The feed is never schema-inferred: every reader applies ``RECORD_SCHEMA`` and
every snapshot reader applies the schema of its result.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six fields of one headline record, all nullable.
RECORD_FIELDS = ("id", "timestamp", "source", "category", "headline", "url")

RECORD_SCHEMA = StructType(
    [
        StructField("id", StringType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("source", StringType(), True),
        StructField("category", StringType(), True),
        StructField("headline", StringType(), True),
        StructField("url", StringType(), True),
    ]
)

# Running headline counts per source.
BY_SOURCE_SCHEMA = StructType(
    [
        StructField("source", StringType(), True),
        StructField("headline_count", LongType(), False),
    ]
)

# Counts per event-time window and category.
BY_WINDOW_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("category", StringType(), True),
        StructField("count", LongType(), False),
    ]
)

# Keyword frequencies.
KEYWORDS_SCHEMA = StructType(
    [
        StructField("word", StringType(), True),
        StructField("freq", LongType(), False),
    ]
)

# The breaking-news feed.
BREAKING_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType(), True),
        StructField("source", StringType(), True),
        StructField("category", StringType(), True),
        StructField("headline", StringType(), True),
    ]
)

# Raw lines that could not be read as one JSON object.
QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("line", StringType(), True),
    ]
)

__all__ = [
    "RECORD_FIELDS",
    "RECORD_SCHEMA",
    "BY_SOURCE_SCHEMA",
    "BY_WINDOW_SCHEMA",
    "KEYWORDS_SCHEMA",
    "BREAKING_SCHEMA",
    "QUARANTINE_SCHEMA",
]
