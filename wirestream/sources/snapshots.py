"""Read result snapshots back as typed tables.

A snapshot is a folder of CSV part files with a header (or Parquet). It is
read with the result's explicit schema, never inferred, and every part file
is unioned by column name with duplicates kept. A missing folder, or one
without part files, reads as an empty table with the right columns.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Options shared by the CSV snapshot writer and reader: values round-trip
# exactly (null is written as \N and stays null, "" stays "", surrounding
# spaces survive, quotes are doubled) and timestamps keep microseconds and are
# written in UTC. Text that begins with a backslash gets one more in the file,
# so that the text \N is not taken for null.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def with_escaped_text(df: DataFrame) -> DataFrame:
    """``df`` as its text stands in a CSV snapshot."""
    return df.withColumns({c: F.regexp_replace(c, r"^\\", r"\\\\") for c in _text_columns(df)})


def with_plain_text(df: DataFrame) -> DataFrame:
    """Undo ``with_escaped_text``."""
    return df.withColumns({c: F.regexp_replace(c, r"^\\", "") for c in _text_columns(df)})


def is_missing(err: AnalysisException) -> bool:
    """Whether an error says that a path does not exist, or holds no data files yet."""
    return any(c in str(err) for c in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA"))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder at ``path``, or None before anything was written; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if is_missing(err):
            return None
        raise


def read_snapshot(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Typed snapshot at ``path``; empty with ``schema`` when the folder is missing."""
    try:
        if fmt == "csv":
            return with_plain_text(spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path))
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], schema)
        raise
