"""Feed readers: the typed feed table, the stopword table and the feed folder.

The feed folder holds line-delimited JSON files, possibly nested in dated
sub-folders. It is read as text and parsed with Spark expressions
(``sources.lines``), so batch backfills and streams share one parser, and
each row carries the path of its file and the file's arrival time.

Arrival time is the file's modification time. When an exact arrival log
exists (a manifest of ``file_path, file_name, file_time``), it is joined in
instead; the manifest has one row per file, so it is broadcast only after a
bounded count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestream.operators.small import join_small
from wirestream.schemas import RECORD_FIELDS
from wirestream.sources.lines import permissive_records, typed_records


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table (the typed feed, the raw lines or the stopwords)."""
    return spark.read.parquet(path)


def read_lines(
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
    max_file_age: str | None = None,
) -> DataFrame:
    """Raw lines of every file under ``folder``: ``line, file_path, file_mtime``.

    As a stream, new files are picked up in modification-time order, each
    exactly once (tracked in the query's checkpoint), at most
    ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("text").option("recursiveFileLookup", "true")
    if stream and max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if stream and max_file_age is not None:
        reader = reader.option("maxFileAge", max_file_age)
    return reader.load(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
    )


def read_feed(
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
    arrivals: DataFrame | None = None,
    permissive: bool = True,
    max_file_age: str | None = None,
) -> DataFrame:
    """Feed records from a folder of JSON-lines files, batch or stream.

    Columns: the six record fields, ``file_name`` and ``file_time``.
    ``permissive`` keeps every non-blank line (a line that is not one JSON
    object gives an all-null record, as a permissive JSON scan does); without
    it such lines are skipped. ``arrivals`` optionally maps ``file_path`` to
    the feed's own ``file_name`` and exact ``file_time``.
    """
    lines = read_lines(spark, folder, stream, max_files_per_trigger, max_file_age)
    parse = permissive_records if permissive else typed_records
    recs = parse(lines, keep=["file_path", "file_mtime"])
    if arrivals is None:
        return recs.select(
            *RECORD_FIELDS,
            F.col("file_path").alias("file_name"),
            F.col("file_mtime").alias("file_time"),
        )
    manifest = arrivals.select(
        "file_path",
        F.col("file_name").alias("__name"),
        F.col("file_time").alias("__arrival"),
    )
    joined = join_small(recs, manifest, "file_path", "left")
    return joined.select(
        *RECORD_FIELDS,
        F.coalesce("__name", "file_path").alias("file_name"),
        F.coalesce("__arrival", "file_mtime").alias("file_time"),
    )
