"""Write records back out as feed files, to run the streaming application on past news.

Each file is written beside the feed folder and moves into it when it is whole,
with its arrival time as modification time. So a stream sees whole files only and
takes them in the order in which they first came.

On a mounted folder that all machines share, the tasks that hold the lines write,
stamp and move the files themselves. Other stores set times only through Hadoop:
there Spark writes the files and they are moved one by one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirestream.functions.time import utc_date
from wirestream.schemas import RECORD_FIELDS
from wirestream.sources.lines import typed_records

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC", "ignoreNullFields": "false"}


def arrival_order(files: DataFrame) -> DataFrame:
    """``file_name, file_time, n, ms`` from rows with a name and time: one per file, numbered from 0 as they came.

    ``ms`` is the arrival in milliseconds, later than that of the file before, so
    files of one millisecond keep their order. One task orders the files; it
    receives a name and a time of each.
    """
    in_order = Window.orderBy("file_time", "file_name")
    numbered = files.groupBy("file_name").agg(F.min("file_time").alias("file_time")).withColumn("n", F.row_number().over(in_order) - 1)
    ahead = F.max(F.unix_millis("file_time") - F.col("n")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return numbered.withColumn("ms", ahead + F.col("n"))


def _write_here(folder: str, staging: str):
    """Write the lines of each ``path``, which come one after another, as a file of the mounted ``folder``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        os.makedirs(staging, exist_ok=True)
        for (path, ms), lines in groupby(rows, key=lambda row: row[:2]):
            target, whole = f"{folder}/{path}", f"{staging}/{uuid.uuid4().hex}"
            if os.path.exists(target):
                continue
            with open(whole, "wb") as file:
                file.writelines(line + b"\n" for _, _, line in lines)
            os.utime(whole, ns=(ms * 1_000_000, ms * 1_000_000))
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.rename(whole, target)
        yield from ()

    return write


def publish_lines(lines: DataFrame, folder: str, staging: str, order: str | None = None) -> None:
    """Write each ``path`` under ``folder`` as a file of its ``line`` rows, stamped with its ``ms``.

    Lines are sorted by the column ``order`` if it is given. ``staging`` must be a
    new folder on the same file system. Files that are already there stay as they are.
    """
    spark = lines.sparkSession
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path(folder))
    tasks = 4 * spark.sparkContext.defaultParallelism
    dealt = lines.repartition(tasks, "path").sortWithinPartitions("path", *([order] if order else []))
    if fs.getScheme() == "file":
        here = [path(p).toUri().getPath() for p in (folder, staging)]
        dealt.select("path", "ms", F.col("line").cast("binary")).mapInArrow(_write_here(*here), "path string").count()
        return
    dealt.select("path", "ms", F.col("line").alias("value")).write.partitionBy("ms", "path").text(staging)
    written = spark.read.schema("value string, ms long, path string").text(staging).select("ms", "path", "_metadata.file_path").distinct()
    # Only names and times pass through here, a partition at a time.
    for row in written.orderBy("ms").toLocalIterator():
        file, target = path(jvm.java.net.URI(row["file_path"])), path(f"{folder}/{row['path']}")
        if not fs.exists(target):
            fs.setTimes(file, row["ms"], -1)
            fs.mkdirs(target.getParent())
            fs.rename(file, target)


def write_feed_files(records: DataFrame, folder: str, staging: str) -> None:
    """Publish ``records`` (with ``file_name`` and ``file_time``) as files under ``folder``.

    ``staging`` must be a new folder on the same file system. Files that an
    earlier run published stay as they are, so running again adds no lines.
    """
    # A folder a day. A name becomes one path part without signs that mean something in paths.
    name = F.replace(F.translate(F.url_encode("file_name"), "%", "="), F.lit("*"), F.lit("=2A"))
    path = F.concat(utc_date("file_time").cast("string"), F.lit("/lines-"), name, F.lit(".txt"))
    files = arrival_order(records).select("file_name", "ms", path.alias("path"))
    line = F.to_json(F.struct(*RECORD_FIELDS), JSON_OPTIONS).alias("line")
    publish_lines(records.join(files, "file_name").select("path", "ms", line), folder, staging)


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records of published files with their ``file_name``."""
    name = F.url_decode(F.translate(F.regexp_extract("_metadata.file_name", r"^lines-(.*)\.txt$", 1), "=", "%"))
    return typed_records(spark.read.text(folder, recursiveFileLookup=True).select("value", name.alias("file_name")), "value", ["file_name"])
