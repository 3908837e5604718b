"""Whole batch jobs: backfill, ingest with quarantine, snapshots and the report.

Outputs are written under a caller-given folder and read back to report what
was persisted. Every write replaces earlier output, so re-running a job
never doubles anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestream.operators import counts, events, keywords, ranking, report, sketches
from wirestream.plans import tables
from wirestream.schemas import BY_SOURCE_SCHEMA, BY_WINDOW_SCHEMA, KEYWORDS_SCHEMA, RECORD_FIELDS
from wirestream.session import work_root
from wirestream.sinks.feed_files import read_feed_files, write_feed_files
from wirestream.sinks.snapshots import write_csv_snapshot, write_parquet
from wirestream.sources.lines import parse_lines
from wirestream.sources.snapshots import read_snapshot

RESULTS = ("by_source", "by_window", "keywords", "breaking")

# Snapshot folder names used by the streaming application and the report.
SNAPSHOT_SOURCES = "by_source"
SNAPSHOT_KEYWORDS = "trending_keywords"
SNAPSHOT_WINDOWS = "by_window"


def standing_results(records: DataFrame, stopwords: DataFrame, window: str = "1 minute") -> dict[str, DataFrame]:
    """The four results over records that carry ``file_time`` (no watermark)."""
    ev = events.with_event_time(records)
    return {
        "by_source": counts.source_counts(records),
        "by_window": counts.window_counts(ev, "category", window),
        "keywords": keywords.keyword_counts(records, stopwords),
        "breaking": events.breaking_rows(ev),
    }


def row_counts(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """``result, n_rows`` for each written output, counted from what was persisted."""
    parts = [
        spark.read.format(fmt).load(path).select(F.lit(name).alias("result")) for name, path in paths.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("result").agg(F.count(F.lit(1)).alias("n_rows"))


def backfill(spark: SparkSession, records: DataFrame, stopwords: DataFrame, out: str) -> DataFrame:
    """Write the four results as Parquet under ``out`` (replacing), return their row counts.

    Results with no rows still report 0.
    """
    paths = {}
    for name, df in standing_results(records, stopwords).items():
        path = f"{out.rstrip('/')}/{name}"
        write_parquet(df, path)
        paths[name] = path
    written = row_counts(spark, paths)
    names = spark.createDataFrame([(n,) for n in RESULTS], "result string")
    return names.join(written, "result", "left").select(
        "result", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )


def ingest_lines(lines: DataFrame, out: str, line_col: str = "line") -> dict[str, str]:
    """Write typed records and quarantined lines as two tables.

    Each table parses the lines for itself, so the parsed feed is never held in memory.
    """
    keep = ["file_name", "line_no"]
    parsed = parse_lines(lines, line_col, keep)
    rec_path = f"{out.rstrip('/')}/records"
    bad_path = f"{out.rstrip('/')}/quarantine"
    write_parquet(parsed.where("is_object").select(*keep, *RECORD_FIELDS), rec_path)
    write_parquet(parsed.where(~F.col("blank") & ~F.col("is_object")).select(*keep, line_col), bad_path)
    return {"records": rec_path, "quarantine": bad_path}


def write_snapshots(records: DataFrame, stopwords: DataFrame, root: str, trending_k: int = 30) -> None:
    """Write the three report snapshots (CSV) the streaming application keeps."""
    results = standing_results(records, stopwords)
    base = root.rstrip("/")
    by_count = ranking.rank_order("headline_count", ["source"])
    write_csv_snapshot(results["by_source"], f"{base}/{SNAPSHOT_SOURCES}", order=by_count)
    write_csv_snapshot(ranking.top_k(results["keywords"], trending_k, "freq", ["word"]), f"{base}/{SNAPSHOT_KEYWORDS}")
    write_csv_snapshot(results["by_window"], f"{base}/{SNAPSHOT_WINDOWS}", one_part=False)


def report_from_snapshots(spark: SparkSession, root: str, k_sources: int = 10, k_keywords: int = 15) -> DataFrame:
    """The report's six chart arrays, built from the snapshot folders under ``root``.

    Snapshots are read with explicit schemas; a missing one gives empty arrays.
    """
    base = root.rstrip("/")
    by_source = read_snapshot(spark, f"{base}/{SNAPSHOT_SOURCES}", BY_SOURCE_SCHEMA)
    kw = read_snapshot(spark, f"{base}/{SNAPSHOT_KEYWORDS}", KEYWORDS_SCHEMA)
    wc = read_snapshot(spark, f"{base}/{SNAPSHOT_WINDOWS}", BY_WINDOW_SCHEMA)
    return report.report_payload(by_source, kw, wc, k_sources, k_keywords)


# --- jobs over a feed warehouse root ------------------------------------------


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out is not None else work_root(spark, name)


def backfill_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Backfill the four results from the feed table as Parquet; ``result, n_rows``."""
    return backfill(spark, tables.records(spark, root), tables.stopwords(spark, root), _out(spark, out, "backfill"))


def window_parquet_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the one-minute window counts as Parquet (replacing) and read them back."""
    path = _out(spark, out, "by_window_parquet")
    wc = counts.window_counts(tables.events(spark, root), "category", "1 minute")
    write_parquet(wc, path)
    return spark.read.parquet(path)


def dashboard_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the three report snapshots from the feed table, then build the report from them."""
    path = _out(spark, out, "snapshots")
    write_snapshots(tables.records(spark, root), tables.stopwords(spark, root), path)
    return report_from_snapshots(spark, path)


def ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest the raw lines into a typed table and a quarantine table; return the typed table."""
    paths = ingest_lines(tables.lines(spark, root), _out(spark, out, "ingest"))
    return spark.read.parquet(paths["records"])


def replay_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feed table back out as feed files, ready to be streamed again; return what they hold."""
    path = _out(spark, out, "replay")
    write_feed_files(tables.records(spark, root), f"{path}/feed", f"{work_root(spark, 'replay-staging')}")
    return read_feed_files(spark, f"{path}/feed")


# Ranges of whole UTC hours for which the outlets' headlines are counted.
REPORTED_RANGES = (("2026-03-03 06:00", "2026-03-05 18:00"), ("2026-03-02 00:00", "2026-03-09 00:00"))


def headlines_in_range_job(spark: SparkSession, root: str, out: str | None = None, ranges=REPORTED_RANGES) -> DataFrame:
    """Store hourly summaries of each outlet's ids, then estimate from them alone how many it sent in each range."""
    path = f"{(out or work_root(spark, 'headlines_in_range')).rstrip('/')}/hourly_ids"
    write_parquet(sketches.hourly_id_summaries(tables.events(spark, root)), path)
    # A few given ranges, so they are small enough to send to every task.
    wanted = spark.createDataFrame(list(ranges), "a string, b string")
    times = wanted.select(*[F.to_timestamp(F.concat(c, F.lit(":00+00:00"))).alias(n) for c, n in (("a", "range_start"), ("b", "range_end"))])
    return sketches.distinct_ids_in_ranges(spark.read.parquet(path), times)
