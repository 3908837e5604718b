"""Streaming jobs over a feed folder, each run until the folder is drained.

Every job takes the folder to watch, an output folder and a checkpoint
folder, runs its queries with the ``availableNow`` trigger (process what is
there, in micro-batches, then stop) and returns what it persisted, read back.
Run a job again with the same folders after more files arrive and it resumes
from its checkpoints.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestream.operators.events import with_event_time
from wirestream.operators.keywords import keyword_counts
from wirestream.operators.counts import source_counts
from wirestream.operators.ranking import ranked, top_k
from wirestream.schemas import RECORD_FIELDS
from wirestream.sinks.live import LiveTable
from wirestream.sources.feed import read_feed
from wirestream.streaming import queries as Q
from wirestream.streaming.app import LIVE_TRIGGERS, RESULTS, FeedApp
from wirestream.streaming.audit import WatermarkAudit
from wirestream.streaming.upsert import MergedCounts

log = logging.getLogger(__name__)

# Spark remembers the last 100 reports of a query; a week of 5-second batches has 121,000.
KEEP_PROGRESS = {"spark.sql.streaming.numRecentProgressUpdates": "150000"}

# SQL a reader runs against the live keyword table: the trending top k.
TRENDING_FROM_LIVE_TABLE_SQL = "SELECT word, freq FROM {table} ORDER BY freq DESC, word ASC LIMIT {k}"


def app_for(
    spark: SparkSession,
    folder: str,
    stopwords: DataFrame | None,
    out: str,
    ck: str,
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = 1,
    **kwargs,
) -> FeedApp:
    if stopwords is None:
        stopwords = spark.createDataFrame([], "word string")
    return FeedApp(spark, folder, stopwords, out, ck, arrivals, max_files_per_trigger, **kwargs)


def running_source_counts(spark, folder, out, ck, arrivals=None, max_files_per_trigger=None) -> DataFrame:
    """Run the complete-mode source counts; return the final CSV snapshot, ranked."""
    app = app_for(spark, folder, None, out, ck, arrivals, max_files_per_trigger)
    app.run_available(["by_source"])
    return ranked(app.source_counts(), "headline_count", ["source"])


def running_keyword_counts(spark, folder, stopwords, out, ck, arrivals=None, max_files_per_trigger=None) -> DataFrame:
    """Run the complete-mode keyword counts; return the final full table."""
    app = app_for(spark, folder, stopwords, out, ck, arrivals, max_files_per_trigger)
    app.run_available(["keywords"])
    return app.keyword_counts()


def trending_from_live_table(spark, folder, stopwords, out, ck, arrivals=None, k=30, max_files_per_trigger=None) -> DataFrame:
    """Run keyword counts, then read the top ``k`` from the live table with SQL."""
    app = app_for(spark, folder, stopwords, out, ck, arrivals, max_files_per_trigger)
    app.run_available(["keywords"])
    app.keyword_table.register()
    return spark.sql(TRENDING_FROM_LIVE_TABLE_SQL.format(table=app.keyword_table.name, k=int(k)))


def trending_snapshot(spark, folder, stopwords, out, ck, arrivals=None, max_files_per_trigger=1) -> DataFrame:
    """Run keyword counts; return the top-30 CSV snapshot after the last batch."""
    app = app_for(spark, folder, stopwords, out, ck, arrivals, max_files_per_trigger)
    app.run_available(["keywords"])
    return ranked(app.trending_keywords(), "freq", ["word"])


def breaking_feed(spark, folder, out, ck, arrivals=None, max_files_per_trigger=None) -> DataFrame:
    """Run the breaking feed; return every delivered row."""
    app = app_for(spark, folder, None, out, ck, arrivals, max_files_per_trigger)
    app.run_available(["breaking"])
    return app.breaking()


def emitted_windows(spark, folder, out, ck, arrivals=None, snapshot=False) -> DataFrame:
    """Run the watermarked window counts one file per batch; return emitted windows."""
    app = app_for(spark, folder, None, out, ck, arrivals, 1)
    app.run_available(["by_window"])
    return app.window_snapshot() if snapshot else app.window_counts()


def windows_to_file_sink(spark, folder, out, ck, arrivals=None, window="1 minute", delay="2 minutes") -> DataFrame:
    """Append final window counts to a Parquet folder with the built-in file sink; read it back."""
    ev = with_event_time(read_feed(spark, folder, stream=True, max_files_per_trigger=1, arrivals=arrivals))
    windows = Q.watermarked_window_counts(ev, window, delay)
    q = (
        windows.writeStream.queryName("window_file_sink")
        .outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    Q.await_all([q])
    return spark.read.parquet(out)


def watermark_audit(spark, folder, out, ck, arrivals=None, max_files_per_trigger=1) -> WatermarkAudit:
    """Run the per-batch audit of the windowed stream; return the audit to read from."""
    audit = WatermarkAudit(spark, out)
    ev = with_event_time(read_feed(spark, folder, stream=True, max_files_per_trigger=max_files_per_trigger, arrivals=arrivals))
    q = Q.start_query(ev, "watermark_audit", ck, audit.handle, "append")
    Q.await_all([q])
    return audit


def intake_report(spark, folder, out, ck, arrivals=None, max_files_per_trigger=5) -> DataFrame:
    """``batch_id, n_files, n_rows`` per micro-batch under a files-per-batch cap."""
    audit = watermark_audit(spark, folder, out, ck, arrivals, max_files_per_trigger)
    return audit.progress().select("batch_id", "n_files", "n_rows")


def merged_keyword_table(spark, folder, stopwords, out, ck, arrivals=None, max_files_per_trigger=1) -> DataFrame:
    """Maintain the keyword table by merging each batch's counts; return the final table."""
    table = MergedCounts(spark, out, lambda batch: keyword_counts(batch, stopwords))
    recs = read_feed(spark, folder, stream=True, max_files_per_trigger=max_files_per_trigger, arrivals=arrivals)
    q = Q.start_query(recs.select("headline"), "keyword_upsert", ck, table.handle, "append")
    Q.await_all([q])
    return table.table()


def scanned_records(spark, folder, out, ck, max_files_per_trigger=None) -> DataFrame:
    """Stream the folder's files into a Parquet table of the six fields; read it back."""
    recs = read_feed(spark, folder, stream=True, max_files_per_trigger=max_files_per_trigger)
    q = (
        recs.select(*RECORD_FIELDS)
        .writeStream.queryName("json_stream_scan")
        .outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    Q.await_all([q])
    return spark.read.parquet(out)


def raw_source_counts(spark, folder, out, ck, max_files_per_trigger=None) -> DataFrame:
    """Running source counts over raw files; unparseable lines count under a null source."""
    recs = read_feed(spark, folder, stream=True, max_files_per_trigger=max_files_per_trigger, permissive=True)
    table = LiveTable(spark, "raw_source_counts_live", f"{out.rstrip('/')}/by_source_table")
    handler = Q.running_table_handler("headline_count", ["source"], live=table)
    q = Q.start_query(source_counts(recs), "raw_source_counts", f"{ck}/by_source", handler, "complete")
    Q.await_all([q])
    return ranked(table.latest(), "headline_count", ["source"])


def persisted_results(app: FeedApp) -> DataFrame:
    """``result, n_rows`` of the four persisted results of an application run."""
    return app.persisted_counts()


def run_over_failure(failing: FeedApp, resumed: FeedApp) -> DataFrame:
    """Run an application live until one of its queries fails, then start again and read to the end.

    Both use the same folders. The failure stops the other queries at once; the
    second start takes up each query where its checkpoint stands. Returns
    ``result, first_end, n_rows``: how each query ended at first (``failed`` or
    ``stopped``) and the rows of its result in the end.
    """
    failing.start(triggers={r: {"processingTime": "0 seconds"} for r in RESULTS})
    try:
        failing.await_live()
    except Q.QueryFailure as failure:
        log.warning("Stopped all queries: %s", failure)
        failed = [r for r in RESULTS if f"{failing.prefix}{r}" in failure.errors]
    resumed.run_available()
    ended = F.when(F.col("result").isin(failed), "failed").otherwise("stopped")
    return resumed.persisted_counts().select("result", ended.alias("first_end"), "n_rows")


def processing_time_events(spark, folder, arrivals=None, max_files_per_trigger=None) -> DataFrame:
    """The feed stream with event time falling back to the micro-batch's processing time."""
    recs = read_feed(spark, folder, stream=True, max_files_per_trigger=max_files_per_trigger, arrivals=arrivals)
    return with_event_time(recs, F.current_timestamp())


def console_view(spark, folder, out, ck, arrivals=None, rows=20, max_files_per_trigger=None) -> DataFrame:
    """Run the source ranking and breaking feed with console output; return the last ranking shown."""
    app = app_for(spark, folder, None, out, ck, arrivals, max_files_per_trigger, console=True)
    app.run_available(["by_source", "breaking"])
    return top_k(app.source_counts(), rows, "headline_count", ["source"])


def cadence_report(spark, folder, stopwords, out, ck, arrivals=None, max_files_per_trigger=None) -> DataFrame:
    """Run the four queries on the live refresh cadence until the folder is drained, then stop.

    Returns ``query, trigger, batches, input_rows`` over all micro-batches that
    had input; how many there are follows from ``max_files_per_trigger``.
    """
    app = app_for(spark, folder, stopwords, out, ck, arrivals, max_files_per_trigger)
    started = app.start(triggers=LIVE_TRIGGERS, settings=KEEP_PROGRESS)
    try:
        for q in started:
            q.processAllAvailable()
    finally:
        app.stop()
    rows = []
    for name, q in zip(RESULTS, started):
        # A batch can report more than once.
        read = {p["batchId"]: p["numInputRows"] for p in q.recentProgress if p["numInputRows"] > 0}
        rows.append((name, LIVE_TRIGGERS[name]["processingTime"], len(read), sum(read.values())))
    return spark.createDataFrame(rows, "query string, trigger string, batches long, input_rows long")


def processing_time_rows(spark, folder, out, ck, arrivals=None, max_files_per_trigger=None) -> DataFrame:
    """Stream the feed with event time falling back to processing time; return every row persisted."""
    ev = processing_time_events(spark, folder, arrivals, max_files_per_trigger)
    q = (
        ev.select("id", "timestamp", "event_time", "file_name")
        .writeStream.queryName("processing_time_fallback")
        .outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    Q.await_all([q])
    return spark.read.parquet(out)
