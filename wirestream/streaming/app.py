"""The streaming application: four results over one watched feed folder.

``FeedApp`` reads the folder as a stream of JSON-lines files and runs, side
by side, one checkpointed query per result:

==============  ==========  ====================================================
query           mode        persisted output (under ``output_root``)
==============  ==========  ====================================================
by_source       complete    live view ``by_source_live`` (two-slot Parquet), ranked CSV
                            ``by_source``
by_window       append      Parquet ``window_batches`` (a partition per batch), CSV
                            snapshot ``by_window`` of every emitted window
                            (refreshed every 10 s and when a run ends)
keywords        update      live view ``keywords_live`` over the query's own state (no
                            re-emission), top-k kept from each batch's changes,
                            CSV ``trending_keywords``
breaking        append      Parquet ``breaking`` (a partition per batch)
==============  ==========  ====================================================

Every query has its own checkpoint under ``checkpoint_root``; output is never
wiped at start, so stopping and starting again resumes where it left off with
nothing lost or counted twice. ``run_available`` processes what is in the
folder and returns; ``start_live`` keeps running on the refresh cadence
(sources and breaking every 5 s, windows and keywords every 10 s).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirestream.operators.events import with_event_time
from wirestream.schemas import BY_SOURCE_SCHEMA, BY_WINDOW_SCHEMA, KEYWORDS_SCHEMA
from wirestream.sinks.live import LiveTable, StateTable
from wirestream.sinks.snapshots import append_batch
from wirestream.sources.feed import read_feed
from wirestream.sources.snapshots import read_if_present, read_snapshot
from wirestream.streaming import queries as Q

RESULTS = ("by_source", "by_window", "keywords", "breaking")

WINDOW_ORDER = ("window_start", "category")

# Refresh cadence of the live application.
LIVE_TRIGGERS = {
    "by_source": {"processingTime": "5 seconds"},
    "breaking": {"processingTime": "5 seconds"},
    "by_window": {"processingTime": "10 seconds"},
    "keywords": {"processingTime": "10 seconds"},
}


# Without it a run ends before the windows its last files completed are closed.
NO_CLOSING_BATCH = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change session settings for a moment."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


class FeedApp:
    """Four streaming results over a feed folder, persisted and restartable."""

    def __init__(
        self,
        spark: SparkSession,
        feed_folder: str,
        stopwords: DataFrame,
        output_root: str,
        checkpoint_root: str,
        arrivals: DataFrame | None = None,
        max_files_per_trigger: int | None = 1,
        window: str = "1 minute",
        delay: str = "2 minutes",
        trending_k: int = 30,
        console: bool = False,
        fallback: Column | str = "file_time",
        name_prefix: str = "",
        before_batch: Callable[[str, int], None] | None = None,
    ):
        self.spark = spark
        self.feed_folder = feed_folder
        self.stopwords = stopwords
        self.out = output_root.rstrip("/")
        self.ck = checkpoint_root.rstrip("/")
        self.arrivals = arrivals
        self.max_files_per_trigger = max_files_per_trigger
        self.window = window
        self.delay = delay
        self.trending_k = trending_k
        self.console = console
        self.fallback = fallback
        self.prefix = name_prefix
        # Called with the result and the batch before it is stored; an error it raises ends that query.
        self.before_batch = before_batch
        self.running: list[StreamingQuery] = []
        self.source_table = LiveTable(spark, f"{name_prefix}by_source_live", f"{self.out}/by_source_table")
        self.trending_table = LiveTable(spark, f"{name_prefix}trending_live", f"{self.out}/trending_table")
        self.keyword_table = StateTable(spark, f"{name_prefix}keywords_live", f"{self.ck}/keywords", {"count": "freq"})

    # -- inputs ---------------------------------------------------------------

    def records(self, arrivals: DataFrame | None = None) -> DataFrame:
        """The feed as a stream of records."""
        return read_feed(
            self.spark,
            self.feed_folder,
            stream=True,
            max_files_per_trigger=self.max_files_per_trigger,
            arrivals=arrivals,
        )

    def events(self) -> DataFrame:
        """The feed as a stream of records with ``event_time``."""
        return with_event_time(self.records(self.arrivals), self.fallback)

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    # -- queries --------------------------------------------------------------

    def _start(self, which: str, trigger: dict) -> StreamingQuery:
        if which == "by_source":
            handler = Q.running_table_handler(
                "headline_count",
                ["source"],
                live=self.source_table,
                snapshot_path=self.path("by_source"),
                console_rows=20 if self.console else None,
            )
            result, mode = Q.running_source_counts(self.records()), "complete"
        elif which == "keywords":
            handler = Q.rising_top_k_handler(
                "freq",
                ["word"],
                self.trending_k,
                self.trending_table,
                snapshot_path=self.path("trending_keywords"),
                state=self.keyword_table,
            )
            result, mode = Q.running_keyword_counts(self.records(), self.stopwords), "update"
        elif which == "by_window":
            handler = Q.emitted_rows_handler(
                self.spark,
                self.path("window_batches"),
                snapshot_path=self.path("by_window"),
                snapshot_order=WINDOW_ORDER,
            )
            result, mode = Q.watermarked_window_counts(self.events(), self.window, self.delay), "append"
        elif which == "breaking":
            handler = Q.emitted_rows_handler(self.spark, self.path("breaking"), console=self.console)
            result, mode = Q.breaking_feed(self.events()), "append"
        else:
            raise ValueError(f"unknown result {which!r}")

        def store(rows: DataFrame, batch_id: int) -> None:
            if self.before_batch is not None:
                self.before_batch(which, batch_id)
            handler(rows, batch_id)

        return Q.start_query(result, f"{self.prefix}{which}", f"{self.ck}/{which}", store, mode, trigger)

    def start(self, results=RESULTS, triggers: dict | None = None, settings: dict | None = None) -> list[StreamingQuery]:
        """Start one query per result (``availableNow`` unless ``triggers`` say otherwise).

        A query keeps the session's settings of the moment it starts;
        ``settings`` hold for that moment alone.
        """
        triggers = triggers or {}
        self.running = []
        with session_settings(self.spark, settings or {}):
            for r in results:
                self.running.append(self._start(r, triggers.get(r, Q.AVAILABLE_NOW)))
        return self.running

    def stop(self) -> None:
        """Stop all queries together and bring the window snapshot up to date."""
        Q.stop_all(self.running)
        self._refresh_window_snapshot()

    def await_live(self) -> None:
        """Wait for the running queries; if one fails, stop the others and raise its error."""
        try:
            Q.await_all(self.running)
        finally:
            self.stop()

    def _refresh_window_snapshot(self) -> None:
        Q.snapshot_emitted(self.spark, self.path("window_batches"), self.path("by_window"), WINDOW_ORDER)

    def start_live(self, results=RESULTS) -> list[StreamingQuery]:
        """Start the queries on the live refresh cadence."""
        return self.start(results, LIVE_TRIGGERS)

    def run_available(self, results=RESULTS, more_to_come: bool = False) -> None:
        """Process every file present now, then stop; failures are raised.

        A run ends by closing the windows that the last files completed. With
        ``more_to_come`` that is left to the next run, which then counts late
        rows exactly as a run without the stop would.

        The window snapshot is refreshed once more at the end, so it holds
        every window the run emitted.
        """
        Q.await_all(self.start(results, settings=NO_CLOSING_BATCH if more_to_come else None))
        if "keywords" in results:
            self.keyword_table.register()
        if "by_window" in results:
            if not more_to_come:
                self._close_windows(self.running[list(results).index("by_window")])
            self._refresh_window_snapshot()

    def _close_windows(self, query: StreamingQuery) -> None:
        """Emit the windows that an earlier run completed but was stopped before closing.

        Spark closes them with the next batch, which a run without new files does
        not have. They are written as that batch, so it replaces them when it comes.
        """
        if any(p["stateOperators"] for p in query.recentProgress):
            return
        batch = F.regexp_extract("_metadata.file_name", r"^\d+", 0).try_cast("long")
        commits = self.spark.read.text(f"{self.ck}/by_window/commits").select(batch.alias("batch"), F.get_json_object("value", "$.nextBatchWatermarkMs").cast("long").alias("ms"))
        last, watermark = commits.agg(F.max("batch"), F.max("ms")).first()
        if last is None:
            return
        state = StateTable(self.spark, "by_window_state", f"{self.ck}/by_window").read(last)
        complete = state.where(F.col("window.end") <= F.timestamp_millis(F.lit(watermark)))
        append_batch(complete.select("window.start", "window.end", "category", "count").toDF(*BY_WINDOW_SCHEMA.names), self.path("window_batches"), last + 1)

    # -- persisted results ------------------------------------------------------

    def source_counts(self) -> DataFrame:
        """The ranked CSV snapshot of source counts, read back typed."""
        return read_snapshot(self.spark, self.path("by_source"), BY_SOURCE_SCHEMA)

    def trending_keywords(self) -> DataFrame:
        return read_snapshot(self.spark, self.path("trending_keywords"), KEYWORDS_SCHEMA)

    def keyword_counts(self) -> DataFrame:
        """All-time keyword counts, read from the keyword query's state."""
        counts = self.keyword_table.register()
        if counts is None:
            return self.spark.createDataFrame([], KEYWORDS_SCHEMA)
        return counts.select("word", "freq")

    def window_counts(self) -> DataFrame:
        return self._emitted("window_batches", BY_WINDOW_SCHEMA)

    def window_snapshot(self) -> DataFrame:
        return read_snapshot(self.spark, self.path("by_window"), BY_WINDOW_SCHEMA)

    def breaking(self) -> DataFrame:
        return self._emitted("breaking", "event_time timestamp, source string, category string, headline string")

    def _emitted(self, name: str, schema) -> DataFrame:
        rows = read_if_present(self.spark, self.path(name))
        return self.spark.createDataFrame([], schema) if rows is None else rows.drop("batch_id")

    def persisted_counts(self) -> DataFrame:
        """``result, n_rows`` for the four persisted results."""
        parts = {
            "by_source": self.source_counts(),
            "by_window": self.window_counts(),
            "keywords": self.keyword_counts(),
            "breaking": self.breaking(),
        }
        union = None
        for name, df in parts.items():
            tagged = df.select(F.lit(name).alias("result"))
            union = tagged if union is None else union.unionByName(tagged)
        totals = union.groupBy("result").agg(F.count(F.lit(1)).alias("n_rows"))
        names = self.spark.createDataFrame([(r,) for r in RESULTS], "result string")
        return names.join(totals, "result", "left").select(
            "result", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
        )
