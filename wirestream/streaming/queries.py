"""Structured Streaming queries over the feed and their micro-batch sinks.

- Running tables keep all-time counts in the checkpointed state store, where
  they never expire. Source counts run in complete mode (each batch
  republishes the whole, small ranking); keyword counts run in update mode
  (each batch emits only the words it changed; the top k is kept from those
  changes and the full table is read from the state).
- Window counts are append-mode aggregations under an event-time watermark;
  each window is emitted once, when the watermark passes its end.
- The breaking feed is a stateless append-mode filter.

Sinks run in ``foreachBatch`` and are idempotent per batch id (a replayed
batch rewrites its own output), which with the checkpointed offsets makes
every output exactly-once.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wirestream.operators import counts, events, keywords
from wirestream.operators.ranking import rank_order, top_k
from wirestream.sinks.live import LiveTable, StateTable
from wirestream.sinks.snapshots import append_batch, write_csv_snapshot
from wirestream.sources.snapshots import read_if_present

AVAILABLE_NOW = {"availableNow": True}

# Wall-clock seconds between rewrites of a growing snapshot.
SNAPSHOT_INTERVAL_S = 10.0

# Rows that the console view takes from Spark together.
PRINTED_AT_ONCE = 50_000

BatchHandler = Callable[[DataFrame, int], None]


def running_source_counts(events_stream: DataFrame) -> DataFrame:
    """Complete-mode source counts."""
    return counts.source_counts(events_stream)


def running_keyword_counts(events_stream: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Complete-mode keyword counts."""
    return keywords.keyword_counts(events_stream, stopwords)


def watermarked_window_counts(
    events_stream: DataFrame,
    window: str = "1 minute",
    delay: str = "2 minutes",
    key: str = "category",
) -> DataFrame:
    """Append-mode window counts: each (window, key) emitted once the watermark passes it."""
    return counts.window_counts(events_stream.withWatermark("event_time", delay), key, window)


def breaking_feed(events_stream: DataFrame) -> DataFrame:
    """Stateless breaking-news rows."""
    return events.breaking_rows(events_stream)


def running_table_handler(
    count_col: str,
    key_cols: Sequence[str],
    live: LiveTable | None = None,
    snapshot_path: str | None = None,
    snapshot_k: int | None = None,
    console_rows: int | None = None,
) -> BatchHandler:
    """Publish a complete-mode result: live table, ranked CSV snapshot, console view.

    The snapshot holds the whole ranking, or its top ``snapshot_k``; an empty
    result leaves the previous snapshot in place.
    """

    filled = False  # all-time counts never become empty again

    def handle(df: DataFrame, batch_id: int) -> None:
        nonlocal filled
        df.persist()
        try:
            if live is not None:
                live.publish(df, batch_id)
            if snapshot_path is not None:
                rows = df if snapshot_k is None else top_k(df, snapshot_k, count_col, key_cols)
                wrote = write_csv_snapshot(rows, snapshot_path, not filled, rank_order(count_col, key_cols))
                filled = filled or wrote
            if console_rows:
                top_k(df, console_rows, count_col, key_cols).show(console_rows, truncate=False)
        finally:
            df.unpersist()

    return handle


def rising_top_k_handler(
    count_col: str,
    key_cols: Sequence[str],
    k: int,
    top: LiveTable,
    snapshot_path: str | None = None,
    state: StateTable | None = None,
) -> BatchHandler:
    """Keep the top ``k`` of an update-mode running count from each batch's changes.

    Running counts only grow, so a key that did not change in a batch cannot
    overtake the previous top ``k``: the new top ``k`` is the top ``k`` of the
    previous one merged with the batch's updated totals. Work per batch is
    proportional to the batch, not to the whole table. Updates carry totals,
    so merging with ``max`` makes a replayed batch harmless. Optionally
    repoints a live view at the aggregation's latest committed state, at most
    every ``SNAPSHOT_INTERVAL_S`` seconds.
    """

    last = {"at": None}
    filled = False  # all-time counts never become empty again

    def handle(df: DataFrame, batch_id: int) -> None:
        nonlocal filled
        changed = df.select(*key_cols, count_col)
        previous = top.latest()
        if previous is not None:
            changed = changed.unionByName(previous.select(*key_cols, count_col))
        merged = changed.groupBy(*key_cols).agg(F.max(count_col).alias(count_col))
        best = top_k(merged, k, count_col, key_cols).persist()
        try:
            top.publish(best, batch_id)
            if snapshot_path is not None:
                wrote = write_csv_snapshot(best, snapshot_path, not filled, rank_order(count_col, key_cols))
                filled = filled or wrote
        finally:
            best.unpersist()
        now = time.monotonic()
        if state is not None and (last["at"] is None or now - last["at"] >= SNAPSHOT_INTERVAL_S):
            if state.register() is not None:
                last["at"] = now

    return handle


def print_rows(df: DataFrame) -> None:
    """Print every row untruncated, with about ``PRINTED_AT_ONCE`` rows in memory at a time.

    ``df`` should be persisted. Spark runs a job for each partition it hands over,
    and a batch of many files has many small ones, so they are put together first.
    """
    values = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    lines = df.select(F.concat_ws(" | ", *values).alias("line"))
    for row in lines.coalesce(df.count() // PRINTED_AT_ONCE + 1).toLocalIterator():
        print(row["line"])
    sys.stdout.flush()


def snapshot_emitted(
    spark: SparkSession, out_path: str, snapshot_path: str, order: Sequence[str] = ()
) -> bool:
    """Rewrite the CSV snapshot of everything appended to ``out_path`` so far."""
    emitted = read_if_present(spark, out_path)
    if emitted is None:
        return False
    emitted = emitted.drop("batch_id")
    by_time = [F.col(c).asc_nulls_last() for c in order]
    return write_csv_snapshot(emitted, snapshot_path, order=by_time, one_part=False)


def emitted_rows_handler(
    spark: SparkSession,
    out_path: str,
    snapshot_path: str | None = None,
    snapshot_order: Sequence[str] = (),
    console: bool = False,
    snapshot_interval_s: float = SNAPSHOT_INTERVAL_S,
) -> BatchHandler:
    """Append each batch's emitted rows to ``out_path`` (one partition per batch).

    Optionally rewrites a CSV snapshot of everything emitted so far, at most
    once per ``snapshot_interval_s`` of wall-clock time (the snapshot grows
    with history, so it is refreshed on a cadence rather than every batch;
    call ``snapshot_emitted`` once more when a run ends), and shows the
    batch's rows untruncated on the console.
    """
    last = {"at": None}

    def handle(df: DataFrame, batch_id: int) -> None:
        if console:
            df.persist()
        try:
            append_batch(df, out_path, batch_id)
            if console:
                print_rows(df)
            now = time.monotonic()
            due = last["at"] is None or now - last["at"] >= snapshot_interval_s
            if snapshot_path is not None and due:
                snapshot_emitted(spark, out_path, snapshot_path, snapshot_order)
                last["at"] = now
        finally:
            df.unpersist()

    return handle


def start_query(
    df: DataFrame,
    name: str,
    checkpoint: str,
    handler: BatchHandler,
    output_mode: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start one named, checkpointed ``foreachBatch`` query."""
    return (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def read_emitted(spark: SparkSession, out_path: str) -> DataFrame:
    """Everything an ``emitted_rows_handler`` appended, without the batch column."""
    return spark.read.parquet(out_path).drop("batch_id")


def stop_all(queries: Sequence[StreamingQuery]) -> None:
    """Stop every query that still runs."""
    for q in queries:
        if q.isActive:
            q.stop()


class QueryFailure(RuntimeError):
    """One or more queries failed; ``errors`` has the error of each by name."""

    def __init__(self, errors: dict[str, str]):
        self.errors = errors
        super().__init__("; ".join(f"streaming query {name} failed: {error}" for name, error in errors.items()))


def await_all(queries: Sequence[StreamingQuery], poll_s: float = 0.2) -> None:
    """Wait until every query has ended; at the first failure stop the others and raise its error."""
    while True:
        # Taken before the others are stopped, which can cut off a batch with an error of its own.
        errors = {q.name: str(q.exception()) for q in queries if q.exception() is not None}
        if errors:
            stop_all(queries)
            raise QueryFailure(errors)
        running = [q for q in queries if q.isActive]
        if not running:
            # A query may have failed between the two looks.
            if any(q.exception() is not None for q in queries):
                continue
            return
        time.sleep(poll_s)
