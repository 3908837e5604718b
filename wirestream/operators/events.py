"""Row-level operators on feed records: event time, breaking rows, tone filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirestream.functions.sentiment import tone_label, tone_score
from wirestream.functions.text import BREAKING_MARKERS, breaking_marker, is_breaking
from wirestream.functions.time import event_time

BREAKING_COLUMNS = ("event_time", "source", "category", "headline")


def with_event_time(
    records: DataFrame,
    fallback: str | Column = "file_time",
    timestamp: str = "timestamp",
    out: str = "event_time",
) -> DataFrame:
    """Add ``event_time``: the record's timestamp, else the fallback.

    The fallback is the file's arrival time by default; pass
    ``F.current_timestamp()`` for processing time (constant per micro-batch).
    """
    return records.withColumn(out, event_time(timestamp, fallback))


def event_times(records: DataFrame, fallback: str | Column = "file_time") -> DataFrame:
    """``id, event_time`` for every record, repeated rows kept."""
    return records.select("id", event_time("timestamp", fallback).alias("event_time"))


def breaking_rows(events: DataFrame, markers=BREAKING_MARKERS) -> DataFrame:
    """Breaking-news rows: headline starts with a marker; four columns, values unchanged."""
    return events.where(is_breaking("headline", markers)).select(*BREAKING_COLUMNS)


def breaking_marker_counts(records: DataFrame, markers=BREAKING_MARKERS) -> DataFrame:
    """``marker, n_rows``: breaking rows per upper-case marker."""
    marked = records.select(breaking_marker("headline", markers).alias("marker"))
    return (
        marked.where(F.col("marker").isNotNull())
        .groupBy("marker")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def headline_tones(records: DataFrame, lexicon=None, keep: str | None = None) -> DataFrame:
    """Score every headline's tone; optionally keep only one tone.

    Output: ``id, source, category, headline, tone_score, tone``. With
    ``keep`` set to ``positive``, ``negative`` or ``neutral``, other rows are
    filtered out.
    """
    scored = records.select(
        "id",
        "source",
        "category",
        "headline",
        tone_score("headline", lexicon).alias("tone_score"),
    ).withColumn("tone", tone_label("tone_score"))
    if keep is not None:
        scored = scored.where(F.col("tone") == keep)
    return scored
