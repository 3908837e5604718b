"""Batch results over a feed warehouse root (see ``plans.tables``).

Each function takes ``(spark, root)`` and returns a lazy DataFrame; nothing
is collected. They are the batch face of the streaming results (same
operators, no watermark) plus the report, quality and estimate views built on
the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestream.functions.time import utc_date
from wirestream.operators import bursts, counts, events, keywords, quality, ranking, report, sketches
from wirestream.plans import tables
from wirestream.sources.lines import permissive_records, quarantined_lines, typed_records

TRENDING_K = 30
REPORT_SOURCES_K = 10
REPORT_KEYWORDS_K = 15
KEYWORDS_PER_CATEGORY_K = 10
KEYWORDS_PER_HOUR_K = 5

# --- the four standing results -------------------------------------------


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headlines per source over the whole feed, ranked by count (then source)."""
    by_source = counts.source_counts(tables.records(spark, root))
    return ranking.ranked(by_source, "headline_count", ["source"])


def window_category_counts(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    """Rows per event-time window and category, no watermark."""
    return counts.window_counts(tables.events(spark, root), "category", size)


def keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """All-time keyword occurrences."""
    return keywords.keyword_counts(tables.records(spark, root), tables.stopwords(spark, root))


def breaking_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Breaking-news rows with event time, source, category and headline."""
    return events.breaking_rows(tables.events(spark, root))


# --- more breakdowns -------------------------------------------------------


def source_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headlines per (source, category) pair: which outlets cover which topics."""
    return counts.source_category_counts(tables.records(spark, root))


def window_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per one-minute event-time window and source: which outlets publish when."""
    return counts.window_counts(tables.events(spark, root), "source", "1 minute")


def hourly_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per one-hour event-time window and category (the window size as a parameter)."""
    return counts.window_counts(tables.events(spark, root), "category", "1 hour")


def daily_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headlines per UTC day and source, for day-level trends of each outlet."""
    return counts.daily_counts(tables.events(spark, root), "source")


def keyword_counts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Keyword occurrences within each category."""
    return keywords.keyword_counts(
        tables.records(spark, root), tables.stopwords(spark, root), by=["category"]
    )


def hourly_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    """Keyword occurrences per one-hour event-time window: the series behind trending words."""
    return keywords.windowed_keyword_counts(tables.events(spark, root), tables.stopwords(spark, root), "1 hour")


def source_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last event time and row count of each source."""
    return counts.activity_span(tables.events(spark, root), "source")


def breaking_counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Breaking rows per source and their share of the source's headlines."""
    return counts.breaking_share_by_source(tables.records(spark, root))


def breaking_marker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Breaking rows per marker word (BREAKING, URGENT, DEVELOPING, EXCLUSIVE)."""
    return events.breaking_marker_counts(tables.records(spark, root))


def keyword_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each keyword first and last appeared in event time, and how often."""
    return keywords.keyword_first_seen(tables.events(spark, root), tables.stopwords(spark, root))


def category_share_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of the rows in each one-minute window."""
    wc = counts.window_counts(tables.events(spark, root), "category", "1 minute")
    return counts.share_within_window(wc, "category")


# --- row-level views ---------------------------------------------------------


def event_time_fallback(spark: SparkSession, root: str) -> DataFrame:
    """``id, event_time``: the timestamp, else the file's arrival time."""
    return events.event_times(tables.records(spark, root))


def headline_tokens(spark: SparkSession, root: str) -> DataFrame:
    """``id, word`` per token occurrence: maximal runs of a-z after lower-casing."""
    return keywords.tokens(tables.records(spark, root), keep=["id"])


def keyword_filter(spark: SparkSession, root: str) -> DataFrame:
    """``id, word`` per keyword occurrence: tokens longer than two letters, not stopwords."""
    return keywords.keyword_occurrences(tables.records(spark, root), tables.stopwords(spark, root), keep=["id"])


def headline_sentiment_filter(spark: SparkSession, root: str, keep: str | None = None) -> DataFrame:
    """Every headline with its lexicon tone score and tone (optionally one tone only)."""
    return events.headline_tones(tables.records(spark, root), keep=keep)


# --- rankings for the report ----------------------------------------------------


def trending_keywords(spark: SparkSession, root: str, k: int = TRENDING_K) -> DataFrame:
    """The ``k`` most frequent keywords of all time, ties by word: the trending snapshot."""
    return ranking.top_k(keyword_counts(spark, root), k, "freq", ["word"])


def trending_keyword_pairs(spark: SparkSession, root: str, k: int = TRENDING_K) -> DataFrame:
    """The ``k`` pairs of keywords that most often share a headline: topics rather than single words."""
    pairs = keywords.keyword_pair_counts(tables.records(spark, root), tables.stopwords(spark, root))
    return ranking.top_k(pairs, k, "n_headlines", ["word_a", "word_b"])


def top_keywords(spark: SparkSession, root: str, k: int = REPORT_KEYWORDS_K) -> DataFrame:
    """The report's keyword chart: the first ``k`` of the trending list."""
    return trending_keywords(spark, root, k)


def top_sources(spark: SparkSession, root: str, k: int = REPORT_SOURCES_K) -> DataFrame:
    """The report's source chart: the ``k`` sources with most headlines, ties by source."""
    by_source = counts.source_counts(tables.records(spark, root))
    return ranking.top_k(by_source, k, "headline_count", ["source"])


def top_keywords_per_category(spark: SparkSession, root: str, k: int = KEYWORDS_PER_CATEGORY_K) -> DataFrame:
    """The ``k`` most frequent keywords within each non-null category, ranked 1..k."""
    recs = tables.records(spark, root).where(F.col("category").isNotNull())
    per_cat = keywords.keyword_counts(recs, tables.stopwords(spark, root), by=["category"])
    top = ranking.top_k_per_group(per_cat, ["category"], k, "freq", ["word"])
    return top.select("category", F.col("rank").cast("int").alias("rank"), "word", "freq")


def top_keywords_per_hour(spark: SparkSession, root: str, k: int = KEYWORDS_PER_HOUR_K) -> DataFrame:
    """The ``k`` most frequent keywords in each one-hour window: what was trending when."""
    hourly = keywords.windowed_keyword_counts(tables.events(spark, root), tables.stopwords(spark, root), "1 hour")
    top = ranking.top_k_per_group(hourly, ["window_start"], k, "freq", ["word"])
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "word", "freq")


def category_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The window x category count matrix in long form, zero-filled within observed windows."""
    return report.category_matrix(window_category_counts(spark, root))


def category_series(spark: SparkSession, root: str) -> DataFrame:
    """One ``HH:mm``-labelled count series per category, as the report's line chart needs."""
    return report.category_series(category_pivot(spark, root))


def report_payload(spark: SparkSession, root: str) -> DataFrame:
    """The report's six chart arrays as compact JSON text."""
    recs = tables.records(spark, root)
    return report.report_payload(
        counts.source_counts(recs),
        keyword_counts(spark, root),
        window_category_counts(spark, root),
        REPORT_SOURCES_K,
        REPORT_KEYWORDS_K,
    )


def report_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many sources, keywords and windows the report's charts show."""
    recs = tables.records(spark, root)
    return report.report_summary(
        counts.source_counts(recs),
        keyword_counts(spark, root),
        window_category_counts(spark, root),
        REPORT_SOURCES_K,
        REPORT_KEYWORDS_K,
    )


def rising_keywords(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per hour, the keywords whose count rose most over the hour before."""
    hourly = keywords.windowed_keyword_counts(tables.events(spark, root), tables.stopwords(spark, root), "1 hour")
    return keywords.rising_keywords(hourly, k)


def keyword_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Runs of hours in which a keyword was much more frequent than usual."""
    return bursts.keyword_bursts(keywords.windowed_keyword_counts(tables.events(spark, root), tables.stopwords(spark, root), "1 hour"))


# --- quality -------------------------------------------------------------------


def record_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every record with never-null flags for what is wrong with it; no row dropped."""
    return quality.validate_records(tables.records(spark, root))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows, files, null fields and late rows."""
    return quality.arrival_quality(tables.records(spark, root))


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids delivered more than once: copies, files, distinct versions, first and last arrival."""
    return quality.duplicate_ids(tables.records(spark, root))


# --- estimates -----------------------------------------------------------------


def approx_distinct_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct keywords (HyperLogLog++, bounded memory)."""
    return sketches.approx_distinct_keywords(tables.records(spark, root), tables.stopwords(spark, root))


def approx_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter keywords with estimated counts (frequent-items sketch, bounded state)."""
    return sketches.approx_top_keywords(tables.records(spark, root), tables.stopwords(spark, root))


def arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of arrival delay per source, to choose watermark delays."""
    return sketches.arrival_delay_quantiles(tables.records(spark, root))


def feed_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rows and different ids by day, outlet and category in every combination, down to one overall figure."""
    ev = tables.events(spark, root)
    return counts.feed_totals(ev.select(utc_date("event_time").alias("event_date"), "source", "category", "id"))


# --- raw lines -------------------------------------------------------------------


def json_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed records from the raw lines that are exactly one JSON object."""
    return typed_records(tables.lines(spark, root), keep=["file_name", "line_no"])


def json_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that are not exactly one JSON object, with file and line number."""
    return quarantined_lines(tables.lines(spark, root), keep=["file_name", "line_no"])


def json_record_scan(spark: SparkSession, root: str) -> DataFrame:
    """Permissive scan of the raw lines: every non-blank line is a record, bad ones all-null."""
    return permissive_records(tables.lines(spark, root))
