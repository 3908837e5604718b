"""Reference SQL (DuckDB dialect) stating what the batch results return.

Each entry is a plain SQL statement of one result of ``plans.results`` over
the views ``feed_records``, ``feed_lines`` and ``stopwords``; the test suite
runs it in DuckDB and compares the Spark result with it row for row.
Timestamps are compared as UTC wall-clock values.
"""

from __future__ import annotations

from wirestream.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS


def _ascii_nocase(word: str) -> str:
    """Regex matching ``word`` with ASCII letters in either case and nothing else."""
    return "".join(f"[{c.upper()}{c.lower()}]" for c in word)


# Headline starts with a breaking marker, ASCII letters compared without case.
_BREAKING = "regexp_matches(headline, '^(" + "|".join(
    _ascii_nocase(w) for w in ("BREAKING", "URGENT", "DEVELOPING", "EXCLUSIVE")
) + ")')"

# Unicode default lower-casing: DuckDB maps U+0130 to a bare "i"; the full
# mapping gives "i" plus U+0307 (combining dot above), which splits tokens.
_LOWER = "lower(replace(headline, chr(304), 'i' || chr(775)))"

# Records with event time as a UTC wall-clock timestamp.
_EVENTS = (
    "(SELECT *, CAST(timezone('UTC', coalesce(\"timestamp\", file_time)) AS TIMESTAMP) AS event_time,"
    " CAST(timezone('UTC', file_time) AS TIMESTAMP) AS arrival FROM feed_records)"
)

# One row per keyword occurrence, with the record's columns.
_KEYWORDS = (
    "(SELECT * FROM (SELECT e.*, unnest(regexp_extract_all(" + _LOWER + ", '[a-z]+')) AS word FROM "
    + _EVENTS
    + " e) t WHERE length(word) > 2 AND word NOT IN (SELECT word FROM stopwords))"
)

SOURCE_COUNTS_SQL = (
    "SELECT source, count(*) AS headline_count FROM feed_records GROUP BY source "
    "ORDER BY headline_count DESC, source ASC NULLS LAST"
)

WINDOW_CATEGORY_COUNTS_SQL = (
    "SELECT date_trunc('minute', event_time) AS window_start,"
    " date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, category, count(*) AS count FROM "
    + _EVENTS
    + " e GROUP BY 1, 2, 3"
)

KEYWORD_COUNTS_SQL = "SELECT word, count(*) AS freq FROM " + _KEYWORDS + " k GROUP BY word"

SOURCE_CATEGORY_COUNTS_SQL = (
    "SELECT source, category, count(*) AS headline_count FROM feed_records GROUP BY source, category"
)

WINDOW_SOURCE_COUNTS_SQL = (
    "SELECT date_trunc('minute', event_time) AS window_start,"
    " date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, source, count(*) AS count FROM "
    + _EVENTS
    + " e GROUP BY 1, 2, 3"
)

HOURLY_CATEGORY_COUNTS_SQL = (
    "SELECT date_trunc('hour', event_time) AS window_start,"
    " date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, category, count(*) AS count FROM "
    + _EVENTS
    + " e GROUP BY 1, 2, 3"
)

DAILY_SOURCE_COUNTS_SQL = (
    "SELECT CAST(event_time AS DATE) AS day, source, count(*) AS headline_count FROM "
    + _EVENTS
    + " e GROUP BY 1, 2"
)

KEYWORD_COUNTS_BY_CATEGORY_SQL = (
    "SELECT category, word, count(*) AS freq FROM " + _KEYWORDS + " k GROUP BY category, word"
)

HOURLY_KEYWORD_COUNTS_SQL = (
    "SELECT date_trunc('hour', event_time) AS window_start,"
    " date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, word, count(*) AS freq FROM "
    + _KEYWORDS
    + " k GROUP BY 1, 2, 3"
)

SOURCE_ACTIVITY_SPAN_SQL = (
    "SELECT source, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS n_rows FROM "
    + _EVENTS
    + " e GROUP BY source"
)

BREAKING_COUNTS_BY_SOURCE_SQL = (
    "SELECT source, count(*) AS n_rows, CAST(count(*) FILTER (WHERE coalesce("
    + _BREAKING
    + ", false)) AS BIGINT) AS n_breaking, count(*) FILTER (WHERE coalesce("
    + _BREAKING
    + ", false)) / count(*) AS breaking_share FROM feed_records GROUP BY source"
)

BREAKING_HEADLINES_SQL = (
    "SELECT event_time, source, category, headline FROM " + _EVENTS + " e WHERE " + _BREAKING
)

HEADLINE_TOKENS_SQL = (
    "SELECT id, unnest(regexp_extract_all(" + _LOWER + ", '[a-z]+')) AS word FROM feed_records"
)

KEYWORD_FILTER_SQL = "SELECT id, word FROM " + _KEYWORDS + " k"

BREAKING_MARKER_COUNTS_SQL = (
    "SELECT upper(regexp_extract(headline, '^(" + "|".join(
        _ascii_nocase(w) for w in ("BREAKING", "URGENT", "DEVELOPING", "EXCLUSIVE")
    ) + ")', 1)) AS marker, count(*) AS n_rows FROM feed_records WHERE " + _BREAKING + " GROUP BY 1"
)

KEYWORD_FIRST_SEEN_SQL = (
    "SELECT word, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS freq FROM "
    + _KEYWORDS
    + " k GROUP BY word"
)

TRENDING_KEYWORDS_SQL = KEYWORD_COUNTS_SQL + " ORDER BY freq DESC, word ASC LIMIT 30"

TOP_KEYWORDS_SQL = KEYWORD_COUNTS_SQL + " ORDER BY freq DESC, word ASC LIMIT 15"

TOP_SOURCES_SQL = SOURCE_COUNTS_SQL + " LIMIT 10"

TOP_KEYWORDS_PER_CATEGORY_SQL = (
    "SELECT category, CAST(rank AS INTEGER) AS rank, word, freq FROM (SELECT category, word, freq,"
    " row_number() OVER (PARTITION BY category ORDER BY freq DESC, word ASC) AS rank FROM ("
    + KEYWORD_COUNTS_BY_CATEGORY_SQL
    + ") c WHERE category IS NOT NULL) r WHERE rank <= 10"
)

TOP_KEYWORDS_PER_HOUR_SQL = (
    "SELECT window_start, CAST(rank AS INTEGER) AS rank, word, freq FROM (SELECT window_start, word, freq,"
    " row_number() OVER (PARTITION BY window_start ORDER BY freq DESC, word ASC) AS rank FROM ("
    + HOURLY_KEYWORD_COUNTS_SQL
    + ") c) r WHERE rank <= 5"
)

CATEGORY_PIVOT_SQL = (
    "WITH c AS (" + WINDOW_CATEGORY_COUNTS_SQL + "), "
    "w AS (SELECT DISTINCT window_start FROM c WHERE category IS NOT NULL), "
    "k AS (SELECT DISTINCT category FROM c WHERE category IS NOT NULL) "
    "SELECT w.window_start, k.category, CAST(coalesce(c.count, 0) AS BIGINT) AS count "
    "FROM w CROSS JOIN k LEFT JOIN c ON c.window_start = w.window_start AND c.category = k.category"
)

CATEGORY_SHARE_PER_WINDOW_SQL = (
    "SELECT window_start, category, count, count / sum(count) OVER (PARTITION BY window_start) AS share FROM ("
    + WINDOW_CATEGORY_COUNTS_SQL
    + ") c"
)

EVENT_TIME_FALLBACK_SQL = "SELECT id, event_time FROM " + _EVENTS + " e"

RECORD_VALIDATION_SQL = (
    "WITH rep AS (SELECT id FROM feed_records WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) "
    "SELECT r.id, r.file_name,"
    " (r.id IS NULL OR trim(r.id, ' \t\n\r\f' || chr(11)) = '') AS missing_id,"
    " (r.\"timestamp\" IS NULL) AS missing_time,"
    " coalesce(r.\"timestamp\" < r.file_time - INTERVAL 120 SECOND, false) AS late,"
    " coalesce(r.\"timestamp\" > r.file_time, false) AS future,"
    " (r.source IS NULL OR trim(r.source, ' \t\n\r\f' || chr(11)) = '') AS missing_source,"
    " (r.category IS NULL OR r.category NOT IN ('world', 'politics', 'business', 'tech', 'sports', 'health', 'science'))"
    " AS unknown_category,"
    " (r.headline IS NULL OR trim(r.headline, ' \t\n\r\f' || chr(11)) = '') AS empty_headline,"
    " (rep.id IS NOT NULL) AS repeated_id "
    "FROM feed_records r LEFT JOIN rep ON r.id = rep.id"
)

FEED_QUALITY_REPORT_SQL = (
    "SELECT CAST(arrival AS DATE) AS arrival_date, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,"
    " count(*) FILTER (WHERE \"timestamp\" IS NULL) AS null_timestamp,"
    " count(*) FILTER (WHERE source IS NULL) AS null_source,"
    " count(*) FILTER (WHERE category IS NULL) AS null_category,"
    " count(*) FILTER (WHERE headline IS NULL) AS null_headline,"
    " count(*) FILTER (WHERE \"timestamp\" < file_time - INTERVAL 120 SECOND) AS late_rows FROM "
    + _EVENTS
    + " e GROUP BY 1"
)

DUPLICATE_IDS_SQL = (
    "SELECT id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,"
    " count(DISTINCT {'t': \"timestamp\", 's': source, 'c': category, 'h': headline, 'u': url}) AS n_versions,"
    " min(arrival) AS first_file_time, max(arrival) AS last_file_time FROM "
    + _EVENTS
    + " e WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"
)

REPORT_SUMMARY_SQL = (
    "SELECT least(10, (SELECT count(*) FROM (SELECT DISTINCT source FROM feed_records) s)) AS n_sources,"
    " least(15, (SELECT count(DISTINCT word) FROM " + _KEYWORDS + " k)) AS n_keywords,"
    " (SELECT count(DISTINCT date_trunc('minute', event_time)) FROM " + _EVENTS + " e WHERE category IS NOT NULL)"
    " AS n_windows"
)

# Raw lines parsed strictly: a line is a record when, trimmed of white space,
# it is exactly one JSON object. Text fields keep compact JSON for non-strings;
# timestamps come from ISO-8601 text (UTC when zoneless) or integer epoch
# seconds within the timestamp range.
_ISO = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(Z|[+-]\d{2}(?::?\d{2})?)?$"
_LINES = (
    "(SELECT *, CASE WHEN obj THEN json_type(t, '$.timestamp') END AS ts_type,"
    " CASE WHEN obj THEN t->>'$.timestamp' END AS ts_text FROM"
    " (SELECT *, CASE WHEN t <> '' AND coalesce(json_valid(t), false) THEN json_type(t) = 'OBJECT' ELSE false END"
    " AS obj FROM"
    " (SELECT file_name, line_no, line, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t"
    " FROM feed_lines) a) b)"
)
_LINE_TS = (
    "CASE WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '" + _ISO + "') THEN"
    " CAST(timezone('UTC', try_cast(regexp_extract(ts_text, '" + _ISO + "', 1) || 'T' ||"
    " coalesce(nullif(regexp_extract(ts_text, '" + _ISO + "', 2), ''), '00:00:00') ||"
    " coalesce(nullif(regexp_extract(ts_text, '" + _ISO + "', 3), ''), 'Z') AS TIMESTAMPTZ)) AS TIMESTAMP)"
    " WHEN ts_type IN ('BIGINT', 'UBIGINT') AND try_cast(ts_text AS BIGINT) BETWEEN -9223372036853 AND 9223372036853"
    " THEN make_timestamp(CAST(ts_text AS BIGINT) * 1000000) END"
)
_LINE_FIELDS = (
    "CASE WHEN obj THEN t->>'$.id' END AS id, " + _LINE_TS + " AS \"timestamp\","
    " CASE WHEN obj THEN t->>'$.source' END AS source, CASE WHEN obj THEN t->>'$.category' END AS category,"
    " CASE WHEN obj THEN t->>'$.headline' END AS headline, CASE WHEN obj THEN t->>'$.url' END AS url"
)

JSON_FEED_INGEST_SQL = "SELECT file_name, line_no, " + _LINE_FIELDS + " FROM " + _LINES + " l WHERE obj"

JSON_RECORD_SCAN_SQL = "SELECT " + _LINE_FIELDS + " FROM " + _LINES + " l WHERE t <> ''"

JSON_LINE_QUARANTINE_SQL = "SELECT file_name, line_no, line FROM " + _LINES + " l WHERE t <> '' AND NOT obj"

RAW_SOURCE_COUNTS_SQL = (
    "SELECT source, count(*) AS headline_count FROM (" + JSON_RECORD_SCAN_SQL + ") s GROUP BY source"
)

RISING_KEYWORDS_SQL = (
    "WITH h AS (" + HOURLY_KEYWORD_COUNTS_SQL + "), "
    "r AS (SELECT h.window_start, h.word, h.freq, coalesce(p.freq, 0) AS prev_freq, h.freq - coalesce(p.freq, 0) AS rise"
    " FROM h LEFT JOIN h p ON p.word = h.word AND p.window_start + INTERVAL 1 HOUR = h.window_start) "
    "SELECT window_start, CAST(rank AS INTEGER) AS rank, word, freq, prev_freq, rise FROM (SELECT *,"
    " row_number() OVER (PARTITION BY window_start ORDER BY rise DESC, word ASC) AS rank FROM r WHERE rise > 0) x"
    " WHERE rank <= 10"
)

CATEGORY_SERIES_SQL = (
    "WITH p AS (" + CATEGORY_PIVOT_SQL + ") "
    "SELECT category, list(strftime(window_start, '%H:%M') ORDER BY window_start) AS labels,"
    " list(count ORDER BY window_start) AS data FROM p GROUP BY category"
)

_TOP_SOURCES = "(" + SOURCE_COUNTS_SQL + " LIMIT 10)"
_TOP_KEYWORDS = "(" + KEYWORD_COUNTS_SQL + " ORDER BY freq DESC, word ASC LIMIT 15)"

REPORT_PAYLOAD_SQL = (
    "WITH s AS (SELECT *, row_number() OVER (ORDER BY headline_count DESC, source ASC NULLS LAST) AS r FROM "
    + _TOP_SOURCES
    + " s0), k AS (SELECT *, row_number() OVER (ORDER BY freq DESC, word ASC) AS r FROM "
    + _TOP_KEYWORDS
    + " k0), w AS (SELECT DISTINCT window_start FROM ("
    + WINDOW_CATEGORY_COUNTS_SQL
    + ") c WHERE category IS NOT NULL), d AS (" + CATEGORY_SERIES_SQL + ") "
    "SELECT 'source_labels' AS name, coalesce(to_json(list(source ORDER BY r)), '[]') AS payload FROM s "
    "UNION ALL SELECT 'source_counts', coalesce(to_json(list(headline_count ORDER BY r)), '[]') FROM s "
    "UNION ALL SELECT 'keyword_labels', coalesce(to_json(list(word ORDER BY r)), '[]') FROM k "
    "UNION ALL SELECT 'keyword_counts', coalesce(to_json(list(freq ORDER BY r)), '[]') FROM k "
    "UNION ALL SELECT 'window_labels', coalesce(to_json(list(strftime(window_start, '%H:%M') ORDER BY window_start)), '[]') FROM w "
    "UNION ALL SELECT 'window_datasets', coalesce(to_json(list({'label': category, 'data': data} ORDER BY category)), '[]') FROM d"
)

def _word_list(words) -> str:
    return ", ".join("'" + w + "'" for w in words)


# Tone score: +1 per positive lexicon word, -1 per negative one, over the tokens.
HEADLINE_SENTIMENT_FILTER_SQL = (
    "SELECT id, source, category, headline, CAST(coalesce(list_sum(list_transform(regexp_extract_all("
    + _LOWER
    + ", '[a-z]+'), lambda w: CASE WHEN w IN ("
    + _word_list(POSITIVE_WORDS)
    + ") THEN 1 WHEN w IN ("
    + _word_list(NEGATIVE_WORDS)
    + ") THEN -1 ELSE 0 END)), 0) AS INTEGER) AS tone_score FROM feed_records"
)
HEADLINE_SENTIMENT_FILTER_SQL = (
    "SELECT *, CASE WHEN tone_score > 0 THEN 'positive' WHEN tone_score < 0 THEN 'negative' ELSE 'neutral' END"
    " AS tone FROM (" + HEADLINE_SENTIMENT_FILTER_SQL + ") t"
)

# Row counts of the four results a batch backfill persists (no watermark).
BACKFILL_COUNTS_SQL = (
    "SELECT 'by_source' AS result, count(*) AS n_rows FROM (" + SOURCE_COUNTS_SQL + ") a"
    " UNION ALL SELECT 'by_window', count(*) FROM (" + WINDOW_CATEGORY_COUNTS_SQL + ") b"
    " UNION ALL SELECT 'keywords', count(*) FROM (" + KEYWORD_COUNTS_SQL + ") c"
    " UNION ALL SELECT 'breaking', count(*) FROM (" + BREAKING_HEADLINES_SQL + ") d"
)

# Result name -> reference SQL.
TRENDING_KEYWORD_PAIRS_SQL = (
    "WITH h AS (SELECT row_number() OVER () AS n, headline FROM feed_records),"
    " t AS (SELECT DISTINCT n, unnest(regexp_extract_all(" + _LOWER + ", '[a-z]+')) AS word FROM h),"
    " k AS (SELECT * FROM t WHERE length(word) > 2 AND word NOT IN (SELECT word FROM stopwords)) "
    "SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_headlines FROM k a JOIN k b ON a.n = b.n AND a.word < b.word"
    " GROUP BY ALL ORDER BY n_headlines DESC, word_a, word_b LIMIT 30"
)

FEED_TOTALS_SQL = (
    "SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(event_date) = 0 THEN 'event_date' END,"
    " CASE WHEN grouping(source) = 0 THEN 'source' END, CASE WHEN grouping(category) = 0 THEN 'category' END), ''), 'all')"
    " AS grouped_by, event_date, source, category, count(*) AS n_rows, count(DISTINCT id) AS n_ids FROM (SELECT *,"
    " CAST(timezone('UTC', coalesce(\"timestamp\", file_time)) AS DATE) AS event_date FROM feed_records) e"
    " GROUP BY CUBE (event_date, source, category)"
)

REFERENCE_SQL = {
    "source_counts": SOURCE_COUNTS_SQL,
    "window_category_counts": WINDOW_CATEGORY_COUNTS_SQL,
    "keyword_counts": KEYWORD_COUNTS_SQL,
    "source_category_counts": SOURCE_CATEGORY_COUNTS_SQL,
    "window_source_counts": WINDOW_SOURCE_COUNTS_SQL,
    "hourly_category_counts": HOURLY_CATEGORY_COUNTS_SQL,
    "daily_source_counts": DAILY_SOURCE_COUNTS_SQL,
    "keyword_counts_by_category": KEYWORD_COUNTS_BY_CATEGORY_SQL,
    "hourly_keyword_counts": HOURLY_KEYWORD_COUNTS_SQL,
    "source_activity_span": SOURCE_ACTIVITY_SPAN_SQL,
    "breaking_counts_by_source": BREAKING_COUNTS_BY_SOURCE_SQL,
    "breaking_headlines": BREAKING_HEADLINES_SQL,
    "headline_tokens": HEADLINE_TOKENS_SQL,
    "keyword_filter": KEYWORD_FILTER_SQL,
    "breaking_marker_counts": BREAKING_MARKER_COUNTS_SQL,
    "keyword_first_seen": KEYWORD_FIRST_SEEN_SQL,
    "trending_keywords": TRENDING_KEYWORDS_SQL,
    "trending_keyword_pairs": TRENDING_KEYWORD_PAIRS_SQL,
    "top_keywords": TOP_KEYWORDS_SQL,
    "top_sources": TOP_SOURCES_SQL,
    "top_keywords_per_category": TOP_KEYWORDS_PER_CATEGORY_SQL,
    "top_keywords_per_hour": TOP_KEYWORDS_PER_HOUR_SQL,
    "category_pivot": CATEGORY_PIVOT_SQL,
    "category_share_per_window": CATEGORY_SHARE_PER_WINDOW_SQL,
    "event_time_fallback": EVENT_TIME_FALLBACK_SQL,
    "record_validation": RECORD_VALIDATION_SQL,
    "feed_quality_report": FEED_QUALITY_REPORT_SQL,
    "duplicate_ids": DUPLICATE_IDS_SQL,
    "report_summary": REPORT_SUMMARY_SQL,
    "feed_totals": FEED_TOTALS_SQL,
    "rising_keywords": RISING_KEYWORDS_SQL,
    "category_series": CATEGORY_SERIES_SQL,
    "headline_sentiment_filter": HEADLINE_SENTIMENT_FILTER_SQL,
    "report_payload": REPORT_PAYLOAD_SQL,
    "json_feed_ingest": JSON_FEED_INGEST_SQL,
    "json_record_scan": JSON_RECORD_SCAN_SQL,
    "json_line_quarantine": JSON_LINE_QUARANTINE_SQL,
}
