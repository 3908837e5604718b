"""DataFrame -> DataFrame operators over feed records and results."""

from wirestream.operators.counts import (
    activity_span,
    breaking_share_by_source,
    count_by,
    daily_counts,
    share_within_window,
    source_category_counts,
    source_counts,
    window_counts,
)
from wirestream.operators.events import (
    breaking_marker_counts,
    breaking_rows,
    event_times,
    headline_tones,
    with_event_time,
)
from wirestream.operators.keywords import (
    keyword_counts,
    keyword_first_seen,
    keyword_occurrences,
    tokens,
    windowed_keyword_counts,
)
from wirestream.operators.quality import arrival_quality, duplicate_ids, validate_records
from wirestream.operators.ranking import ranked, top_k, top_k_per_group
from wirestream.operators.report import category_matrix, category_series, report_payload, report_summary
from wirestream.operators.sketches import (
    approx_distinct_keywords,
    approx_top_keywords,
    arrival_delay_quantiles,
)

__all__ = [
    "activity_span",
    "approx_distinct_keywords",
    "approx_top_keywords",
    "arrival_delay_quantiles",
    "arrival_quality",
    "breaking_marker_counts",
    "breaking_rows",
    "breaking_share_by_source",
    "category_matrix",
    "category_series",
    "count_by",
    "daily_counts",
    "duplicate_ids",
    "event_times",
    "headline_tones",
    "keyword_counts",
    "keyword_first_seen",
    "keyword_occurrences",
    "ranked",
    "report_payload",
    "report_summary",
    "share_within_window",
    "source_category_counts",
    "source_counts",
    "tokens",
    "top_k",
    "top_k_per_group",
    "validate_records",
    "window_counts",
    "windowed_keyword_counts",
    "with_event_time",
]
