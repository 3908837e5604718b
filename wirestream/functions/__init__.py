"""Column expressions: text, time, JSON lines and tone."""

from wirestream.functions.json_lines import iso_instant, trimmed, with_parsed_line
from wirestream.functions.sentiment import default_lexicon, tone_label, tone_score
from wirestream.functions.text import (
    BREAKING_MARKERS,
    blank,
    breaking_marker,
    headline_tokens,
    is_breaking,
    long_enough,
    marker_pattern,
)
from wirestream.functions.time import event_time, tumbling_window, utc_date, utc_hh_mm

__all__ = [
    "BREAKING_MARKERS",
    "blank",
    "breaking_marker",
    "default_lexicon",
    "event_time",
    "headline_tokens",
    "is_breaking",
    "iso_instant",
    "long_enough",
    "marker_pattern",
    "tone_label",
    "tone_score",
    "trimmed",
    "tumbling_window",
    "utc_date",
    "utc_hh_mm",
    "with_parsed_line",
]
