"""Readers: feed table, feed folder (batch and stream), raw lines and snapshots."""

from wirestream.sources.feed import read_feed, read_lines, read_table
from wirestream.sources.lines import parse_lines, permissive_records, quarantined_lines, typed_records
from wirestream.sources.snapshots import CSV_OPTIONS, read_snapshot

__all__ = [
    "CSV_OPTIONS",
    "parse_lines",
    "permissive_records",
    "quarantined_lines",
    "read_feed",
    "read_lines",
    "read_snapshot",
    "read_table",
    "typed_records",
]
