"""Structured Streaming over the feed folder: queries, the application, audits and merges."""

from wirestream.streaming.app import LIVE_TRIGGERS, FeedApp
from wirestream.streaming.upsert import MergedCounts

__all__ = ["FeedApp", "LIVE_TRIGGERS", "MergedCounts"]
