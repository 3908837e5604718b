"""Grouped counts over feed events.

Every count is a hash aggregate with a map-side partial step, so a hot key
(one outlet sending a third of the feed) is combined inside each task before
the shuffle and never lands on one reducer as raw rows. Null is its own
group everywhere; values are compared exactly (case, spaces, accents).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirestream.functions.text import is_breaking
from wirestream.functions.time import tumbling_window, utc_date

# Rows that a task counts in all combinations, which takes some 200 bytes for each row and combination.
ROWS_PER_TASK = 100_000
# Parts into which rows without an id are split.
SHARES_WITHOUT_ID = 1_000


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key tuple, nulls forming their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def source_counts(records: DataFrame) -> DataFrame:
    """``source, headline_count``: rows per source, every row counted."""
    return count_by(records, ["source"], "headline_count")


def source_category_counts(records: DataFrame) -> DataFrame:
    """``source, category, headline_count``: rows per (source, category) pair."""
    return count_by(records, ["source", "category"], "headline_count")


def window_counts(
    events: DataFrame,
    key: str = "category",
    size: str = "1 minute",
    time_col: str = "event_time",
) -> DataFrame:
    """``window_start, window_end, <key>, count`` per tumbling event-time window.

    Works unchanged on a stream; add a watermark upstream to emit in append mode.
    """
    grouped = events.groupBy(tumbling_window(time_col, size).alias("window"), key)
    return grouped.agg(F.count(F.lit(1)).alias("count")).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        key,
        "count",
    )


def daily_counts(events: DataFrame, key: str = "source", time_col: str = "event_time") -> DataFrame:
    """``day, <key>, headline_count`` per UTC calendar day of event time."""
    return (
        events.groupBy(utc_date(time_col).alias("day"), key)
        .agg(F.count(F.lit(1)).alias("headline_count"))
    )


def activity_span(events: DataFrame, key: str = "source", time_col: str = "event_time") -> DataFrame:
    """``<key>, first_seen, last_seen, n_rows``: event-time span of each key."""
    return events.groupBy(key).agg(
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def breaking_share_by_source(records: DataFrame) -> DataFrame:
    """``source, n_rows, n_breaking, breaking_share`` per source."""
    flagged = records.select("source", is_breaking("headline").cast("long").alias("b"))
    return (
        flagged.groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("b").alias("n_breaking"))
        .withColumn("breaking_share", F.col("n_breaking") / F.col("n_rows"))
    )


def share_within_window(window_counts_df: DataFrame, key: str = "category") -> DataFrame:
    """``window_start, <key>, count, share``: each key's share of its window's rows.

    Runs on the already aggregated window counts, so each window partition
    holds at most one row per key value.
    """
    per_window = Window.partitionBy("window_start")
    return window_counts_df.select(
        "window_start",
        key,
        "count",
        (F.col("count") / F.sum("count").over(per_window)).alias("share"),
    )


def feed_totals(events: DataFrame, by: Sequence[str] = ("event_date", "source", "category"), id_col: str = "id") -> DataFrame:
    """``grouped_by, <by>..., n_rows, n_ids`` for every combination of the ``by`` columns.

    ``grouped_by`` names the columns of the combination (``all`` for none), so a
    null in one of them is a missing value, not a column left out. ``n_ids``
    counts different ids.

    Rows are dealt to tasks by id once, before each is counted in all its
    combinations. So a task sees every row of its ids, and what it must remember
    stays the same however many rows there are.
    """
    subsets = [chosen for n in range(len(by) + 1) for chosen in combinations(by, n)]
    empty = {c: F.lit(None).cast(events.schema[c].dataType) for c in by}
    places = [
        F.struct(F.lit(",".join(chosen) or "all").alias("grouped_by"), *[(F.col(c) if c in chosen else empty[c]).alias(c) for c in by])
        for chosen in subsets
    ]
    # Rows without an id need not meet, so they are spread out.
    share = F.when(F.col(id_col).isNull(), F.monotonically_increasing_id() % SHARES_WITHOUT_ID)
    dealt = events.select(*by, F.col(id_col).alias("__id"), share.alias("__share")).repartition(events.count() // ROWS_PER_TASK + 1, "__id", "__share")
    placed = dealt.select("__id", "__share", F.inline(F.array(*places)))
    of_id = placed.groupBy("grouped_by", *by, "__id", "__share").agg(F.count(F.lit(1)).alias("n"))
    return of_id.groupBy("grouped_by", *by).agg(F.sum("n").alias("n_rows"), F.count("__id").alias("n_ids"))
