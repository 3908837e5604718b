"""Bounded-memory estimates: distinct keywords, heavy-hitter keywords, delay quantiles.

Each is a built-in mergeable sketch aggregate: HyperLogLog++ for distinct
counts, a frequent-items sketch for heavy hitters and a Greenwald-Khanna
summary for quantiles. Tasks build partial sketches and only those are
shuffled, so memory per task stays fixed however large the vocabulary grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestream.operators.keywords import keyword_occurrences

# HyperLogLog++ relative standard deviation (about 1%; 5% is a wide margin).
DISTINCT_RSD = 0.01

# Items a frequent-items sketch tracks; its count error is about 3.5 N / size.
TOP_K_TRACKED = 20_000

# Keep heavy hitters at or above this share of all occurrences (between the
# 0.5% floor and the 1% guarantee, with room for the sketch's error).
HEAVY_HITTER_SHARE = 0.0075

# Greenwald-Khanna accuracy: rank error is about n / accuracy.
QUANTILE_ACCURACY = 10_000

# Log of the size of hourly id summaries: a relative error of about 0.8%, in at most 16 KB.
ID_SUMMARY_LG_K = 14

DELAY_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_keywords(records: DataFrame, stopwords: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row ``n_keywords_est``: HyperLogLog++ estimate of distinct keywords."""
    occ = keyword_occurrences(records, stopwords, keep=[])
    return occ.agg(F.approx_count_distinct("word", rsd).cast("double").alias("n_keywords_est"))


def approx_top_keywords(
    records: DataFrame,
    stopwords: DataFrame,
    k: int = 30,
    tracked: int = TOP_K_TRACKED,
    min_share: float = HEAVY_HITTER_SHARE,
) -> DataFrame:
    """``word, freq_est``: up to ``k`` heavy-hitter keywords from a frequent-items sketch.

    Only words whose estimate reaches ``min_share`` of all occurrences are
    kept, so rare words never appear just to fill ``k`` slots.
    """
    occ = keyword_occurrences(records, stopwords, keep=[])
    sketch = occ.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"),
    )
    return (
        sketch.select("n", F.inline("top"))
        .where(F.col("count") >= F.col("n") * F.lit(min_share))
        .select(F.col("item").alias("word"), F.col("count").cast("long").alias("freq_est"))
    )


def arrival_delay_quantiles(
    records: DataFrame,
    quantiles=DELAY_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per source: rows with a timestamp and approximate quantiles of arrival delay (s).

    Delay is ``file_time - timestamp`` in seconds (negative when the timestamp
    is ahead of the arrival).
    """
    delay = (F.unix_micros("file_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    timed = records.where(F.col("timestamp").isNotNull()).select("source", delay.alias("delay"))
    qs = F.percentile_approx("delay", list(quantiles), accuracy)
    agg = timed.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"), qs.alias("q"))
    names = [f"p{int(round(q * 100))}_delay_s" for q in quantiles]
    return agg.select(
        "source", "n_rows", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def hourly_id_summaries(events: DataFrame, by: str = "source", id_col: str = "id") -> DataFrame:
    """``hour, <by>, ids``: a mergeable summary of the different ids of each hour, null ids left out."""
    hour = F.window("event_time", "1 hour")["start"].alias("hour")
    kept = events.where(F.col(id_col).isNotNull()).select(hour, by, id_col)
    return kept.groupBy("hour", by).agg(F.hll_sketch_agg(id_col, F.lit(ID_SUMMARY_LG_K)).alias("ids"))


def distinct_ids_in_ranges(summaries: DataFrame, ranges: DataFrame, by: str = "source") -> DataFrame:
    """``range_start, range_end, <by>, n_ids_est`` for ranges of whole hours, the end excluded.

    Summaries of a range's hours merge into one, so an id that comes in several
    hours counts once.
    """
    inside = (F.col("hour") >= F.col("range_start")) & (F.col("hour") < F.col("range_end"))
    merged = summaries.join(F.broadcast(ranges), inside).groupBy("range_start", "range_end", by).agg(F.hll_union_agg("ids").alias("ids"))
    return merged.select("range_start", "range_end", by, F.hll_sketch_estimate("ids").cast("double").alias("n_ids_est"))
