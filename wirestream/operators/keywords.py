"""Keyword extraction and keyword frequencies.

Tokens come from one regex pass over the lower-cased headline; keywords are
tokens longer than two characters that are not stopwords. The stopword list
is a table; small lists become a literal set test (see ``operators.small``).
Frequencies count occurrences, not headlines, and are partially aggregated
per task, so a very common word never reaches a reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestream.functions.text import headline_tokens, long_enough
from wirestream.functions.time import tumbling_window
from wirestream.operators.ranking import top_k_per_group
from wirestream.operators.small import drop_members


def tokens(records: DataFrame, keep: Sequence[str] = ("id",), headline: str = "headline") -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    return records.select(*keep, F.explode(headline_tokens(headline)).alias("word"))


def keyword_occurrences(
    records: DataFrame,
    stopwords: DataFrame,
    keep: Sequence[str] = ("id",),
    headline: str = "headline",
    stopword_column: str = "word",
) -> DataFrame:
    """One row per keyword occurrence: the ``keep`` columns and ``word``."""
    words = tokens(records, keep, headline).where(long_enough("word"))
    return drop_members(words, "word", stopwords, stopword_column)


def keyword_counts(records: DataFrame, stopwords: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``<by>..., word, freq``: keyword occurrences per word (and per ``by`` keys)."""
    occ = keyword_occurrences(records, stopwords, keep=list(by))
    return occ.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("freq"))


def keyword_pair_counts(records: DataFrame, stopwords: DataFrame, headline: str = "headline") -> DataFrame:
    """``word_a, word_b, n_headlines``: how many headlines hold both keywords, ``word_a`` sorting first.

    A word counts once per headline. Stopwords leave before the second word is
    added, so they never multiply the pairs.
    """
    words = F.array_distinct(F.filter(headline_tokens(headline), lambda w: long_enough(w)))
    first = records.select(words.alias("words")).select("words", F.explode("words").alias("word_a"))
    first = drop_members(first, "word_a", stopwords, "word")
    after = F.filter("words", lambda w: w > F.col("word_a"))
    pairs = drop_members(first.select("word_a", F.explode(after).alias("word_b")), "word_b", stopwords, "word")
    return pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("n_headlines"))


def windowed_keyword_counts(
    events: DataFrame,
    stopwords: DataFrame,
    size: str = "1 hour",
    time_col: str = "event_time",
) -> DataFrame:
    """``window_start, window_end, word, freq`` per tumbling event-time window."""
    occ = keyword_occurrences(
        events, stopwords, keep=[tumbling_window(time_col, size).alias("window")]
    )
    return occ.groupBy("window", "word").agg(F.count(F.lit(1)).alias("freq")).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "word",
        "freq",
    )


def keyword_first_seen(events: DataFrame, stopwords: DataFrame, time_col: str = "event_time") -> DataFrame:
    """``word, first_seen, last_seen, freq``: event-time span and occurrences of each keyword."""
    occ = keyword_occurrences(events, stopwords, keep=[time_col])
    return occ.groupBy("word").agg(
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
        F.count(F.lit(1)).alias("freq"),
    )


def rising_keywords(hourly: DataFrame, k: int = 10, step: str = "1 hour") -> DataFrame:
    """Per window, the ``k`` keywords whose count rose most over the window before.

    ``hourly`` holds ``window_start, word, freq`` (one row per window and
    word). Each row is joined to the same word's count one ``step`` earlier
    (an equi-join on word and shifted start; absent means 0). Output:
    ``window_start, rank, word, freq, prev_freq, rise`` for rises above 0,
    ranked by rise descending, then word.
    """
    prev = hourly.select(
        (F.col("window_start") + F.expr(f"INTERVAL {step}")).alias("window_start"),
        "word",
        F.col("freq").alias("prev_freq"),
    )
    joined = hourly.select("window_start", "word", "freq").join(prev, ["window_start", "word"], "left")
    rises = joined.select(
        "window_start",
        "word",
        "freq",
        F.coalesce("prev_freq", F.lit(0)).cast("long").alias("prev_freq"),
        (F.col("freq") - F.coalesce("prev_freq", F.lit(0))).cast("long").alias("rise"),
    ).where(F.col("rise") > 0)
    top = top_k_per_group(rises, ["window_start"], k, "rise", ["word"])
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "word", "freq", "prev_freq", "rise")
