"""Keyword bursts: runs of hours in which a word is much more frequent than usual."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Totals closer than this are equal; their difference is rounding.
TOLERANCE = 1e-9

BURST_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
# Bursts that a task returns together.
ROWS_AT_ONCE = 10_000


def best_runs(hours: Iterable[tuple[int, int, int, int]], cost: float, other: float) -> list[tuple[int, int, int, float]]:
    """The runs of hours with the greatest gains less ``cost`` a run; of equals, those with fewest hours.

    ``hours`` are those that hold the word, in order: their number, the word's
    occurrences, all keyword occurrences, and all of them up to the hour's end.
    An occurrence of the word gains ln 2 and one of any other keyword ``other``,
    which is negative. Returns ``(first hour, last hour, occurrences, gain)``.
    """

    def better(a: tuple, b: tuple) -> tuple:
        """The choice with the greater total, or with fewer hours; ``b`` if nothing tells them apart."""
        if abs(a[0] - b[0]) <= TOLERANCE:
            return a if a[1] < b[1] else b
        return a if a[0] > b[0] else b

    # A choice is its total, its number of hours and its runs, the last one first.
    best, going = (0.0, 0, None), None
    previous = None
    for hour, freq, everything, so_far in hours:
        gain = freq * math.log(2) + (everything - freq) * other
        begun = (best[0] - cost + gain, best[1] + 1, ((hour, hour, freq, gain), best[2]))
        if going is not None:
            total, length, ((first, _, held, strength), earlier) = going
            more = gain + (so_far - everything - previous[1]) * other
            longer = (total + more, length + hour - previous[0], ((first, hour, held + freq, strength + more), earlier))
            begun = better(begun, longer)
        going, previous = begun, (hour, so_far)
        best = better(going, best)
    runs, rest = [], best[2]
    while rest is not None:
        run, rest = rest
        runs.append(run)
    return runs[::-1]


def _bursts_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bursts of each word, whose hours come one after another and in order."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))

    def found() -> Iterator[tuple]:
        for word, own in groupby(rows, key=itemgetter(0)):
            _, starts, hours, freqs, everything, so_far, word_totals, totals, n_hours = zip(*own, strict=True)
            share = word_totals[0] / totals[0]
            at = dict(zip(hours, starts, strict=True))
            runs = best_runs(zip(hours, freqs, everything, so_far, strict=True), math.log(n_hours[0]), math.log((1 - 2 * share) / (1 - share)))
            yield from ((word, at[first], at[last], freq, strength) for first, last, freq, strength in runs)

    bursts = found()
    while some := list(islice(bursts, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), BURST_TYPES, strict=True)], ["word", "first", "last", "freq", "strength"])


def keyword_bursts(hourly: DataFrame) -> DataFrame:
    """``word, burst_start, burst_end, freq, strength`` from ``window_start, word, freq`` per hour and keyword.

    Two rates are compared: the word's share of all keyword occurrences, and twice
    that. Every burst costs the logarithm of the number of hours, so chance alone
    makes few. A task holds one word's hours at a time; the table of hours is small
    at any size of the feed.
    """
    in_order = Window.orderBy("window_start")
    hours = hourly.groupBy("window_start").agg(F.sum("freq").alias("everything")).select(
        "window_start",
        "everything",
        F.row_number().over(in_order).alias("hour"),
        F.sum("everything").over(in_order).alias("so_far"),
        F.count("*").over(Window.partitionBy()).alias("n_hours"),
        F.sum("everything").over(Window.partitionBy()).alias("total"),
    )
    own = hourly.select("window_start", "word", "freq", F.sum("freq").over(Window.partitionBy("word")).alias("word_total"))
    # No other word can gain more than a burst costs.
    able = own.join(hours, "window_start").where((F.col("word_total") * math.log(2) > F.log("n_hours")) & (F.col("word_total") * 2 < F.col("total")))

    columns = ["word", F.unix_micros("window_start").alias("start"), "hour", "freq", "everything", "so_far", "word_total", "total", "n_hours"]
    # Few bytes stand for much work here, so Spark would leave it all to one or two tasks if it chose their number.
    tasks = 4 * hourly.sparkSession.sparkContext.defaultParallelism
    dealt = able.select(*columns).repartition(tasks, "word").sortWithinPartitions("word", "hour")
    bursts = dealt.mapInArrow(_bursts_of_words, "word string, first long, last long, freq long, strength double")
    return bursts.select("word", F.timestamp_micros("first").alias("burst_start"), F.timestamp_micros("last").alias("burst_end"), "freq", "strength")
