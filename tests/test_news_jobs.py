"""Headline history, phrase search, fading trends, follow-ups and keyword bursts, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest
from wirestream.operators.bursts import best_runs, keyword_bursts
from wirestream.streaming.history import headline_history
from wirestream.streaming.search import HeadlineIndex, search_feed


def with_stopwords(job, *words: str):
    def run(spark, folder, out, ck, **options):
        return job(spark, folder, spark.createDataFrame([(w,) for w in words], "word string"), out, ck, **options)

    return run


def test_replayed_batch_is_indexed_once_and_a_search_opens_only_its_buckets(spark, scratch):
    index = HeadlineIndex(spark, scratch)
    assert index.search(["port"]).count() == 0
    rows = spark.createDataFrame([("f", "1", "port strike ends"), ("f", "2", "port")], "file_name string, id string, headline string")
    for _ in "12":
        index.add(rows, 0)
    found = index.search(["port strike"])
    assert [tuple(r) for r in found.collect()] == [("port strike", "f", "1", "port strike ends", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [bucket" in plan


def every_choice(n: int):
    """All sets of separate runs of ``n`` hours, as lists of ``(first, last)``."""
    for chosen in itertools.product([0, 1], repeat=n):
        yield [(g[0], g[-1]) for on, g in ((on, [i for i, _ in run]) for on, run in itertools.groupby(enumerate(chosen), key=lambda x: x[1])) if on]


@pytest.mark.parametrize("seed", range(12))
def test_bursts_equal_the_best_of_all_choices(seed):
    rng = random.Random(seed)
    n = 10
    freqs = [rng.choice([0, 0, 0, 1, 2, 9]) for _ in range(n)]
    everything = [f + rng.randint(1, 12) for f in freqs]
    share = sum(freqs) / sum(everything)
    if share == 0 or share >= 0.5:
        return
    other = math.log((1 - 2 * share) / (1 - share))
    gains = [f * math.log(2) + (d - f) * other for f, d in zip(freqs, everything, strict=True)]
    total = lambda runs: round(sum(sum(gains[a : b + 1]) - math.log(n) for a, b in runs), 9)
    want = min(every_choice(n), key=lambda runs: (-total(runs), sum(b - a + 1 for a, b in runs)))
    hours = [(i, f, everything[i], sum(everything[: i + 1])) for i, f in enumerate(freqs) if f]
    got = best_runs(hours, math.log(n), other)
    assert [(a, b) for a, b, *_ in got] == want
    assert all(f == sum(freqs[a : b + 1]) and math.isclose(g, sum(gains[a : b + 1])) for a, b, f, g in got)
