"""Breakdowns of a small feed, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from wirestream.operators.counts import feed_totals
from wirestream.plans import results

T = dt.datetime(2026, 3, 2, 12, 0)
LATE = T - dt.timedelta(minutes=3)

# Made-up headlines for the test. The last row has no timestamp and takes its file's arrival time.
ROWS = [
    ("a", T, "Wire", "tech", "Breaking: chip plan, chip boost", "u", "f1", T),
    ("a", T, "Wire", "tech", "Breaking: chip plan, chip boost", "u", "f2", T),
    ("a", LATE, "Wire", "world", "The port plan", "u", "f2", T),
    (None, None, None, None, None, None, "f3", T),
]
SCHEMA = "id string, timestamp timestamp, source string, category string, headline string, url string, file_name string, file_time timestamp"

EXPECTED = {
    "feed_quality_report": [(T.date(), 4, 3, 1, 1, 1, 1, 1)],
    "category_share_per_window": [(T, "tech", 2, 2 / 3), (T, None, 1, 1 / 3), (LATE, "world", 1, 1.0)],
    "source_activity_span": [("Wire", LATE, T, 3), (None, T, T, 1)],
    "breaking_counts_by_source": [("Wire", 3, 2, 2 / 3), (None, 1, 0, 0.0)],
    "duplicate_ids": [("a", 3, 2, 2, T, T)],
    "report_summary": [(2, 5, 2)],
    "top_keywords_per_category": [
        ("tech", 1, "chip", 4), ("tech", 2, "boost", 2), ("tech", 3, "breaking", 2), ("tech", 4, "plan", 2),
        ("world", 1, "plan", 1), ("world", 2, "port", 1),
    ],
    "trending_keyword_pairs": [
        ("boost", "breaking", 2), ("boost", "chip", 2), ("boost", "plan", 2),
        ("breaking", "chip", 2), ("breaking", "plan", 2), ("chip", "plan", 2), ("plan", "port", 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_breakdown(spark, scratch, name):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{scratch}/feed_records.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{scratch}/stopwords.parquet")
    got = [tuple(r) for r in getattr(results, name)(spark, scratch).collect()]
    assert sorted(got, key=str) == sorted(EXPECTED[name], key=str)


def test_totals_count_each_id_once_from_one_shuffle(spark):
    rows = [("a", "x", "i"), ("a", "y", "i"), (None, "x", "j"), ("a", "x", None), ("a", "x", None)]
    totals = feed_totals(spark.createDataFrame(rows, "source string, category string, id string"), ["source", "category"])
    assert sorted((tuple(r) for r in totals.collect()), key=str) == sorted(
        [
            ("all", None, None, 5, 2), ("source", "a", None, 4, 1), ("source", None, None, 1, 1),
            ("category", None, "x", 4, 2), ("category", None, "y", 1, 1), ("source,category", "a", "x", 3, 1),
            ("source,category", "a", "y", 1, 1), ("source,category", None, "x", 1, 1),
        ],
        key=str,
    )
    # Rows are dealt by id before they are repeated for each combination, and then only totals are shuffled.
    copies = totals._jdf.queryExecution().executedPlan().toString().partition("Generate")
    assert "Exchange" in copies[2] and "__id" not in "".join(line for line in copies[0].splitlines() if "Exchange" in line)
