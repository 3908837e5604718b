"""Report shaping, snapshot round trips, sketches and quality checks."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from wirestream.operators import quality, report, sketches
from wirestream.operators.keywords import keyword_counts
from wirestream.plans import jobs, tables
from wirestream.schemas import BY_SOURCE_SCHEMA, BY_WINDOW_SCHEMA, KEYWORDS_SCHEMA
from wirestream.sinks.snapshots import write_csv_snapshot
from wirestream.sources.snapshots import read_snapshot

T0 = dt.datetime(2026, 3, 2, 23, 59)
T1 = dt.datetime(2026, 3, 3, 0, 1)


def _window_counts(spark):
    rows = [
        (T0, T0 + dt.timedelta(minutes=1), "tech", 2),
        (T0, T0 + dt.timedelta(minutes=1), None, 5),
        (T1, T1 + dt.timedelta(minutes=1), "world", 1),
        (T1, T1 + dt.timedelta(minutes=1), "Tech", 3),
        (T1 + dt.timedelta(minutes=5), T1 + dt.timedelta(minutes=6), None, 9),
    ]
    return spark.createDataFrame(rows, BY_WINDOW_SCHEMA)


def test_matrix_zero_fills_observed_windows_only(spark):
    got = sorted(
        (r["window_start"], r["category"], r["count"]) for r in report.category_matrix(_window_counts(spark)).collect()
    )
    assert got == [
        (T0, "Tech", 0), (T0, "tech", 2), (T0, "world", 0),
        (T1, "Tech", 3), (T1, "tech", 0), (T1, "world", 1),
    ]


def test_series_share_labels_across_days(spark):
    series = report.category_series(report.category_matrix(_window_counts(spark)))
    rows = {r["category"]: (r["labels"], r["data"]) for r in series.collect()}
    assert rows == {"Tech": (["23:59", "00:01"], [0, 3]), "tech": (["23:59", "00:01"], [2, 0]), "world": (["23:59", "00:01"], [0, 1])}


def test_matrix_of_many_categories(spark):
    rows = [(T0, T0, f"c{i}", 1) for i in range(5_000)] + [(T1, T1, "c7", 4)]
    matrix = report.category_matrix(spark.createDataFrame(rows, BY_WINDOW_SCHEMA))
    got = matrix.groupBy("window_start").agg(F.count("*"), F.sum("count"), F.count_distinct("category")).collect()
    assert sorted(map(tuple, got)) == [(T0, 5_000, 5_000, 5_000), (T1, 5_000, 4, 5_000)]


def test_payload_arrays(spark):
    by_source = spark.createDataFrame([("b", 3), (None, 3), ("a", 3), ("ø", 5)], BY_SOURCE_SCHEMA)
    kws = spark.createDataFrame([("x", 1), ("y", 2)], KEYWORDS_SCHEMA)
    got = {r["name"]: r["payload"] for r in report.report_payload(by_source, kws, _window_counts(spark), 3, 15).collect()}
    assert got["source_labels"] == '["ø","a","b"]'
    assert got["source_counts"] == "[5,3,3]"
    assert got["keyword_labels"] == '["y","x"]' and got["keyword_counts"] == "[2,1]"
    assert got["window_labels"] == '["23:59","00:01"]'
    assert json.loads(got["window_datasets"]) == [
        {"label": "Tech", "data": [0, 3]}, {"label": "tech", "data": [2, 0]}, {"label": "world", "data": [0, 1]}
    ]
    assert " " not in got["window_datasets"]


def test_payload_of_empty_inputs(spark):
    empty = report.report_payload(
        spark.createDataFrame([], BY_SOURCE_SCHEMA),
        spark.createDataFrame([], KEYWORDS_SCHEMA),
        spark.createDataFrame([], BY_WINDOW_SCHEMA),
    )
    assert {r["name"]: r["payload"] for r in empty.collect()} == {
        "source_labels": "[]", "source_counts": "[]", "keyword_labels": "[]",
        "keyword_counts": "[]", "window_labels": "[]", "window_datasets": "[]",
    }


def test_csv_snapshot_round_trip_keeps_values(spark, scratch):
    # Made-up outlet names for the test: null, empty, padded, quoted, accented, and with backslashes.
    names = [None, "", " Wire ", "Nørvika, \"Ledger\"", "wire", "\\N", "\\\\N", "\\", 'a\\", b\\', "two\nlines", '\\"']
    rows = [(name, i) for i, name in enumerate(names)]
    df = spark.createDataFrame(rows, BY_SOURCE_SCHEMA)
    assert write_csv_snapshot(df, f"{scratch}/s")
    assert not write_csv_snapshot(df.limit(0), f"{scratch}/s")  # empty result keeps the snapshot
    back = read_snapshot(spark, f"{scratch}/s", BY_SOURCE_SCHEMA).collect()
    assert sorted(back, key=lambda r: r[1]) == [tuple(r) for r in rows]
    assert read_snapshot(spark, f"{scratch}/missing", BY_SOURCE_SCHEMA).count() == 0


def test_window_snapshot_keeps_microseconds(spark, scratch):
    t = dt.datetime(2026, 3, 2, 1, 2, 3, 456789)
    df = spark.createDataFrame([(t, t, "tech", 1)], BY_WINDOW_SCHEMA)
    write_csv_snapshot(df, f"{scratch}/w")
    assert read_snapshot(spark, f"{scratch}/w", BY_WINDOW_SCHEMA).collect()[0]["window_start"] == t


def test_report_from_missing_snapshots_is_empty(spark, scratch):
    got = {r["name"]: r["payload"] for r in jobs.report_from_snapshots(spark, f"{scratch}/none").collect()}
    assert set(got.values()) == {"[]"} and len(got) == 6


def test_sketches_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    recs, stop = tables.records(spark, root), tables.stopwords(spark, root)
    exact = keyword_counts(recs, stop)
    n_distinct = exact.count()
    est = sketches.approx_distinct_keywords(recs, stop).first()[0]
    assert abs(est - n_distinct) <= 0.05 * n_distinct
    total = exact.agg(F.sum("freq")).first()[0]
    freq = {r["word"]: r["freq"] for r in exact.collect()}
    top = {r["word"]: r["freq_est"] for r in sketches.approx_top_keywords(recs, stop).collect()}
    assert len(top) <= 30
    for word, est_freq in top.items():
        assert abs(est_freq - freq[word]) <= 0.001 * total
        assert freq[word] >= 0.005 * total
    heavy = [w for w, f in freq.items() if f >= 0.01 * total]
    assert set(heavy) <= set(top)


def test_delay_quantiles_are_observed_delays_near_the_rank(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    recs = tables.records(spark, root)
    got = {r["source"]: r for r in sketches.arrival_delay_quantiles(recs).collect()}
    delays = {}
    for r in recs.where("timestamp IS NOT NULL").select(
        "source", ((F.unix_micros("file_time") - F.unix_micros("timestamp")) / 1e6).alias("d")
    ).collect():
        delays.setdefault(r["source"], []).append(r["d"])
    for source, ds in delays.items():
        ds.sort()
        n = len(ds)
        assert got[source]["n_rows"] == n
        for q, col in ((0.5, "p50_delay_s"), (0.9, "p90_delay_s"), (0.99, "p99_delay_s")):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, d in enumerate(ds) if abs(d - got[source][col]) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_validation_flags_and_repeated_ids(spark):
    # Made-up records for the test, one per kind of fault.
    t = dt.datetime(2026, 3, 2, 12, 0)
    rows = [
        ("a", t, "S", "tech", "h", "u", "f1", t),
        ("a", t - dt.timedelta(minutes=5), " ", "Tech", " ", None, "f2", t),
        (None, None, None, None, None, None, "f3", t),
        ("b", t + dt.timedelta(seconds=1), "S", "world", "h", "u", "f3", t),
    ]
    schema = "id string, timestamp timestamp, source string, category string, headline string, url string, file_name string, file_time timestamp"
    got = sorted(
        (tuple(r) for r in quality.validate_records(spark.createDataFrame(rows, schema)).collect()),
        key=lambda r: (r[1], str(r[0])),
    )
    assert got == [
        ("a", "f1", False, False, False, False, False, False, False, True),
        ("a", "f2", False, False, True, False, True, True, True, True),
        (None, "f3", True, True, False, False, True, True, True, False),
        ("b", "f3", False, False, False, True, False, False, False, False),
    ]
