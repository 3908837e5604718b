"""Streaming jobs on small staged folders: late data, restart, audit and merge."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from wirestream.plans.jobs import report_from_snapshots
from wirestream.sinks.live import LiveTable
from wirestream.streaming.app import FeedApp
from wirestream.streaming.jobs import cadence_report, console_view, merged_keyword_table, processing_time_rows, run_over_failure, watermark_audit
from wirestream.streaming.queries import QueryFailure, print_rows
from wirestream.streaming.upsert import MergedCounts

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# One file per micro-batch: (category, minute:second) rows, in arrival order.
# The records written from it are made up for the test.
SCRIPT = [
    [("a", "00:10"), ("a", "00:59"), ("a", "01:00")],
    [("b", "03:30")],
    [("a", "00:20")],
    [("a", "00:30"), ("a", "01:10")],
    [("b", "06:00")],
]


def _ts(ms: str) -> dt.datetime:
    m, s = ms.split(":")
    return DAY + dt.timedelta(minutes=int(m), seconds=int(s))


def write_feed(folder: str, files, start: int = 0) -> None:
    """Write each list of (category, mm:ss) as one JSON-lines file, mtimes increasing."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(files, start):
        path = os.path.join(folder, f"batch_{i:04d}.json")
        with open(path, "w", encoding="utf-8") as f:
            for j, (cat, ms) in enumerate(rows):
                rec = {
                    "id": f"{i}-{j}",
                    "timestamp": _ts(ms).strftime("%Y-%m-%dT%H:%M:%SZ"),
                    "source": "Wire" if j % 2 == 0 else " wire",
                    "category": cat,
                    "headline": f"BREAKING: item {i} {j}" if j == 0 else f"plain item {i}",
                    "url": None,
                }
                f.write(json.dumps(rec) + "\n")
        stamp = (DAY + dt.timedelta(hours=1, seconds=i)).timestamp()
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def stopwords(spark):
    return spark.createDataFrame([("item",)], "word string")


def _windows(df):
    return sorted((r["window_start"].strftime("%H:%M"), r["category"], r["count"]) for r in df.collect())


def test_watermarked_windows_follow_the_late_data_rule(spark, scratch, stopwords):
    write_feed(f"{scratch}/feed", SCRIPT)
    app = FeedApp(spark, f"{scratch}/feed", stopwords, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    app.run_available(["by_window"])
    assert _windows(app.window_counts()) == [("00:00", "a", 3), ("00:01", "a", 2), ("00:03", "b", 1)]
    assert _windows(app.window_snapshot()) == _windows(app.window_counts())


def test_audit_reports_the_dropped_row_and_watermarks(spark, scratch):
    write_feed(f"{scratch}/feed", SCRIPT)
    audit = watermark_audit(spark, f"{scratch}/feed", f"{scratch}/audit", f"{scratch}/ck")
    dropped = audit.dropped_rows().collect()
    assert [(r["id"], r["category"]) for r in dropped] == [("3-0", "a")]
    progress = sorted(audit.progress().collect(), key=lambda r: r["batch_id"])
    assert [r["batch_id"] for r in progress] == [0, 1, 2, 3, 4]
    assert [r["n_rows"] for r in progress] == [3, 1, 1, 2, 1]
    marks = [r["watermark"].strftime("%H:%M:%S") if r["watermark"] else None for r in progress]
    assert marks == [None, "23:59:00", "00:01:30", "00:01:30", "00:01:30"]
    late = audit.late_counts().collect()
    assert [(r["window_start"].strftime("%H:%M"), r["n_dropped"]) for r in late] == [("00:00", 1)]


def test_restart_equals_one_uninterrupted_run(spark, scratch, stopwords):
    write_feed(f"{scratch}/once", SCRIPT)
    once = FeedApp(spark, f"{scratch}/once", stopwords, f"{scratch}/o1", f"{scratch}/c1", max_files_per_trigger=1)
    once.run_available()

    write_feed(f"{scratch}/twice", SCRIPT[:3])
    FeedApp(spark, f"{scratch}/twice", stopwords, f"{scratch}/o2", f"{scratch}/c2", max_files_per_trigger=1).run_available()
    write_feed(f"{scratch}/twice", SCRIPT[3:], start=3)
    again = FeedApp(spark, f"{scratch}/twice", stopwords, f"{scratch}/o2", f"{scratch}/c2", max_files_per_trigger=1)
    again.run_available()

    assert sorted(once.source_counts().collect()) == sorted(again.source_counts().collect())
    assert sum(r["headline_count"] for r in again.source_counts().collect()) == 8
    assert _windows(once.window_counts()) == _windows(again.window_counts())
    assert sorted(once.keyword_counts().collect()) == sorted(again.keyword_counts().collect())
    assert sorted(once.breaking().collect()) == sorted(again.breaking().collect())
    assert again.breaking().count() == 5
    counts = {r["result"]: r["n_rows"] for r in again.persisted_counts().collect()}
    assert counts == {"by_source": 2, "by_window": 3, "keywords": 2, "breaking": 5}


def test_merge_applies_each_batch_once(spark, scratch):
    table = MergedCounts(spark, f"{scratch}/t", lambda df: df.groupBy("word").agg(F.count(F.lit(1)).alias("freq")))
    batch = spark.createDataFrame([("x",), ("y",), ("x",)], "word string")
    table.handle(batch, 0)
    table.handle(batch, 0)  # a replay of batch 0 is skipped
    table.handle(batch, 1)
    assert sorted(tuple(r) for r in table.table().collect()) == [("x", 4), ("y", 2)]
    reopened = MergedCounts(spark, f"{scratch}/t", table.batch_counts)
    reopened.handle(batch, 1)
    assert sorted(tuple(r) for r in reopened.table().collect()) == [("x", 4), ("y", 2)]


def test_merged_keyword_table_equals_batch_counts(spark, scratch, stopwords):
    write_feed(f"{scratch}/feed", SCRIPT)
    got = merged_keyword_table(spark, f"{scratch}/feed", stopwords, f"{scratch}/t", f"{scratch}/ck", max_files_per_trigger=2)
    assert sorted(tuple(r) for r in got.collect()) == [("breaking", 5), ("plain", 3)]


def test_audit_watermark_equals_sparks_own(spark, scratch, stopwords):
    write_feed(f"{scratch}/feed", SCRIPT)
    app = FeedApp(spark, f"{scratch}/feed", stopwords, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    (query,) = app.start(["by_window"])
    query.awaitTermination()
    reported = {}
    for p in query.recentProgress:
        if p["numInputRows"] > 0:
            mark = p["eventTime"].get("watermark")
            reported[p["batchId"]] = mark
    audit = watermark_audit(spark, f"{scratch}/feed", f"{scratch}/audit", f"{scratch}/ack")
    ours = {r["batch_id"]: r["watermark"] for r in audit.progress().collect()}
    assert sorted(reported) == sorted(ours)
    for batch, mark in reported.items():
        spark_mark = dt.datetime.fromisoformat(mark.replace("Z", "+00:00")).replace(tzinfo=None)
        if ours[batch] is None:
            assert spark_mark == dt.datetime(1970, 1, 1)
        else:
            assert ours[batch] == spark_mark


def test_live_table_alternates_slots_and_reopens(spark, scratch):
    table = LiveTable(spark, "counts_live_test", f"{scratch}/live")
    table.publish(spark.createDataFrame([("a", 1)], "k string, n long"), 0)
    for batch in (1, 2, 5):
        current = table.latest()
        table.publish(current.select("k", (F.col("n") + 1).alias("n")), batch)
    assert [tuple(r) for r in spark.sql("SELECT k, n FROM counts_live_test").collect()] == [("a", 4)]
    reopened = LiveTable(spark, "counts_live_test", f"{scratch}/live")
    assert [tuple(r) for r in reopened.latest().collect()] == [("a", 4)]
    reopened.publish(reopened.latest().select("k", (F.col("n") * 10).alias("n")), 6)
    assert [tuple(r) for r in reopened.latest().collect()] == [("a", 40)]


def test_report_reads_the_applications_snapshots(spark, scratch, stopwords):
    write_feed(f"{scratch}/feed", SCRIPT)
    app = FeedApp(spark, f"{scratch}/feed", stopwords, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1)
    app.run_available()
    got = {r["name"]: r["payload"] for r in report_from_snapshots(spark, f"{scratch}/out").collect()}
    assert got["window_labels"] == '["00:00","00:01","00:03"]'
    assert got["window_datasets"] == '[{"label":"a","data":[3,2,0]},{"label":"b","data":[0,0,1]}]'
    assert got["source_labels"] == '["Wire"," wire"]' and got["source_counts"] == "[6,2]"


def test_a_failed_query_stops_all_and_loses_nothing(spark, scratch, stopwords):
    write_feed(f"{scratch}/feed", SCRIPT)
    once = FeedApp(spark, f"{scratch}/feed", stopwords, f"{scratch}/o1", f"{scratch}/c1")
    once.run_available()

    def fail(result, batch_id):
        if (result, batch_id) == ("keywords", 2):
            raise OSError("the disk is full")

    app = lambda **kwargs: FeedApp(spark, f"{scratch}/feed", stopwords, f"{scratch}/o2", f"{scratch}/c2", **kwargs)
    failing = app(before_batch=fail)
    resumed = app()
    report = {r["result"]: (r["first_end"], r["n_rows"]) for r in run_over_failure(failing, resumed).collect()}
    assert report == {"by_source": ("stopped", 2), "by_window": ("stopped", 3), "keywords": ("failed", 2), "breaking": ("stopped", 5)}
    assert not any(q.isActive for q in failing.running)
    for result in ("source_counts", "window_counts", "keyword_counts", "breaking"):
        assert sorted(getattr(resumed, result)().collect()) == sorted(getattr(once, result)().collect())


def test_windows_completed_before_a_stop_are_emitted_once(spark, scratch, stopwords):
    app = lambda n: FeedApp(spark, f"{scratch}/feed", stopwords, f"{scratch}/o{n}", f"{scratch}/c{n}")
    write_feed(f"{scratch}/feed", SCRIPT)
    once, stopped = app(1), app(2)
    once.run_available(["by_window"])
    stopped.run_available(["by_window"], more_to_come=True)  # a stop before the last windows are closed
    for more in ([], [[("a", "06:30")], [("a", "12:00")]]):
        write_feed(f"{scratch}/feed", more, start=len(SCRIPT))
        once.run_available(["by_window"])
        resumed = app(2)
        resumed.run_available(["by_window"])
        assert sorted(resumed.window_counts().collect()) == sorted(once.window_counts().collect())


def test_the_failures_own_message_reaches_the_caller(spark, scratch, stopwords):
    write_feed(f"{scratch}/feed", SCRIPT[:1])

    def fail(result, batch_id):
        if result == "breaking":
            raise OSError("the disk is full")

    app = FeedApp(spark, f"{scratch}/feed", stopwords, f"{scratch}/out", f"{scratch}/ck", before_batch=fail)
    app.start_live(["by_source", "breaking"])
    with pytest.raises(QueryFailure, match="the disk is full") as failure:
        app.await_live()
    assert list(failure.value.errors) == ["breaking"]


def test_stop_ends_all_live_queries_together(spark, scratch, stopwords):
    write_feed(f"{scratch}/feed", SCRIPT)
    app = FeedApp(spark, f"{scratch}/feed", stopwords, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=None)
    queries = app.start_live(["by_source", "by_window"])
    for q in queries:
        q.processAllAvailable()
    assert all(q.isActive for q in queries)
    app.stop()
    assert not any(q.isActive for q in queries)
    assert _windows(app.window_snapshot()) == _windows(app.window_counts())


def test_cadence_report_counts_every_batch(spark, scratch, stopwords):
    write_feed(f"{scratch}/feed", SCRIPT)
    rows = cadence_report(spark, f"{scratch}/feed", stopwords, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=3).collect()
    assert sorted(tuple(r) for r in rows) == [(r, f"{5 if r in ('breaking', 'by_source') else 10} seconds", 2, 8) for r in ("breaking", "by_source", "by_window", "keywords")]


def test_console_shows_the_ranking_and_breaking_rows(spark, scratch, capfd):
    write_feed(f"{scratch}/feed", SCRIPT)
    top = console_view(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck", rows=1)
    shown = capfd.readouterr().out
    assert [tuple(r) for r in top.collect()] == [("Wire", 6)]
    assert "|Wire  |6             |" in shown and "| wire |2             |" in shown
    assert "Wire | b | BREAKING: item 1 0" in shown and "plain item" not in shown


def test_many_small_partitions_are_printed_by_few_jobs(spark, capfd):
    rows = spark.range(100, numPartitions=100).select("id", F.when(F.col("id") > 0, "a").alias("text")).persist()
    spark.sparkContext.setJobGroup("printing", "printing")
    try:
        print_rows(rows)
        assert capfd.readouterr().out.splitlines() == ["0 | ", *(f"{i} | a" for i in range(1, 100))]
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("printing")) < 10
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        rows.unpersist()


def test_missing_timestamps_take_the_time_of_their_batch(spark, scratch):
    write_feed(f"{scratch}/feed", SCRIPT[:1])
    with open(f"{scratch}/feed/batch_0000.json", "a", encoding="utf-8") as f:
        f.write('{"id": "x"}\n{"id": "y", "timestamp": null}\n')
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = {r["id"]: r for r in processing_time_rows(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck").collect()}
    assert before - dt.timedelta(seconds=1) <= rows["x"]["event_time"] == rows["y"]["event_time"] <= dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert all(r["event_time"] == r["timestamp"] for key, r in rows.items() if key not in "xy")
