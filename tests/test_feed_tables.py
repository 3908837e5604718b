"""The archive, the current headlines, phrase alerts and replayed feed files, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

from pyspark.sql import functions as F

from wirestream.sinks.feed_files import read_feed_files, write_feed_files

START = dt.datetime(2026, 3, 2, 23, 59, tzinfo=dt.timezone.utc)


def write_file(folder: str, number: int, rows) -> None:
    """One feed file of made-up ``(id, minutes after START, headline)`` records."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{number:03d}.json"
    with open(path, "w", encoding="utf-8") as f:
        for key, minutes, headline in rows:
            at = None if minutes is None else (START + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%dT%H:%M:%SZ")
            f.write(json.dumps({"id": key, "timestamp": at, "headline": headline}) + "\n")
    os.utime(path, (START.timestamp() + number, START.timestamp() + number))


FIRST = [("a", 0, "Port-strike ends"), (None, 0, "port strike"), (None, 0, "port strike"), ("b", 2, "ceasefires")]
SECOND = [("a", 0, "PORT STRIKE goes on"), ("b", 2, None), ("c", None, "Ceasefire after port strike, ceasefire")]


def in_two_runs(folder: str, run):
    """``run`` after the first file, and again after the second."""
    write_file(folder, 1, FIRST)
    run()
    write_file(folder, 2, SECOND)
    return run().collect()


def test_replayed_files_hold_the_records_and_keep_their_order(spark, scratch):
    schema = "id string, timestamp timestamp, source string, category string, headline string, url string, file_name string, file_time timestamp"
    late = START + dt.timedelta(hours=1)
    rows = [("1", START, "", None, "two\nlines \"ü\"", None, "day/z.json", START), ("2", None, None, None, None, None, "day/a.json", late)]
    records = spark.createDataFrame([*rows, rows[0]], schema)
    for attempt in "12":
        write_feed_files(records, f"{scratch}/feed", f"{scratch}/staging{attempt}")
        got = read_feed_files(spark, f"{scratch}/feed").select(*records.columns[:7]).collect()
        assert sorted(map(tuple, got), key=str) == sorted((tuple(r)[:7] for r in records.collect()), key=str)
    by_time = sorted(glob.glob(f"{scratch}/feed/*/*.txt"), key=os.path.getmtime)
    assert ["z.json" in p for p in by_time] == [True, False]


def test_feed_files_are_stamped_in_order_by_the_tasks_that_write_them(spark, scratch):
    same = [(str(n), START, f"{'ab*%_'[n]} é.json", START + dt.timedelta(microseconds=9 - n)) for n in range(5)]
    records = spark.createDataFrame(same, "id string, timestamp timestamp, file_name string, file_time timestamp")
    for field in ("source", "category", "headline", "url"):
        records = records.withColumn(field, F.lit(None).cast("string"))
    write_feed_files(records, f"{scratch}/feed", f"{scratch}/staging")
    paths = sorted(glob.glob(f"{scratch}/feed/*/*"), key=os.path.getmtime)
    assert [json.loads(open(p, encoding="utf-8").readline())["id"] for p in paths] == ["4", "3", "2", "1", "0"]
    assert glob.glob(f"{scratch}/feed/**/.*", recursive=True) == os.listdir(f"{scratch}/staging") == []
    assert {(r["id"], r["file_name"]) for r in read_feed_files(spark, f"{scratch}/feed").collect()} == {(r[0], r[2]) for r in same}
