"""The feed-line parser on hand-made lines, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wirestream.sources.lines import parse_lines, permissive_records, quarantined_lines, typed_records

UTC = dt.timezone.utc

# Made-up feed lines for the test, good and deliberately broken.
LINES = [
    ('{"id": "a1", "timestamp": "2026-03-02T08:00:01Z", "source": "Wire", "category": "world", "headline": "h", "url": "u"}', "object"),
    ('{"id": "a2", "timestamp": 1772438400, "source": 5, "category": ["tech", "world"], "lang": "en"}', "object"),
    ('  {"timestamp": "2026-03-02 08:00:00", "headline": null}\r', "object"),
    ('{"timestamp": "2026-03-02T10:00:00+02:00"}', "object"),
    ('{"timestamp": "2026-03-02"}', "object"),
    ('{"timestamp": "2026-03-02T08:00:00.250Z"}', "object"),
    ('{"timestamp": "yesterday", "id": "kept"}', "object"),
    ('{"timestamp": 1772438400000}', "object"),
    ('{"timestamp": 1.5}', "object"),
    ("{}", "object"),
    ('{"id": "t"} trailing', "bad"),
    ('{"id": "t"}}', "bad"),
    ("{'id': 'single'}", "bad"),
    ('{"id": "trunc', "bad"),
    ("null", "bad"),
    ("[]", "bad"),
    ('"text"', "bad"),
    ("42", "bad"),
    ("", "blank"),
    ("   \t", "blank"),
]


def _df(spark):
    rows = [("f.json", i + 1, line) for i, (line, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_classification(spark):
    parsed = {r["line_no"]: r for r in parse_lines(_df(spark), keep=["line_no"]).drop("timestamp").collect()}
    for i, (_, kind) in enumerate(LINES):
        r = parsed[i + 1]
        assert r["blank"] is (kind == "blank"), LINES[i][0]
        assert r["is_object"] is (kind == "object"), LINES[i][0]


def test_fields_and_timestamps(spark):
    typed = typed_records(_df(spark), keep=["line_no"])
    # Python cannot hold the year of the millisecond line, so it is compared in microseconds.
    assert typed.where("line_no = 8").select(F.unix_micros("timestamp")).first()[0] == 1772438400000 * 1_000_000
    recs = {r["line_no"]: r for r in typed.where("line_no <> 8").collect()}
    assert recs[1]["source"] == "Wire" and recs[1]["timestamp"] == dt.datetime(2026, 3, 2, 8, 0, 1)
    assert recs[2]["source"] == "5" and recs[2]["category"] == '["tech","world"]'
    assert recs[2]["timestamp"] == dt.datetime(2026, 3, 2, 8, 0)
    assert recs[3]["timestamp"] == dt.datetime(2026, 3, 2, 8, 0) and recs[3]["headline"] is None
    assert recs[4]["timestamp"] == dt.datetime(2026, 3, 2, 8, 0)
    assert recs[5]["timestamp"] == dt.datetime(2026, 3, 2, 0, 0)
    assert recs[6]["timestamp"] == dt.datetime(2026, 3, 2, 8, 0, 0, 250000)
    assert recs[7]["timestamp"] is None and recs[7]["id"] == "kept"
    assert recs[9]["timestamp"] is None
    assert len(recs) == sum(1 for _, k in LINES if k == "object") - 1


def test_quarantine_and_permissive_scan(spark):
    bad = quarantined_lines(_df(spark), keep=["line_no"]).collect()
    assert sorted(r["line_no"] for r in bad) == [i + 1 for i, (_, k) in enumerate(LINES) if k == "bad"]
    scan = permissive_records(_df(spark)).withColumn("timestamp", F.unix_micros("timestamp")).collect()
    assert len(scan) == sum(1 for _, k in LINES if k != "blank")
    all_null = [r for r in scan if all(v is None for v in r)]
    # Bad lines, plus two objects with no readable field: {} and a fractional timestamp.
    assert len(all_null) == sum(1 for _, k in LINES if k == "bad") + 2


def test_values_keep_their_json_text(spark):
    # Made-up lines for the test: the value of "source", and what it reads as (False: not JSON).
    cases = [
        ("1.50", "1.50"), ("1e3", "1e3"), ("-0.0", "-0.0"), ("12345678901234567890.123456789", "12345678901234567890.123456789"),
        ('[1.50, {"a": 2E5}]', '[1.50,{"a":2E5}]'), ('"1.50"', "1.50"), ('"say \\"5, 6\\" :7,"', 'say "5, 6" :7,'), ("true", "true"),
        ("01", False), ("1.", False), ("+1", False), ("{5: 1}", False), ("1 2", False), ("-", False), ("NaN", False),
    ]
    lines = [(i, f'{{"id": {i}, "source": {value}}}') for i, (value, _) in enumerate(cases)]
    parsed = parse_lines(spark.createDataFrame(lines, "n int, line string"), keep=["n"])
    got = {r["n"]: r["source"] if r["is_object"] else False for r in parsed.collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_timestamps_of_any_shape_keep_their_line(spark):
    # Made-up lines for the test: the value of "timestamp", and its instant.
    eight = dt.datetime(2026, 3, 2, 8)
    cases = [
        ('"2026-03-02T10:00:00+02"', eight), ('"2026-03-02T10:00+0200"', eight), ('"1772438400"', None),
        ('{"a": 1, "a": 2}', None), ("[1772438400]", None), ("99999999999999999999", None), ("9223372036854775807", None), ("true", None),
    ]
    lines = [(i, f'{{"timestamp": {value}}}') for i, (value, _) in enumerate(cases)]
    parsed = parse_lines(spark.createDataFrame(lines, "n int, line string"), keep=["n"]).collect()
    assert all(r["is_object"] for r in parsed)
    assert {r["n"]: r["timestamp"] for r in parsed} == {i: want for i, (_, want) in enumerate(cases)}


def test_a_filter_on_a_field_does_not_parse_lines_twice(spark):
    breaking = typed_records(_df(spark)).where(F.col("headline").startswith("BREAKING") & F.col("source").isNotNull())
    plan = breaking._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
