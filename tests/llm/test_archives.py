"""Legacy archives converted to WARC and read back. All archives here are made up, some of them broken on purpose."""

from __future__ import annotations

import hashlib

from wirestream.llm.storage import Workspace
from wirestream.llm.warc import arc_records, convert_archives, read_archives, with_originals

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def version_block(version: int) -> bytes:
    body = f"{version} 0 Someone\n{FIELDS[version]}\n\n".encode()
    return f"filedesc://a.arc 0.0.0.0 20010203 text/plain {len(body)}\n".encode() + body


def record(url: str, payload: bytes, key: int | None = None, version: int = 1) -> bytes:
    head = b"HTTP/1.0 200 OK\r\n" + (f"X-Record-Key: {key}\r\n".encode() if key is not None else b"") + b"Content-Length: %d\r\n\r\n" % len(payload)
    more = "200 - - 0 a.arc " if version == 2 else ""
    return f"\n{url} 192.0.2.1 20010203040506 text/html {more}{len(head) + len(payload)}\n".encode() + head + payload


def test_records_end_where_their_length_says():
    for version in FIELDS:
        tricky = b"\n\nhttp://x 192.0.2.1 20010203040506 text/html 3\nabc"
        got = list(arc_records(version_block(version) + record("http://a/b c", tricky, version=version) + record("u", b"", version=version)))
        assert [f["URL"] for f, _ in got] == ["filedesc://a.arc", "http://a/b c", "u"]
        assert got[1][1].endswith(tricky)


def test_broken_header_lines_lose_no_other_record():
    broken = b"\nhttp://bad 192.0.2.1 yesterday text/html many\nsome text\n"
    got = list(arc_records(version_block(1) + record("u", b"1") + broken + record("v", b"2") + b"\nrest"))
    assert [f and f["URL"] for f, _ in got] == ["filedesc://a.arc", "u", None, "v", None]
    assert got[2][1].strip() == broken.strip() and got[4][1] == b"\nrest"
    assert list(arc_records(b"")) == list(arc_records(b"\n\n")) == []
    assert list(arc_records(b"no archive")) == [(None, b"no archive")]


def test_archives_survive_conversion(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n".encode() * 20
    content = version_block(1) + record("a\rb", long, 7) + record("c", long, 3) + b"\nnot a header\n" + record("d", b"short", 4) + record("e", b"short", 5) + record("f", long)
    archives = spark.createDataFrame([("a.arc", bytearray(content)), ("empty.arc", None)], "path string, content binary")
    convert_archives(archives, f"{tmp_path}/warc", Workspace(spark, "archives"))
    got = with_originals(read_archives(spark, f"{tmp_path}/warc")).collect()
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert sorted((r.key or 0, r.record_type, r.uri, r.payload_digest, r.refers_to) for r in got if r.record_type in ("response", "revisit")) == [
        (0, "response", "f", sha(long), None),
        (3, "response", "c", sha(long), None),
        (4, "response", "d", sha(b"short"), None),
        (5, "response", "e", sha(b"short"), None),
        (7, "revisit", "a%0Db", sha(long), 3),
    ]
    assert sorted(r.record_type for r in got if r.record_type not in ("response", "revisit")) == ["metadata", "warcinfo"]


def test_no_archives_give_no_records(spark, tmp_path):
    convert_archives(spark.createDataFrame([], "path string, content binary"), f"{tmp_path}/warc", Workspace(spark, "archives"))
    assert read_archives(spark, f"{tmp_path}/warc").count() == 0
