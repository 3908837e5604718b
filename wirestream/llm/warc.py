"""Conversion of legacy ARC archives to WARC, and reading WARC back.

An ARC file starts with a version block that names the fields of every record's
header line; the last field is the declared length of the content, which alone
says where a record ends. Each record becomes a WARC record with an identifier,
a timestamp, a type and a payload digest of its own. Payloads that occur again
are written once; their other records are ``revisit`` records that refer to it.

WARC files are written by Spark's text writer: a WARC record ends with two line
breaks, which serve as the row separator, and the writer passes bytes on as they
are.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestream.llm.storage import Workspace

END = "\r\n\r\n"
NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for URLs
RECORD = "record_id string, kind string, uri string, date string, mime string, key long, http_head binary, payload binary, payload_bytes long, payload_digest string"
ARCHIVED = "record_id string, record_type string, uri string, date string, key long, payload_bytes long, payload_digest string, refers_to_id string"
# The header fields of records in the first version of the format, which also head every version block.
VERSION_1_FIELDS = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
# The date of bytes that come before any header line.
EARLIEST = "19700101000000"
# Records in one WARC file, which keeps files small enough to read in one piece.
RECORDS_PER_FILE = 5_000


def _header_fields(line: bytes, names: list[str]) -> dict[str, str] | None:
    """The named fields of a record's header line, or None if it is not one."""
    fields = line.decode("utf-8", "replace").strip().split(" ")
    # Spaces inside a URL leave more fields than names; the surplus belongs to the URL.
    extra = len(fields) - len(names)
    named = dict(zip(names, [" ".join(fields[: extra + 1]), *fields[extra + 1 :]], strict=False))
    numbers = (named.get("Archive-date", ""), named.get("Archive-length", ""))
    return named if extra >= 0 and all(n.isascii() and n.isdigit() for n in numbers) else None


def arc_records(content: bytes) -> Iterator[tuple[dict[str, str] | None, bytes]]:
    """``(header fields, content)`` of each record, the version block first.

    Version 1 header lines have five fields, version 2 ones ten; the names come
    from the archive's own version block. A record cut short at the end of the
    file is given as far as it goes. Bytes that no header line declares come
    without fields, up to the next header line.
    """
    names, first = VERSION_1_FIELDS, True
    at = lost = 0
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        fields = _header_fields(content[at:end], names)
        if fields is None:
            at = end + 1
            continue
        if content[lost:at].strip():
            yield None, content[lost:at]
        at = end + 1 + int(fields["Archive-length"])
        body = content[end + 1 : at]
        lost = at
        if first and fields["URL"].startswith("filedesc:"):
            lines = body.decode("utf-8", "replace").split("\n")
            names = lines[1].strip().split(" ") if len(lines) > 1 else names
        first = False
        yield fields, body
    if content[lost:].strip():
        yield None, content[lost:]


def _header_value(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        found, _, value = line.partition(b":")
        if found.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def _timestamp(date: str) -> str:
    """A 14-digit ARC date as WARC writes it; missing digits are those of the earliest time."""
    d = date + "00000101000000"[len(date) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def parse_archives(archives: DataFrame, key_header: str) -> DataFrame:
    """Every record of ARC files given as ``path`` and ``content``, in the columns of ``RECORD``.

    Bytes that belong to no record become ``metadata`` records, dated like the record before them.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split(" ")[0] for c in RECORD.split(", ")]
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows, date = [], EARLIEST
                for n, (fields, body) in enumerate(arc_records(content or b"")):
                    stray = fields is None
                    fields = fields or {"URL": path, "Archive-date": date, "Content-type": "application/octet-stream"}
                    date, described = fields["Archive-date"], fields["URL"].startswith("filedesc:")
                    head, payload, kind = b"", body, "metadata" if stray else "warcinfo" if described else "resource"
                    if kind == "resource" and body.startswith(b"HTTP/"):
                        head, _, payload = body.partition(END.encode())
                        kind = "response"
                    key = _header_value(head, key_header)
                    record_id = f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{path}#{n}')}>"
                    digest = hashlib.sha256(payload).hexdigest()
                    rows.append((record_id, kind, fields["URL"], _timestamp(fields["Archive-date"]), fields["Content-type"], int(key) if key else None, head, payload, len(payload), digest))
                out = pd.DataFrame(rows, columns=names)
                yield out.astype({"key": "Int64"})

    return archives.select("path", "content").mapInPandas(run, RECORD)


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines of the fields that are not null."""
    one_line = lambda value: F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), one_line(value)) for name, value in fields])


def convert_archives(archives: DataFrame, target: str, work: Workspace, key_header: str = "X-Record-Key", least_revisit: int = 100) -> None:
    """Write ARC files (``path``, ``content``) as WARC files in the folder ``target``.

    ``key_header`` names the HTTP header with a record's integer key. Of
    responses with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest key holds the payload and the others revisit it; records
    without a key are always written in full. Empty archives give no records.
    Line breaks in addresses and content types are written as ``%0D`` and ``%0A``.
    """
    records = parse_archives(archives, key_header)
    able = records.where((F.col("kind") == "response") & F.col("key").isNotNull() & (F.col("payload_bytes") >= least_revisit))
    first = F.min(F.struct("key", "record_id", "uri", "date")).alias("first")
    repeated = able.groupBy("payload_digest").agg(first, F.count("*").alias("n")).where("n > 1")
    # Written first, so that Spark knows its size when it plans the join.
    repeated = work.save(repeated.select(F.col("payload_digest").alias("digest"), "first"), "repeated")

    original = F.col("first.record_id")
    same = (F.col("payload_digest") == F.col("digest")) & (F.col("kind") == "response") & F.col("key").isNotNull()
    judged = records.join(repeated, same, "left").withColumn("revisit", F.coalesce(F.col("record_id") != original, F.lit(False)))
    is_http, revisit = F.length("http_head") > 0, F.col("revisit")
    head = F.when(is_http, F.concat(F.col("http_head").cast("string"), F.lit(END))).otherwise("")
    block_bytes = F.octet_length(head) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    header = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("kind"))),
        ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.col("date")),
        ("WARC-Target-URI", F.when(F.col("kind") != "warcinfo", F.col("uri"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, original)),
        ("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first.uri"))),
        ("WARC-Refers-To-Date", F.when(revisit, F.col("first.date"))),
        ("Content-Type", F.when(is_http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        ("Content-Length", block_bytes.cast("string")),
    )
    body = F.when(revisit, "").otherwise(F.col("payload").cast("string"))
    text = F.concat(F.lit("WARC/1.1\r\n"), header, F.lit(END), head, body)
    judged.select(text.alias("value")).write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(target)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record of a WARC file, by the declared lengths."""
    at = 0
    while (end := content.find(END.encode(), at)) >= 0:
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name: value for name, _, value in (line.partition(": ") for line in lines)}
        start = end + len(END)
        stop = start + int(headers["Content-Length"])
        yield headers, content[start:stop]
        at = stop + len(END)


def read_archives(spark: SparkSession, source: str, key_header: str = "X-Record-Key") -> DataFrame:
    """The records of WARC files, in the columns of ``ARCHIVED``.

    Lengths and digests are taken from the payload found in the file; those of
    revisits, whose payload is elsewhere, from their headers.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split(" ")[0] for c in ARCHIVED.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in warc_records(content):
                    kind, head, payload = headers["WARC-Type"], b"", block
                    if headers["Content-Type"].startswith("application/http"):
                        head, _, payload = block.partition(END.encode())
                    key = _header_value(head, key_header)
                    if kind == "revisit":
                        size, digest = int(_header_value(head, "Content-Length") or 0), headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    else:
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                    rows.append((headers["WARC-Record-ID"], kind, headers.get("WARC-Target-URI"), headers["WARC-Date"], int(key) if key else None, size, digest, headers.get("WARC-Refers-To")))
                yield pd.DataFrame(rows, columns=names).astype({"key": "Int64"})

    files = spark.read.format("binaryFile").load(source).select("content")
    return files.mapInPandas(run, ARCHIVED)


def with_originals(records: DataFrame) -> DataFrame:
    """Add ``refers_to``: the key of the record that a revisit refers to, null for all others."""
    named = records.where("refers_to_id is not null").select(F.col("refers_to_id").alias("original")).distinct()
    originals = records.join(named, F.col("record_id") == F.col("original"), "left_semi").select(
        F.col("record_id").alias("original"), F.col("key").alias("refers_to")
    )
    return records.join(originals, F.col("refers_to_id") == F.col("original"), "left").drop("original")
