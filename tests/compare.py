"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = ("feed_records", "feed_lines", "stopwords", "documents")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        if os.path.exists(f"{folder}/{t}.parquet"):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def in_micros(df):
    """The Spark rows with top-level timestamps as microseconds, for years that Python cannot hold."""
    stamps = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    return df.withColumns({c: F.unix_micros(c) for c in stamps}).collect()


def duck_in_micros(relation):
    """The DuckDB rows, likewise."""
    stamps = [c for c, t in zip(relation.columns, relation.types) if str(t).startswith("TIMESTAMP")]
    if not stamps:
        return relation.fetchall()
    return relation.project("* REPLACE (" + ", ".join(f'epoch_us("{c}") AS "{c}"' for c in stamps) + ")").fetchall()


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_rows, duck_rows, label: str = "") -> None:
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{label}: spark-only {only_a}, duckdb-only {only_b}")
