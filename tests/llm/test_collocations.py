"""Collocations against plain SQL, on given and on odd rows."""

from __future__ import annotations

import tracemalloc

import duckdb
import numpy as np
import pytest

from wirestream.llm import collocations as graph
from wirestream.llm.collocations import collocations
from wirestream.llm.queries import document_collocations
from wirestream.llm.reference_sql import COLLOCATIONS_SQL


def by_sql(path):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.sql(COLLOCATIONS_SQL).fetchall())


def test_collocations_equal_sql(spark, data_dir):
    got = document_collocations(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(map(tuple, got)) == by_sql(f"{data_dir}/sf0.001/documents.parquet")


@pytest.mark.parametrize("chars", [50, 8_000_000])
def test_odd_texts_in_small_and_large_parts(spark, tmp_path, monkeypatch, chars):
    monkeypatch.setattr(graph, "CHUNK_CHARS", chars)
    monkeypatch.setattr(graph, "BUCKET_CHARS", chars)
    texts = ["a b a b a b", "Ä B C\tä b  c, a b", "x. y z\r\ny\x0bz! y z", "\t", "", None, "one", "a a a a a", "É É é, " * 4, "q w e r t " * 60]
    rows = [(i, t, lang) for i, t in enumerate(texts * 6) for lang in ("en", None, "und", "", "a b")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = document_collocations(spark, str(tmp_path)).collect()
    assert got and sorted(map(tuple, got)) == by_sql(f"{tmp_path}/documents.parquet/*.parquet")


def test_longer_phrases_and_other_columns(spark, work):
    docs = spark.createDataFrame([("we the people of", 1, "x")] * 12 + [("the people", 2, "x")] * 3, "body string, grp int, rank string")
    got = collocations(docs.withColumn("grp", docs.grp.cast("string")), work, max_words=4, group_col="grp", text_col="body").collect()
    assert [(r.grp, r.rank, r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got] == [("1", 1, "we the people of", 12, 12, 12, 48, 1_000_000)]
    assert collocations(docs.limit(0), work, group_col="grp", text_col="body").count() == 0


def test_hashing_runs_takes_memory_for_a_slice_of_them_only():
    # Made-up runs for the test: 400,000 of 30 bytes each.
    data, offsets = np.full(12_000_000, 97, np.uint8), np.arange(0, 12_000_001, 30, dtype=np.int32)
    tracemalloc.start()
    try:
        hashes = graph._hashes(offsets, data)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(set(hashes.tolist())) == 1 and len(hashes) == 400_000
    assert peak < 8 * len(data)
