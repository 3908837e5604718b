"""The corpus pipeline over small made-up documents with copies, leaks, nulls and shared ids."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b for a in "ba de fi go lu me no pa ri so tu ve".split() for b in "ran lin dor mek sut pol".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, score string"


def run_stages(spark, rows, folder, upto):
    spark.createDataFrame([("q1", LEAK)], "item_id string, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = []
    for name, stage in corpus_pipeline.STAGES[:upto]:
        docs = corpus_pipeline.Workspace(spark, "test").save(stage(spark, docs, folder), name)
        kept.append(docs)
    return kept


def text(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


LEAK = f"{text(1, 30)}. {text(2, 12)}."


def test_every_stage_takes_effect(spark, tmp_path):
    passage = text(3, 70)
    body = text(7, 45).split()
    texts = {
        0: text(4, 40), 1: f"{passage} {text(5, 20)}", 2: f"{text(6, 30)} {passage}", 3: None, 4: "", 5: "12 34 !", 6: "Short text",
        7: " ".join(body), 8: " ".join(body).upper(), 9: f"{text(8, 9)} {LEAK} {text(9, 9)}",
    }
    rows = [(i, t, "en", "web", len(t or ""), "own", "mine") for i, t in texts.items()]
    # An id that two texts share, one of them a leak, and rows without an id.
    rows += [(0, f"{text(10, 5)} {LEAK}", None, None, None, "own", "mine"), (None, text(11, 30), "en", "web", 9, "own", "mine"), (None, LEAK, "en", "web", 9, "own", "mine")]
    known, cut, single, clean = run_stages(spark, rows, str(tmp_path), 4)
    found = lambda docs: {(r.doc_id, r.text) for r in docs.collect()}
    all_rows = {(r[0], r[1]) for r in rows}
    assert found(known) == all_rows - {(3, None), (4, ""), (5, "12 34 !")}
    assert found(known) - found(cut) == {(2, texts[2])} and (2, text(6, 30)) in found(cut)
    near = {(7, texts[7]), (8, texts[8])}
    assert len(near & found(single)) == 1 and found(cut) - found(single) < near
    assert found(single) - found(clean) == {r for r in found(single) if LEAK in r[1]}
    for docs in (known, cut, single, clean):
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert all((r.removed, r.score) == ("own", "mine") for r in docs.collect())
    assert {r.n_chars for r in cut.where("doc_id = 2").collect()} == {len(text(6, 30))}


def test_whole_run_and_empty_table(spark, tmp_path):
    spark.createDataFrame([("q1", LEAK), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(i, text(i + 50, 20), "en", None, None, None, None) for i in range(30)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(30)) and all(len(r.ids) == r.length for r in packed)
    docs.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
