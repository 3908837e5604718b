"""Document quality on made-up texts whose labels are known."""

from __future__ import annotations

import random

import numpy as np

from wirestream.llm.quality import STATISTICS, measure, score, statistics, train

WORDS = "river stone garden letter window morning paper teacher number a of the in to market summer bridge".split()


def good(rng):
    return ". ".join(" ".join(rng.choices(WORDS, k=rng.randint(4, 14))) for _ in range(rng.randint(1, 30))) + "."


def poor(rng):
    kind = rng.randrange(3)
    words = rng.choices(WORDS, k=rng.randint(30, 200))
    if kind == 0:
        return " | ".join(words)
    return " ".join(w.upper() + "!!" for w in words) if kind == 1 else ("the market. " * len(words))


def test_unseen_documents_are_told_apart(spark):
    rng = random.Random(5)
    rows = [(i, (poor if i % 4 == 0 else good)(rng), int(i % 4 > 0) if i < 600 else None, i % 4) for i in range(900)]
    docs = measure(spark.createDataFrame(rows, "doc_id long, text string, quality int, score int"))
    got = score(docs, train(docs)).where("doc_id >= 600").collect()
    truth = {r[0]: r[3] > 0 for r in rows}
    assert len(got) == 300
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in got]) > 0.97


def test_odd_texts_have_scores_from_any_labels(spark):
    texts = [None, "", " \n", "x", "é" * 5000, "word " * 300_000, "word"]
    assert all(len(statistics(t)) == len(STATISTICS) and np.isfinite(statistics(t)).all() for t in texts)
    for labels in ([1] * 7, [0, 1] * 3 + [None], [None] * 7):
        docs = measure(spark.createDataFrame(list(zip(texts, labels)), "text string, quality int"))
        scores = [r.score for r in score(docs, train(docs)).collect()]
        assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)
    empty = measure(docs.withColumn("text", docs.quality.cast("string")).limit(0))
    assert score(empty, train(empty)).count() == 0
