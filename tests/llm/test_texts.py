"""Packing, language, toxicity, licenses, URLs and benchmark search on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wirestream.llm import language, licenses, toxicity, url_rules
from wirestream.llm.decontamination import find_contaminated
from wirestream.llm.packing import cut, pack_documents, plan_slots


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = 20
    histogram = {n: rng.randint(1, 40) for n in rng.sample(range(1, capacity + 1), 9)}
    used, count = {}, dict.fromkeys(histogram, 0)
    for length, first, last, sequence, each, offset in plan_slots(histogram, capacity):
        assert first == count[length]
        for rank in range(first, last + 1):
            at = offset + (rank - first) % each * length
            used.setdefault(sequence + (rank - first) // each, []).append((at, at + length))
        count[length] = last + 1
    assert count == histogram
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= capacity
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))


def test_only_the_first_piece_is_short():
    assert list(cut(25, 10)) == [(0, 5), (5, 10), (15, 10)]
    assert list(cut(20, 10)) == [(0, 10), (10, 10)]
    assert list(cut(3, 10)) == [(0, 3)]


def test_packing_round_trip(spark, work, tokenizer):
    texts = ["a river runs " * n for n in range(1, 30)] + [None, "", "ends <|endoftext|> here", "été 字 😀 " * 9, "x" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, work, tokenizer, capacity=64, keep_ids=True).collect()
    exact = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [x for r in pieces for x in r.ids]
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length for r in pieces)
    assert pack_documents(docs.limit(0), work, tokenizer).count() == 0


def test_language_of_known_and_unknown_words(spark, work):
    rows = [(i, "the wind and the rain", "en") for i in range(5)] + [(i, "der Wind und die Wolken", "de") for i in range(5, 10)] + [(11, None, "en"), (12, "lost", None)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), work)
    docs = spark.createDataFrame([(1, "the rain", 5.0), (2, "Wolkenwind", 5.0), (3, None, 5.0), (4, "12 - 7", 5.0), (5, "", 5.0), (6, "½ 3²", 5.0)], "doc_id long, text string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert (got[1][0], got[2][0]) == ("en", "de") and all(0 < got[i][1] <= 1 for i in (1, 2))
    assert got[3] == got[4] == got[5] == got[6] == ("und", 0.0)
    empty = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"), work)
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}


def test_toxic_sentences_are_found_from_document_labels(spark, work):
    rng = random.Random(5)
    plain = "river stone cloud lamp table green seven north".split()
    sentence = lambda *extra: " ".join(rng.sample([*plain, *extra], 5 if not extra else 9)) + "."
    # "grumbag" is a made-up insult that only documents with the label hold.
    rows = [(i, " ".join([sentence() for _ in range(4)] + [sentence("grumbag")] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), work)
    docs = spark.createDataFrame([(1, "green lamp. you grumbag! north", 0), (2, "green lamp. north", 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, sentences int")
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert got[1].score >= 0.5 and got[1].sentences == [1]
    assert all(got[i].score < 0.5 and got[i].sentences == [] for i in (2, 3, 4))


def test_license_phrases_and_notices(spark):
    rows = [
        (1, "Under the MIT License, and again under the mit license"),
        (2, "Redistribution and use in source and binary (code) forms, with or without modification, are permitted provided that the following conditions are met"),
        (3, "under the mıt license; under the mit"),
        (4, None),
        (5, "CCK BY NC"),
        (6, "cc-by-nc"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs, [*licenses.PHRASES, *licenses.NOTICES]).collect()}
    assert [(s.label, s.first_word, s.last_word) for s in got[1].spans] == [("mit", 0, 3), ("mit", 6, 9)]
    assert [s.label for s in got[2].spans] == ["bsd"]
    assert [len(got[i].spans) for i in (3, 4, 5, 6)] == [0, 0, 0, 1]
    assert [got[i].n_words for i in (1, 4, 6)] == [10, 0, 3]


def test_url_rules(spark):
    sites = [url_rules.site_rule(*r) for r in (("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow"))]
    rows = [
        ("http://A.Example.NET/en/x?q", "example.net/en/", "allow"),
        ("http://example.net/EN/x", "net/", "block"),
        ("http://notexample.net/en/x", "net/", "block"),
        ("http://example.net", None, "allow"),
        ("http://b.org/fr/", "org/fr/", "allow"),
        ("http://the-casino.org/de/", "casino", "block"),
        ("http://casinos.org/de/", None, "allow"),
        ("no scheme", None, "allow"),
        (None, None, "allow"),
        (None, None, "allow"),
    ]
    pages = spark.createDataFrame([(r[0], "x") for r in rows], "url string, rule string")
    got = url_rules.judge_urls(pages, [*sites, url_rules.host_word_rule("casino", "block")]).collect()
    assert sorted((r.url or "", r.rule or "", r.verdict) for r in got) == sorted((u or "", r or "", v) for u, r, v in rows)


def test_benchmark_items_in_long_texts(spark):
    rng = random.Random(6)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "st", "ven", "dol", "qui", "zor")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, f"{text(rng.randint(8, 30))}. {text(4)}.") for i in range(30)] + [(98, None), (99, "")]
    docs = [(i, f"{text(rng.randint(0, 300))} {items[i][1]} {text(rng.randint(0, 300))}") for i in range(20)]
    docs += [(50, text(900)), (51, None), (52, ""), (53, items[3][1].split(". ")[0])]
    found = find_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(20)]


def test_benchmark_items_with_one_changed_word(spark):
    rng = random.Random(7)
    words = [a + b for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "st", "ven", "dol", "qui", "zor")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, f"{text(40)}. {text(4 + i % 5)}.") for i in range(20)]
    docs = []
    for i, item in items:
        question, answer = item.split(". ")
        changed = answer.split()
        changed[i % len(changed)] = "changed"
        docs += [(i, f"{text(90)} {question}. {' '.join(changed)}. {text(90)}"), (100 + i, f"{text(90)} {question}. {'other ' * 9} {text(90)}")]
    found = find_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(20)]


def test_a_million_spaces_are_packed(spark, work, tokenizer):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_001 + "b")], "doc_id long, text string")
    rows = sorted(pack_documents(docs, work, tokenizer, 2048, keep_ids=True).collect(), key=lambda r: r.piece)
    want = Tokenizer.from_file(tokenizer).encode(docs.first().text, add_special_tokens=False).ids
    assert [i for r in rows for i in r.ids] == [*want, 0]


def test_large_ids_survive_beside_null_ids(spark):
    item = "which river runs through the old town and past the mill. the green one with two bridges"
    docs = spark.createDataFrame([(1152921504606846977, item), (None, item)], "doc_id long, text string")
    found = find_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {1152921504606846977, None}


def test_urls_beside_any_column_names(spark):
    pages = spark.createDataFrame([("http://a.org/fr/x", 1, "n")], "url string, best int, name string")
    (row,) = url_rules.judge_urls(pages, [url_rules.site_rule("org/fr/", "block")]).collect()
    assert (row.best, row.name, row.rule, row.verdict) == (1, "n", "org/fr/", "block")
