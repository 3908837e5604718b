"""SimHash, line and embedding deduplication against brute force on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wirestream.llm.components import connected_components
from wirestream.llm.embeddings import near_embeddings
from wirestream.llm.line_dedup import drop_repeated_lines
from wirestream.llm.simhash import block_masks, bucket_members, fingerprint, near_fingerprints, simhash_components

WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean prism".split()


def classes(nodes, links):
    """Smallest reachable node of every node, one link at a time."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_follow_long_chains_and_stars(spark, work):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (139, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), work).collect()}
    want = classes({n for link in links for n in link}, links)
    assert got == {n: c for n, c in want.items() if n != 200}


def test_no_links_give_no_components(spark, work):
    assert connected_components(spark.createDataFrame([], "a long, b long"), work).count() == 0


def test_every_close_pair_shares_blocks():
    rng = random.Random(1)
    masks = block_masks(4)
    for _ in range(500):
        flipped = sum(1 << b for b in rng.sample(range(64), 4))
        assert any((m & (2**64 - 1)) & flipped == 0 for m in masks)


def test_near_fingerprints_equal_brute_force(spark, work):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for centre in list(prints)[:6]:  # chains of near fingerprints, each a few bits from the last
        for _ in range(25):
            centre ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
            prints.add(centre)
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    links = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    got = {r.fp: r.component for r in near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"), 4, work).collect()}
    want = classes(signed, links)
    assert {p: got.get(p, p) for p in signed} == want


def test_bucket_members_are_shuffled_once(spark):
    members = bucket_members(spark.createDataFrame([(0,), (1,), (-1,)], "fp long"), 4)
    # The last bit lies in one of seven blocks; 20 of the 35 choices of three leave that block out.
    assert sorted(tuple(r) for r in members.select("fp", "pivot").collect()) == [(0, 0)] * 20 + [(1, 0)] * 20
    assert members._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_simhash_of_odd_texts(spark, work):
    text = " ".join(WORDS)
    rows = [(5, text, "x"), (3, text.upper(), "x"), (9, None, "x"), (8, "", "x"), (7, " \t\n", "x"), (None, "one two", "x"), (5, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = sorted((r.doc_id or 0, r.fingerprint, r.component_id) for r in simhash_components(docs, work).collect())
    same = f"{fingerprint(text, 4):016x}"
    assert got[1:] == [(3, same, 3), (5, same, 3), (5, same, 3), (7, "0" * 16, 7), (8, "0" * 16, 7), (9, "0" * 16, 7)]
    assert got[0][2] is None
    assert simhash_components(docs.limit(0), work).count() == 0


def removed_by_brute_force(docs, min_words):
    """Words in any run of ``min_words`` words that also stands, without overlap, at an earlier place."""
    words = [(d, n, x) for d, text in sorted(docs) for n, x in enumerate(text.split())]
    out = set()
    for i in range(len(words) - min_words + 1):
        run = words[i : i + min_words]
        for j in range(i):
            earlier = words[j : j + min_words]
            whole = run[0][0] == run[-1][0] and earlier[0][0] == earlier[-1][0]
            if whole and [x[2] for x in run] == [x[2] for x in earlier] and (run[0][0] != earlier[0][0] or j + min_words <= i):
                out |= {x[:2] for x in run}
                break
    return out


@pytest.mark.parametrize("seed", range(3))
def test_repeated_lines_equal_brute_force(spark, work, seed):
    rng = random.Random(seed)
    pool = [" ".join(rng.choices(WORDS, k=rng.randint(1, 6))) for _ in range(5)] + ["", "  "]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(14)]
    got = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), work, min_words=9).collect()
    found = {(r.doc_id, n) for r in got for span in r.removed for n in range(*span)}
    assert found == removed_by_brute_force(docs, 9)
    for r in got:
        text = dict(docs)[r.doc_id]
        assert r.text.split() == [x for n, x in enumerate(text.split()) if (r.doc_id, n) not in found]
        assert r.removed or r.text == text


def test_passages_inside_lines_are_found(spark, work):
    rng = random.Random(4)
    text = lambda n, words=WORDS: " ".join(rng.choices(words, k=n))
    passages = [text(n) for n in (49, 50, 51, 120)] + [text(60, ["amber"]), text(60, ["birch"])]
    own = [(text(9), text(9)) for _ in range(2 * len(passages))]
    docs = [(i, f"{a}\n{a} {passages[i // 2]} {b}\n{b}") for i, (a, b) in enumerate(own)]
    got = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), work).collect()}
    cut = {i: f"{a}\n{a} {b}\n{b}" for i, (a, b) in enumerate(own) if i % 2 and i > 1}
    assert got == dict(docs) | cut


def test_line_dedup_of_odd_rows(spark, work):
    passage = "\n".join(" ".join(WORDS) for _ in range(4))
    rows = [(1, passage, "a"), (2, f"{passage}\nown words", "b"), (3, None, "c"), (4, "", "d"), (None, passage, "e"), (2, f"{passage}\nown words", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    got = sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs, work).collect() if r.text is not None)
    assert got == [(0, passage), (1, passage), (2, "own words"), (2, "own words"), (4, "")]
    assert drop_repeated_lines(docs.limit(0), work).count() == 0


def test_embeddings_equal_brute_force(spark, work):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] * rng.uniform(0.1, 9) + rng.normal(size=8) * (0.02 if i % 3 else 0.4)).tolist(), i % 2) for i in range(2600)]
    rows += [(i, rows[0][1], 0) for i in range(3000, 4500)]  # a large group of exact copies
    odd = [(9001, None, 0), (9002, [0.0] * 8, 0), (9003, [float("nan")] * 8, 0), (9004, [None] * 8, 0), (9005, rows[0][1], None), (9006, [1e200] * 8, 7), (9007, [2e200] * 8, 7)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_embeddings(table, work).collect()}
    for label in (0, 1):
        mine = [r for r in rows if r[2] == label]
        v = np.array([r[1] for r in mine])
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        near = v @ v.T >= 0.93
        np.fill_diagonal(near, False)
        low = np.array([r[0] for r in mine])
        while True:
            new = np.minimum(low, np.where(near, low, 10**9).min(axis=1))
            if (new == low).all():
                break
            low = new
        assert [got[r[0]] for r in mine] == list(zip(near.sum(axis=1).tolist(), low.tolist(), strict=True))
    assert [got[i] for i in range(9001, 9006)] == [(0, i) for i in range(9001, 9006)]
    assert got[9006] == got[9007] == (1, 9006)
    assert near_embeddings(table.limit(0), work).count() == 0
