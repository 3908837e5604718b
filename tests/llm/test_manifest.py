"""The Merkle manifest against a tree built node by node."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wirestream.llm.manifest import prove, row_digest
from wirestream.llm.queries import document_manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def row_text(values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(nodes):
    """The root over ``nodes``, and for each the list of (sibling is left, sibling) steps."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            other = a ^ 1
            steps[i].append((other < a, nodes[other] if other < len(nodes) else ""))
        at = [a // 2 for a in at]
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], steps


def climb(node, steps):
    for left, other in steps:
        node = digest(other + node if left else node + other)
    return node


def expected(rows, altered):
    """``{id: (leaf, subroot, root, proof, folded root, verified)}`` for rows of (id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {g: sorted(r for r in rows if r[2] == g) for g in langs}
    leaves = {g: [digest(row_text(r)) for r in members] for g, members in groups.items()}
    trees = {g: tree(nodes) for g, nodes in leaves.items()}
    root, upper = tree([trees[g][0] for g in langs])
    out = {}
    for g, rest in zip(langs, upper, strict=True):
        for row, leaf, steps in zip(groups[g], leaves[g], trees[g][1], strict=True):
            path = steps + rest
            found = climb(digest(row_text(altered(row))), path)
            out[row[0]] = (leaf, trees[g][0], root, digest("".join(s for _, s in path)), found, found == root)
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 2500])
def test_documents_equal_a_tree_built_node_by_node(spark, tmp_path, n):
    import zlib

    rng = random.Random(n)
    ids = rng.sample(range(-40_000, 90_000), n - 1) + [2**62]
    rows = [(i, rng.choice(["web", None]), rng.choice(["en", "en", "é", None, ""]), rng.choice([5, None]), rng.choice(["", "é\n", None, "a b"])) for i in ids]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    def altered(r):
        changes = zlib.crc32(str(r[0]).encode()) % 7 == 0 and r[3] is not None
        return (*r[:3], r[3] + 1, r[4]) if changes else r

    got = {r.doc_id: tuple(r)[1:7] for r in document_manifest(spark, str(tmp_path)).collect()}
    assert got == expected(rows, altered)
    assert n < 2500 or {v[-1] for v in got.values()} == {True, False}


def test_shared_and_missing_ids(spark, work):
    rows = [(7, "a"), (7, "b"), (7, "b"), (None, "c"), (None, "d"), (3, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("en"))
    leaves = docs.withColumn("leaf", row_digest([F.col("doc_id"), F.col("text")])).withColumn("claim", F.lit(None).cast("string"))
    got = {r.doc_id: r for r in prove(leaves, work).collect()}
    assert {k: r.n_rows for k, r in got.items()} == {None: 2, 3: 1, 7: 3}
    assert all(r.verified for r in got.values())
    root, steps = tree([got[i].leaf for i in (None, 3, 7)])
    assert {r.root for r in got.values()} == {root}
    # A change to one of the rows that share an id shows.
    changed = leaves.withColumn("claim", F.when(F.col("text") == "a", row_digest([F.lit("x")])))
    assert {r.doc_id: r.verified for r in prove(changed, work).collect()} == {None: True, 3: True, 7: False}


def test_no_rows(spark, work):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string, claim string, tree string, pos string")
    assert prove(empty, work).count() == 0
