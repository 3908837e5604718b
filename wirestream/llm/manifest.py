"""A Merkle tree over a table: one digest that changes with any row, and a proof for each row.

A row's place in its group's tree is its rank by id. Ranks come from bitmaps of
the ids rather than from a sort: each block of 2^15 ids has a bitmap, merged from
those of the tasks, and a directory adds up how many ids lie before each block.

With its place known, a digest goes straight into a slot of the array that its
block of the tree is folded from. An array covers ten levels, so a few passes
reach the root at any size; the way down gives every row its proof.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirestream.llm.storage import Workspace

BLOCK_BITS = 15  # a bitmap holds 2^15 ids
LEVELS = 10  # levels of the tree that are folded at once
NODES = "tree string, pos long, digest string, size long"
PATHS = "tree string, pos long, path string, subroot string, root string"


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over the values, each written as its length in bytes, ``:`` and text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _places(rows: DataFrame) -> DataFrame:
    """One leaf for each tree and id; several rows share one by the sums of their digests' parts."""
    starts = range(1, 65, 8)
    sums = [F.sum(F.conv(F.substring(c, i, 8), 16, 10).cast("long")).alias(f"{c}{i}") for c in ("leaf", "claim") for i in starts]
    added = rows.groupBy("tree", "id").agg(F.count("*").alias("n_rows"), *sums)

    def digest(c: str) -> Column:
        alone = F.concat(*[F.lower(F.lpad(F.hex(f"{c}{i}"), 8, "0")) for i in starts])
        return F.when(F.col("n_rows") == 1, alone).otherwise(F.sha2(F.concat_ws(",", "n_rows", *[f"{c}{i}" for i in starts]), 256))

    # Null ids get a block of their own below all others.
    block = F.coalesce(F.shiftright("id", BLOCK_BITS), F.lit(-(2**48) - 1))
    bit = F.coalesce(F.col("id").bitwiseAND(2**BLOCK_BITS - 1), F.lit(0))
    return added.select("tree", "id", "n_rows", digest("leaf").alias("digest"), digest("claim").alias("claim"), block.alias("block"), bit.alias("bit"))


def _directory(counts: DataFrame) -> DataFrame:
    """``tree, block, before`` from ``tree, block, n``: the sum of ``n`` over the tree's smaller blocks.

    A sum runs over at most 2^15 blocks in one task; wider ranges add up the
    blocks of blocks first.
    """
    low, high = counts.agg(F.min("block"), F.max("block")).first()
    wide = low is not None and high - low >= 2**BLOCK_BITS
    outer = F.shiftright("block", BLOCK_BITS) if wide else F.lit(0).cast("long")
    nested = counts.withColumn("outer", outer)
    earlier = Window.partitionBy("tree", "outer").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inner = nested.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if not wide:
        return inner.select("tree", "block", "before")
    above = _directory(nested.groupBy("tree", F.col("outer").alias("block")).agg(F.sum("n").alias("n")))
    above = above.select("tree", F.col("block").alias("outer"), F.col("before").alias("further"))
    return inner.join(above, ["tree", "outer"]).select("tree", "block", (F.col("before") + F.col("further")).alias("before"))


def _ranked(places: DataFrame, work: Workspace) -> DataFrame:
    """``places`` with ``pos``, the rank of the id in its tree, and ``size``, the tree's number of leaves."""
    bitmaps = work.save(places.groupBy("tree", "block").agg(F.bitmap_construct_agg("bit").alias("bits")), "bitmaps")
    counts = bitmaps.select("tree", "block", F.bitmap_count("bits").alias("n"))
    index = bitmaps.join(_directory(counts), ["tree", "block"]).join(counts.groupBy("tree").agg(F.sum("n").alias("size")), "tree")
    last_byte = "cast(conv(hex(substring(bits, bit div 8 + 1, 1)), 16, 10) as long)"
    rank = F.expr(f"before + bitmap_count(substring(bits, 1, cast(bit div 8 as int))) + bit_count({last_byte} & (shiftleft(1L, cast(bit % 8 as int)) - 1))")
    return places.join(index, ["tree", "block"]).select("tree", rank.alias("pos"), "digest", "size", "id", "n_rows", "claim")


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _folded(rows: pd.DataFrame) -> list[list[str]]:
    """The digests of a block of nodes level by level, up to the one that stands for the block."""
    slots = [""] * len(rows)
    for pos, digest in zip(rows["pos"], rows["digest"], strict=True):
        slots[pos % 2**LEVELS] = digest
    levels = [slots]
    for _ in range(min(LEVELS, (int(rows["size"].iloc[0]) - 1).bit_length())):
        slots = [_hash("".join(slots[i : i + 2])) for i in range(0, len(slots), 2)]
        levels.append(slots)
    return levels


def _siblings(levels: list[list[str]], slot: int) -> Iterator[str]:
    """For each level the other node of the run: ``<`` or ``>`` for its side and its digest, or nothing."""
    for nodes in levels[:-1]:
        other = slot ^ 1
        yield ("<>"[other > slot] + nodes[other]) if other < len(nodes) else ""
        slot >>= 1


def _climb(digest: str, path: list[str]) -> str:
    """The root that follows from a digest and its siblings."""
    for step in path:
        digest = _hash(step[1:] + digest if step[:1] == "<" else digest + step[1:])
    return digest


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.shiftright("pos", LEVELS).alias("block"))


def _parents(nodes: DataFrame) -> DataFrame:
    def fold(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = -(-int(rows["size"].iloc[0]) // 2**LEVELS)
        return pd.DataFrame([(*key, _folded(rows)[-1][0], size)], columns=["tree", "pos", "digest", "size"])

    return _by_block(nodes.select("tree", "pos", "digest", "size")).applyInPandas(fold, NODES)


def _paths(nodes: DataFrame, work: Workspace, at_root: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``PATHS`` of the nodes, from those of their trees' roots."""
    if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
        return at_root(nodes)
    above = _paths(work.save(_parents(nodes), "nodes"), work, at_root)

    def extend(rows: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        levels, rest = _folded(rows), parent.iloc[0]
        steps = [",".join([*_siblings(levels, pos % 2**LEVELS), *filter(None, [rest.path])]) for pos in rows["pos"]]
        return rows[["tree", "pos"]].assign(path=steps, subroot=rest.subroot, root=rest.root)

    return _by_block(nodes).cogroup(above.groupBy("tree", "pos")).applyInPandas(extend, PATHS)


def _joined_trees(subroots: DataFrame, work: Workspace) -> DataFrame:
    """``PATHS`` of the trees' roots in the tree that joins them, ordered by group."""
    in_order = Window.orderBy("tree")  # one row for each group
    count = subroots.count()
    top = subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(in_order) - 1).cast("long").alias("pos"), "digest", F.lit(count).cast("long").alias("size"), F.col("tree").alias("group")
    )
    top = work.save(top, "subroots")
    whole = lambda root: root.select("tree", "pos", F.lit("").alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    paths = _paths(top.select("tree", "pos", "digest", "size"), work, whole).select("pos", "path", "root")
    return top.join(paths, "pos").select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("digest").alias("subroot"), "root")


def prove(
    rows: DataFrame, work: Workspace, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf", claim_col: str = "claim"
) -> DataFrame:
    """Build the tree over the rows' digests and check what is claimed of them against its root.

    ``leaf_col`` has each row's digest (see ``row_digest``), ``claim_col`` the
    digest of the same row in the copy to check, null where it is the same. In
    every group the leaves ascend by id; two neighbours at a time become their
    hash until one node remains, the subroot. The subroots, ordered by group
    with null first, give the root in the same way.

    Returns ``<id_col>, leaf, subroot, root, proof_sha256`` (the hash of the
    siblings on the way to the root), ``folded_root`` (what the claim and those
    siblings give), ``verified`` (whether that is the root) and ``n_rows``. Rows
    that share group and id are one leaf, checked together, and give one row;
    a null id is an id of its own, before all others. No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).cast("long").alias("id"), F.col(leaf_col).alias("leaf"), F.coalesce(claim_col, leaf_col).alias("claim"))
    nodes = work.save(_ranked(work.save(_places(work.save(leaves, "digests")), "leaves"), work), "placed")
    above = _paths(work.save(_parents(nodes), "nodes"), work, lambda subroots: _joined_trees(subroots, work))

    def check(rows: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        levels, rest = _folded(rows), parent.iloc[0]
        further = rest.path.split(",") if rest.path else []
        beyond = "".join(step[1:] for step in further)
        climb = cache(lambda digest: _climb(digest, further))
        out = []
        for pos, claim in zip(rows["pos"], rows["claim"], strict=True):
            steps = list(_siblings(levels, pos % 2**LEVELS))
            out.append((_hash("".join(s[1:] for s in steps) + beyond), climb(_climb(claim, steps))))
        proofs = pd.DataFrame(out, columns=["proof_sha256", "folded_root"], index=rows.index)
        return rows[["id", "digest", "n_rows"]].join(proofs).assign(subroot=rest.subroot, root=rest.root)

    found = _by_block(nodes).cogroup(above.groupBy("tree", "pos")).applyInPandas(
        check, "id long, digest string, n_rows long, proof_sha256 string, folded_root string, subroot string, root string"
    )
    return found.select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"), "n_rows"
    )
