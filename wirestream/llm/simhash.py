"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: a bit is set if it is set in over half of the
hashes of the document's word shingles. Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits.

Pairs are found by pigeonhole: the 64 bits are cut into ``max_bits + 3``
blocks, so a linked pair agrees on at least three whole blocks, and
fingerprints are joined on every choice of three blocks. Groups of near copies
are not expanded into pairs: each bucket's members are first linked to the
bucket's smallest fingerprint, and only members of buckets that then still
hold different components are compared with each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wirestream.llm.components import connected_components
from wirestream.llm.storage import Workspace

SHARED_BLOCKS = 3
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# BITS[b] holds the eight bits of the byte b, highest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
# Hashes counted at once, which bounds the memory a very long text takes.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    data = " ".join(words).encode()
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = list(zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True))
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(spans), CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], 42) for a, b in spans[i : i + CHUNK]], dtype=">u8")
        octets = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            ones[8 * k : 8 * k + 8] += np.bincount(octets[:, k], minlength=256) @ BITS
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprint_column(text: Column, shingle: int) -> Column:
    """The fingerprint as a signed 64-bit column."""

    @F.pandas_udf(LongType())
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return simhash(text)


def block_masks(max_bits: int) -> list[int]:
    """One bit mask per choice of ``SHARED_BLOCKS`` blocks, as signed 64-bit integers."""
    edges = np.linspace(0, 64, max_bits + SHARED_BLOCKS + 1).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(a: str, b: str, max_bits: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def bucket_members(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(choice, part, fp, pivot)`` for every bucket with several fingerprints; ``pivot`` is its smallest.

    Every fingerprint is in dozens of buckets, nearly all of them its own, so these rows are shuffled only once.
    """
    choices = [F.struct(F.lit(i).cast("tinyint").alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(block_masks(max_bits))]
    keyed = prints.select("fp", F.explode(F.array(*choices)).alias("key")).select("key.*", "fp")
    bucket = Window.partitionBy("choice", "part")
    ends = keyed.withColumns({"pivot": F.min("fp").over(bucket), "top": F.max("fp").over(bucket)})
    return ends.where("pivot < top").drop("top")


def near_fingerprints(prints: DataFrame, max_bits: int, work: Workspace) -> DataFrame:
    """``(fp, component)`` for the linked ones among distinct fingerprints ``fp``."""
    members = work.save(bucket_members(prints, max_bits), "members")
    stars = members.where(_near("fp", "pivot", max_bits)).select("fp", "pivot")
    first = work.save(connected_components(stars, work).withColumnRenamed("node", "fp"), "stars")

    placed = members.join(first, "fp", "left").select("choice", "part", "fp", F.coalesce("component", "fp").alias("component"))
    mixed = placed.groupBy("choice", "part").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    open_members = work.save(placed.join(mixed.select("choice", "part"), ["choice", "part"]), "open")
    other = open_members.select("choice", "part", F.col("fp").alias("fp2"), F.col("component").alias("component2"))
    bridges = (
        open_members.join(other, ["choice", "part"])
        .where((F.col("component") < F.col("component2")) & _near("fp", "fp2", max_bits))
        .select("component", "component2")
    )
    second = connected_components(bridges, work).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    # A fingerprint without a link to a pivot may still be an end of a bridge.
    nodes = first.union(placed.select("fp", "component").where("fp = component")).distinct()
    return nodes.join(second, "component", "left").select("fp", F.coalesce("merged", "component").alias("component"))


def simhash_components(
    docs: DataFrame,
    work: Workspace,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """``(<id_col>, fingerprint, component_id)``, one row per input row.

    ``component_id`` is the smallest id reachable over links, itself included.
    A null text counts as empty; texts without words have fingerprint zero and
    link like any other. Rows of one id keep their own fingerprints; rows with
    a null id link too, and have a null component if no linked row has an id. Other columns of ``docs`` are ignored; no rows give no rows.
    """
    prints = work.save(
        docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("fp")), "fingerprints"
    )
    distinct = work.save(prints.groupBy("fp").agg(F.min("id").alias("low")), "distinct")
    classes = near_fingerprints(distinct.select("fp"), max_bits, work)
    placed = work.save(distinct.join(classes, "fp", "left").select("fp", "low", F.coalesce("component", "fp").alias("class")), "classes")
    lowest = placed.groupBy("class").agg(F.min("low").alias("component"))
    labelled = placed.join(lowest, "class").select(F.col("fp").alias("fp2"), "component")
    return prints.join(labelled, F.col("fp") == F.col("fp2")).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
