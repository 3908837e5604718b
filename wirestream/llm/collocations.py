"""Phrases whose words belong together, from a weighted graph of word runs.

The graph's edges are the longest runs counted (three words, say); an edge leads
from the node of its first words to the node of its last ones. Only edges are
counted in the texts. A shorter run's count is the flow out of its node: the sum
of the longer runs that begin with it, and of the pieces that end with it.

A node whose flow mostly runs along one edge lies inside a longer phrase. Such
paths are folded into that phrase, and the node is no phrase of its own.

Runs travel as sorted lines of text, many to a row, in buckets chosen by a hash
of the run. So no word or pair of words, however common, meets in one task: what
a task receives of it is one sum from each of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirestream.llm.storage import Workspace

PIECE_ENDS = r"[.,;:!?\n-\r]+"
CHUNK_CHARS = 8_000_000  # characters of text whose runs are counted at once
BUCKET_CHARS = 4_000_000  # characters of text for each bucket of runs
HASHED_AT_ONCE = 50_000  # runs; their characters take 24 bytes each meanwhile
RUNS = "grp string, bucket long, runs string, counts binary"
BYTE_VALUES = np.random.default_rng(0).integers(2**63, size=256, dtype=np.uint64)


def _hashes(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """A hash of each run: the sum of the values of its bytes."""
    sums = np.empty(len(offsets) - 1, np.uint64)
    for start in range(0, len(sums), HASHED_AT_ONCE):
        at = offsets[start : start + HASHED_AT_ONCE + 1]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data[at[0] : at[-1]]])])
        sums[start : start + HASHED_AT_ONCE] = total[at[1:] - at[0]] - total[at[:-1] - at[0]]
    return sums


def _packed(group: str, runs: pa.Array, counts: np.ndarray, buckets: int) -> pa.Table:
    """Rows of ``RUNS``: the runs of each bucket as lines in the order given, with their counts."""
    _, offsets, data = runs.buffers()
    offsets = np.frombuffer(offsets, np.int32)[runs.offset : runs.offset + len(runs) + 1]
    bucket = _hashes(offsets, np.frombuffer(data or b"", np.uint8)) >> np.uint64(20)
    bucket = (bucket % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[order], return_index=True)
    bounds = np.append(starts, len(order))
    lines = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs.take(pa.array(order)))
    packed = counts.astype("<i8")[order]
    return pa.table(
        {
            "grp": pa.array([group] * len(used), pa.string()),
            "bucket": pa.array(used),
            "runs": pc.binary_join(lines, "\n"),
            "counts": pa.array([packed[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
        }
    )


def _chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about ``CHUNK_CHARS`` characters."""
    chunk = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // CHUNK_CHARS
    bounds = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        yield texts.slice(start, end - start)


def _runs_of(pieces: pa.Array, size: int) -> tuple[pa.Array, np.ndarray]:
    """The different runs of ``size`` words in sorted order (shorter at the end of a piece), and their counts."""
    split = pc.ascii_split_whitespace(pieces)
    words, piece = split.flatten(), pc.list_parent_indices(split)
    there = pc.not_equal(words, "")
    words, piece = words.filter(there), piece.filter(there).to_numpy()
    del split, there
    coded = words.dictionary_encode()
    rank = np.empty(len(coded.dictionary) + 1, np.int64)
    rank[pc.array_sort_indices(coded.dictionary).to_numpy()] = np.arange(1, len(coded.dictionary) + 1)
    ids = rank[coded.indices.to_numpy()]
    base = len(rank) + 1
    key = ids
    for ahead in range(1, size):
        later = np.zeros_like(ids)
        same = piece[ahead:] == piece[:-ahead]
        later[: len(same)] = np.where(same, ids[ahead:], 0)
        if len(key) and key.max() > 2**62 // base:
            key = np.unique(key, return_inverse=True)[1]
        key = key * base + later
    _, first, counts = np.unique(key, return_index=True, return_counts=True)
    del coded, ids, key
    at = [first + ahead for ahead in range(size)]
    inside = [np.append(piece, -1)[np.minimum(i, len(piece))] == piece[first] for i in at]
    columns = [words.take(pa.array(i, mask=~ok)) for i, ok in zip(at, inside, strict=True)]
    return pc.binary_join_element_wise(*columns, " ", null_handling="skip"), counts


def _longest_runs(texts: DataFrame, size: int, buckets: int) -> DataFrame:
    """Every run of ``size`` words, and the shorter ones that the end of a piece cuts off."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, texts = batch.columns
            for group in groups.unique():
                for some in _chunks(texts.filter(pc.equal(groups, group))):
                    # One very long text is still more than a chunk.
                    for chunk in _chunks(pc.split_pattern_regex(pc.ascii_lower(some), PIECE_ENDS).flatten()):
                        yield from _packed(group.as_py(), *_runs_of(chunk, size), buckets).to_batches()

    return texts.mapInArrow(count, RUNS)


def _total(runs: pa.Array, counts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Different runs and their summed counts."""
    added = pa.table({"run": runs, "n": counts}).group_by("run").aggregate([("n", "sum")])
    return added["run"].combine_chunks(), added["n_sum"].to_numpy()


def _summed(runs: DataFrame, size: int, buckets: int, fewest: int) -> DataFrame:
    """Add up equal runs: rows of ``phrase, n`` for frequent ones, and the runs without their last word."""

    def add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lines = pc.split_pattern(rows["runs"].combine_chunks(), "\n").flatten()
        run, n = _total(lines, pa.array(np.frombuffer(b"".join(rows["counts"].to_pylist()), "<i8")))
        words = pc.if_else(pc.equal(run, ""), 0, pc.add(pc.count_substring(run, " "), 1))
        whole = pc.equal(words, size)
        frequent = pc.and_(whole, pa.array(n >= (fewest if size else 0)))
        found = pa.table({"phrase": run.filter(frequent), "n": pa.array(n).filter(frequent)})
        found = found.append_column("grp", pa.array([key[0].as_py()] * len(found), pa.string()))
        flow = _total(pc.if_else(whole, pc.replace_substring_regex(run, " ?[^ ]*$", ""), run), pa.array(n)) if size else (run[:0], n[:0])
        out = pa.concat_tables([_packed(key[0].as_py(), *flow, buckets), found], promote_options="default")
        return out.select(["grp", "bucket", "runs", "counts", "phrase", "n"])

    return runs.groupBy("grp", "bucket").applyInArrow(add, f"{RUNS}, phrase string, n long")


def phrase_counts(
    docs: DataFrame, work: Workspace, max_words: int = 3, fewest: int = 10, group_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """``grp, words, phrase, n`` for all runs of up to ``max_words`` words that occur ``fewest`` times or more.

    The empty phrase (``words`` 0) has the number of all words of the group.
    """
    texts = docs.select(F.coalesce(F.col(group_col), F.lit("und")).alias("grp"), F.coalesce(text_col, F.lit("")).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + chars // BUCKET_CHARS
    runs, found = _longest_runs(texts, max_words, buckets), None
    for size in range(max_words, -1, -1):
        level = work.save(_summed(runs, size, buckets, fewest), f"runs-of-{size}")
        runs = level.where("runs is not null").select("grp", "bucket", "runs", "counts")
        counted = level.where("phrase is not null").select("grp", F.lit(size).alias("words"), "phrase", "n")
        found = counted if found is None else found.union(counted)
    return found


def collocations(
    docs: DataFrame,
    work: Workspace,
    max_words: int = 3,
    fewest: int = 10,
    top: int = 2000,
    inside_percent: int = 50,
    group_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Each group's ``top`` phrases of 2 to ``max_words`` words that occur together more than their parts would.

    Texts are cut into pieces at punctuation and line breaks, A-Z lower-cased,
    and words are what spaces and tabs separate. A phrase that occurs ``a``
    times is cut in two; with parts that occur ``l`` and ``r`` times its score
    is a million times ``a * a / (l * r)``, rounded down, at the cut that gives
    the least. A phrase inside a longer one that has at least
    ``inside_percent`` of its occurrences is left out.

    Returns ``<group_col>, rank, phrase, a, l, r, n, score``; ``n`` is the
    group's number of words. Null groups are ``und``, null texts are empty,
    repeated rows count each time, other columns are ignored, and texts without
    frequent phrases give no rows.
    """
    counts = work.save(phrase_counts(docs, work, max_words, fewest, group_col, text_col), "phrases")
    phrases = counts.where("words >= 2").select("grp", "words", "phrase", F.col("n").alias("a"))
    split = phrases.withColumn("parts", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("parts", start, size), " ")

    inner = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(parts, i, k), ' '))))")
    inside = split.where("words > 2").select("grp", F.explode(inner).alias("phrase"), "a").groupBy("grp", "phrase").agg(F.max("a").alias("longer"))
    own = split.join(inside, ["grp", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "grp", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("words")).alias("rest")
    )
    parts = counts.where("words > 0").select("grp", "phrase", "n")
    cuts = cuts.join(parts.toDF("grp", "first", "l"), ["grp", "first"]).join(parts.toDF("grp", "rest", "r"), ["grp", "rest"])
    exact = lambda c: f"cast({c} as decimal(18, 0))"
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * ({exact('a')} * {exact('a')})) div ({exact('l')} * {exact('r')})")
    scored = cuts.groupBy("grp", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("grp", "n")
    return ranked.join(totals, "grp").select(
        F.col("grp").alias(group_col), F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
