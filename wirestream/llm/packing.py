"""Best-fit packing of tokenized documents into fixed-length sequences.

Documents are tokenized once; from then on only lengths matter. The plan is
made over the histogram of piece lengths (at most ``capacity`` numbers, at any
corpus size): lengths are taken from longest to shortest, and all pieces of a
length go at once into the open sequences whose free space fits them best. The
plan says which ranks within a length take which slots, so pieces find their
place by joining on their rank within their length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wirestream.llm.storage import Workspace

# How byte-level BPE cuts text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 0
DOCUMENTS_HELD = 1000  # documents whose tokens a task holds before it passes them on


def load_encoder(path: str):
    """A function from text to token ids for a byte-level BPE tokenizer file.

    The file's vocabulary is handed to a faster encoder that gives the same
    ids; texts that spell out a special token go to the file's own tokenizer.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = [t["content"] for t in spec["added_tokens"]]
    # Byte-level vocabularies write each byte as a printable character.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        if any(s in text for s in special):
            return np.array(exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
        try:
            return fast.encode_to_numpy(text).astype("<u4", copy=False)
        except ValueError:  # it gives up on runs of about a million spaces
            return np.array(exact.encode(text, add_special_tokens=False).ids, dtype="<u4")

    return encode


def cut(n: int, capacity: int) -> Iterator[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full ones, except that the first may be shorter."""
    start, length = 0, n % capacity or min(n, capacity)
    while start < n:
        yield start, length
        start, length = start + length, capacity


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str, text_col: str, keep_ids: bool) -> DataFrame:
    """One row per piece, with its rank among the task's pieces of the same length."""
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long, task int, nth long" + ", ids array<int>" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = load_encoder(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        parts = (batch.slice(i, DOCUMENTS_HELD) for batch in batches for i in range(0, batch.num_rows, DOCUMENTS_HELD))
        for batch in parts:
            at, rows, ids_out = [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4", copy=False)
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    part = ids[start : start + length]
                    at.append(i)
                    rows.append((piece, start, length, zlib.crc32(part.tobytes()), task, seen[length]))
                    seen[length] += 1
                    if keep_ids:
                        ids_out.append(part.astype(np.int32))
            if not rows:
                continue
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = [pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
            if keep_ids:
                columns.append(pa.array(ids_out, type=pa.list_(pa.int32())))
            names = ["id", "piece", "start", "length", "ids_crc32", "task", "nth"] + ["ids"] * keep_ids
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *columns], names)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Returns ``(length, first_rank, last_rank, first_sequence, per_sequence,
    offset)``: pieces of that length and rank go to consecutive sequences,
    ``per_sequence`` to each, laid one after another from ``offset``.
    """
    plan: list[tuple[int, int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {}  # free space -> ranges (first sequence, number of sequences)
    opened = 0

    def place(length: int, rank: int, first: int, sequences: int, each: int, room: int) -> None:
        plan.append((length, rank, rank + sequences * each - 1, first, each, capacity - room))
        if left := room - each * length:
            free.setdefault(left, []).append((first, sequences))

    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        rooms = sorted(r for r in free if r >= length)
        while rank < total:
            if rooms:
                room = rooms[0]
                first, sequences = free[room].pop()
                if not free[room]:
                    del free[room]
                    rooms.pop(0)
            else:
                room, first = capacity, opened
                sequences = -(-(total - rank) // (capacity // length))
                opened += sequences
            each = room // length
            filled = min(sequences, (total - rank) // each)
            if filled:
                place(length, rank, first, filled, each, room)
                rank += filled * each
            if filled < sequences:
                partly = total - rank
                if partly:
                    place(length, rank, first + filled, 1, partly, room)
                    rank = total
                if untouched := sequences - filled - bool(partly):
                    free.setdefault(room, []).append((first + sequences - untouched, untouched))
    return plan


def pack_documents(
    docs: DataFrame,
    work: Workspace,
    tokenizer: str,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``<id_col>``, ``piece``, ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset`` (its place in the sequence) and, with ``keep_ids``, the token
    ``ids`` themselves. Each document ends with token 0; a null or empty text
    is that token alone. Repeated rows are packed again each time, null ids are
    kept, other columns are ignored, and no rows give no rows.
    """
    pieces = work.save(tokenize_pieces(docs, tokenizer, capacity, id_col, text_col, keep_ids), "pieces")
    per_task = work.save(pieces.groupBy("length", "task").agg((F.max("nth") + 1).alias("n")), "lengths")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    histogram = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = work.spark.createDataFrame(
        plan_slots(histogram, capacity),
        "length long, first_rank long, last_rank long, first_sequence long, per_sequence long, slot_offset long",
    )
    # The plan's size depends on the capacity alone, never on the corpus.
    ranked = pieces.join(offsets, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    placed = ranked.join(F.broadcast(slots), "length").where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
    return placed.select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias("sequence_id"),
        F.expr("slot_offset + (rank - first_rank) % per_sequence * length").alias("offset"),
        *["ids"] * keep_ids,
    )
