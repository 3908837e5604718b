"""Benchmark items that training documents contain.

The test items form a BM25 inverted index whose postings are grouped in blocks
of items, each with the largest weight a word has in it. Every passage of every
document is a query. The block maxima of its words bound the score of all items
in a block, so whole blocks are skipped if their bound stays under the
threshold; items in the other blocks are scored exactly. Every item above the
threshold is then checked: enough of the word shingles of its question, or of
the whole item, must stand in the passage, and so must its answer. One changed
word breaks most shingles of a short answer, so its words may instead follow in
order beside the question.

Scores are divided by the item's score for its own text, so 1 means that the
passage holds every word of the item.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
BLOCK = 8  # items in a block
K1, B = 1.2, 0.75
# Characters of test items in one index; more items are searched in several passes.
INDEX_CHARS = 50_000_000


@dataclass
class BlockMaxIndex:
    """Items sorted by length. Postings of term ``t`` in ``block_*`` lie from ``starts[t]`` to ``starts[t + 1]``."""

    terms: dict[str, int]
    starts: np.ndarray
    block_ids: np.ndarray
    block_max: np.ndarray
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # of each block: its items' terms, weights and first places
    items: list[tuple[int, list[int], list[int], list[list[tuple[int, ...]]]]]  # id, words of question and answer, shingles of both and of the whole
    longest: int


def shingles(ids: list[int], size: int) -> list[tuple[int, ...]]:
    """Distinct runs of ``size`` ids; shorter sequences give themselves."""
    return list({tuple(ids[i : i + size]) for i in range(max(1, len(ids) - size + 1))}) if ids else []


def words_in_order(passage: list[int], question: list[int], answer: list[int], size: int) -> float:
    """Share of the answer's words that stand in order where the question's shingles place the answer."""
    starts: dict[tuple[int, ...], list[int]] = {}
    for i in range(len(question) - size + 1):
        starts.setdefault(tuple(question[i : i + size]), []).append(i)
    ends = Counter(p - i + len(question) for p in range(len(passage)) for i in starts.get(tuple(passage[p : p + size]), ()))
    if not ends:
        return 0.0
    end = ends.most_common(1)[0][0]
    row = [0] * (len(answer) + 1)  # longest common subsequence with each start of the answer
    for word in passage[max(0, end - size) : end + len(answer) + size]:
        last = row
        row = [0]
        for n, own in enumerate(answer):
            row.append(last[n] + 1 if own == word else max(row[n], last[n + 1]))
    return row[-1] / len(answer)


def build_index(items: list[tuple[int, str]], shingle: int) -> BlockMaxIndex | None:
    """The index of the items that have words; the last sentence of an item is its answer."""
    parsed = []
    for item, text in items:
        sentences = [w for s in SENTENCE_END.split(text or "") if (w := WORD.findall(s.lower()))]
        if sentences:
            question = [w for s in sentences[:-1] or sentences for w in s]
            parsed.append((item, question, sentences[-1], [w for s in sentences for w in s]))
    if not parsed:
        return None
    parsed.sort(key=lambda p: (len(p[3]), p[0]))
    terms: dict[str, int] = {}
    for *_, words in parsed:
        for w in words:
            terms.setdefault(w, len(terms))
    found_in = Counter(terms[w] for *_, words in parsed for w in set(words))
    df = np.array([found_in[t] for t in range(len(terms))])
    rarity = np.log1p((len(parsed) - df + 0.5) / (df + 0.5))
    mean = np.mean([len(p[3]) for p in parsed])

    item_terms, item_weights, best = [], [], {}
    for n, (*_, words) in enumerate(parsed):
        counts = Counter(terms[w] for w in words)
        t, tf = np.array(list(counts)), np.array(list(counts.values()), dtype=float)
        weight = rarity[t] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * len(words) / mean))
        weight /= weight.sum()
        item_terms.append(t)
        item_weights.append(weight)
        for term, w in zip(t.tolist(), weight.tolist(), strict=True):
            best[term, n // BLOCK] = max(w, best.get((term, n // BLOCK), 0.0))
    keys = sorted(best)
    starts = np.searchsorted(np.array([t for t, _ in keys]), np.arange(len(terms) + 1))
    ids = lambda words: [terms[w] for w in words]
    return BlockMaxIndex(
        terms,
        starts,
        np.array([b for _, b in keys]),
        np.array([best[k] for k in keys]),
        [
            (np.concatenate(item_terms[n : n + BLOCK]), np.concatenate(item_weights[n : n + BLOCK]), np.cumsum([0, *map(len, item_terms[n : n + BLOCK - 1])])[: len(item_terms[n : n + BLOCK])])
            for n in range(0, len(parsed), BLOCK)
        ],
        [(item, ids(q), ids(a), [shingles(ids(x), shingle) for x in (q, a, q + a)]) for item, q, a, _ in parsed],
        len(parsed[-1][3]),
    )


def _block_bounds(index: BlockMaxIndex, half: np.ndarray, terms: np.ndarray, halves: int) -> np.ndarray:
    """Per half passage and block, the sum of the block maxima of the half's distinct terms."""
    blocks = (len(index.items) + BLOCK - 1) // BLOCK
    distinct = np.unique(half * len(index.terms) + terms)
    half, terms = np.divmod(distinct, len(index.terms))
    sizes = index.starts[terms + 1] - index.starts[terms]
    first = np.repeat(index.starts[terms] - np.cumsum(sizes) + sizes, sizes)
    postings = first + np.arange(sizes.sum())
    cells = np.repeat(half, sizes) * blocks + index.block_ids[postings]
    return np.bincount(cells, index.block_max[postings], minlength=halves * blocks).reshape(halves, blocks)


def search(index: BlockMaxIndex, text: str | None, threshold: float, overlap: float, shingle: int) -> list[tuple[int, float, float, float, int]]:
    """``(item, score, question_overlap, answer_overlap, first_word)`` of every item that a text contains.

    Passages are twice as long as the longest item and start every half
    length, so each item lies whole in some passage.
    """
    words = WORD.findall((text or "").lower())
    ids = np.array(list(map(index.terms.get, words, repeat(-1))), dtype=np.int64)
    at = np.flatnonzero(ids >= 0)
    if not len(at):
        return []
    step = index.longest
    halves = len(ids) // step + 1
    bounds = _block_bounds(index, at // step, ids[at], halves)
    bounds[:-1] += bounds[1:]  # a passage is a half and the one after it
    found: dict[int, tuple[int, float, float, float, int]] = {}
    present = np.zeros(len(index.terms) + 1, dtype=bool)
    passage = -1
    for half, block in np.argwhere(bounds >= threshold - 1e-9).tolist():
        if half != passage:
            passage, window = half, ids[half * step : (half + 2) * step]
            present[:] = False
            present[window] = True
            present[-1] = False  # words that no item has
            runs = None
        terms, weights, first = index.postings[block]
        scores = np.add.reduceat(weights * present[terms], first)
        if scores.max() < threshold:
            continue
        for n in np.flatnonzero(scores >= threshold).tolist():
            score = float(scores[n])
            if runs is None:
                listed = window.tolist()
                runs = {size: {tuple(listed[i : i + size]) for i in range(len(listed) - size + 1)} for size in range(1, shingle + 1)}
            item, question, answer, parts = index.items[block * BLOCK + n]
            q, a, whole = (sum(s in runs[len(s)] for s in part) / len(part) for part in parts)
            q = max(q, whole)
            if q >= overlap > a:
                a = words_in_order(listed, question, answer, min(shingle, len(question)))
            # An answer of one or two words is another one if a word differs.
            enough = min(overlap, 1 - 1 / len(answer)) if len(answer) > 2 else overlap
            if q >= overlap and a >= enough and (item not in found or score > found[item][1]):
                found[item] = (item, score, q, a, half * step)
    return list(found.values())


def find_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = 0.7,
    overlap: float = 0.8,
    shingle: int = 5,
) -> DataFrame:
    """One row per document and benchmark item in it: both ids, ``score``, the two overlaps and ``first_word``.

    ``first_word`` is where the passage starts, ``question_overlap`` that of the
    whole item if it is larger. Documents without a match give
    no row. Null and empty texts match nothing, on either side; a repeated
    document or item gives its rows each time; other columns are ignored.
    """
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, {item_col} {item_type}, score double, question_overlap double, answer_overlap double, first_word int"
    chars = benchmark.agg(F.sum(F.length(item_text_col))).first()[0] or 0
    slices = int(chars // INDEX_CHARS + 1)
    rows = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    found = schema.replace(f"{id_col} {id_type}", f"{id_col} string", 1)  # pandas would round large ids beside a null
    out = docs.sparkSession.createDataFrame([], schema)
    for number in range(slices):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == number)
        numbered = [tuple(r) for r in part.collect()]  # at most about INDEX_CHARS characters
        index = build_index([(n, text) for n, (_, text) in enumerate(numbered)], shingle)
        if index is None:
            continue
        shared = docs.sparkSession.sparkContext.broadcast((vars(index), [item for item, _ in numbered]))

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            state, items = shared.value
            own = BlockMaxIndex(**state)
            for batch in batches:
                hits = [
                    (doc, items[n], *rest)
                    for doc, text in zip(batch["id"], batch["text"], strict=True)
                    for n, *rest in search(own, text, threshold, overlap, shingle)
                ]
                yield pd.DataFrame(hits, columns=[id_col, item_col, "score", "question_overlap", "answer_overlap", "first_word"])

        texts = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
        out = out.union(texts.mapInPandas(run, found).withColumn(id_col, F.col(id_col).cast(id_type)))
    return out
