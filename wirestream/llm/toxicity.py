"""Toxicity of documents, learned from document labels and traced to sentences.

Multiple-instance learning: a document is toxic if at least one sentence is.
Each sentence gets a probability from the words in it, a document the noisy-or
of its sentences, and the word weights are fitted so that the documents' values
match their labels. No sentence was ever labelled, yet the fitted weights point
at the sentences that make a document toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirestream.llm.storage import Workspace
from wirestream.llm.words import WordRows, bounded_sample

# A word, or the end of a sentence.
TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]+")
PREFIXES = range(3, 8)  # lengths of word beginnings used beside whole words
FEWEST_DOCUMENTS = 5  # documents a feature must occur in
LEAST_EVIDENCE = 3.0  # standard errors by which its log odds must point to toxic documents
STEPS, RATE = 400, 0.05
SPREAD = 3.0  # standard deviation expected of the weights, which holds back rare features


def features(word: str) -> list[str]:
    """The word itself and its beginnings (written with a final ``*``)."""
    return [word, *(f"{word[:n]}*" for n in PREFIXES if n <= len(word))]


def _beginnings(words: str, n: int) -> Column:
    """The same beginnings of ``n`` letters for an array column of words."""
    return F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))


@dataclass
class ToxicityModel:
    """``weights`` by feature, and the log odds of a sentence without any."""

    weights: dict[str, float]
    base: float

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))


def _instances(sample: DataFrame, known: dict[str, int]) -> pd.DataFrame:
    """Per document its label, sentence count, and a row per (sentence, feature) found."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, label in zip(batch["text"], batch["label"], strict=True):
                sentence, at, ids = 0, [], []
                for token in TOKEN.findall((text or "").lower()):
                    if not token[0].isalpha():
                        sentence += 1
                        continue
                    for f in features(token):
                        if (i := known.get(f)) is not None:
                            at.append(sentence)
                            ids.append(i)
                out.append((int(label), sentence + 1, at, ids))
            yield pd.DataFrame(out, columns=["label", "sentences", "at", "ids"])

    return sample.mapInPandas(run, "label int, sentences int, at array<int>, ids array<int>").toPandas()


def _fit(rows: pd.DataFrame, n_features: int) -> tuple[np.ndarray, float]:
    """Gradient ascent on the likelihood of the document labels under noisy-or."""
    y = rows["label"].to_numpy(dtype=float)
    docs = np.repeat(np.arange(len(rows)), rows["ids"].str.len())
    ids = np.concatenate([*rows["ids"], np.zeros(0)]).astype(np.int64)
    at = np.concatenate([*rows["at"], np.zeros(0)]).astype(np.int64)
    # Sentences that hold some feature, numbered; the others all have the base odds.
    keys, sentence = np.unique(docs << 32 | at, return_inverse=True)
    owner = keys >> 32
    plain = rows["sentences"].to_numpy(dtype=float) - np.bincount(owner, minlength=len(rows))

    w, base = np.zeros(n_features), -6.0
    m1, m2 = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, STEPS + 1):
        z = base + np.bincount(sentence, w[ids], minlength=len(keys))
        p, p0 = 1 / (1 + np.exp(-z)), 1 / (1 + np.exp(-base))
        clean = np.bincount(owner, np.logaddexp(0, z), minlength=len(rows)) + plain * np.logaddexp(0, base)
        toxic = np.clip(-np.expm1(-clean), 1e-9, 1)
        pull = y * (1 - toxic) / toxic - (1 - y)  # change of the log likelihood with -log P(clean)
        by_sentence = pull[owner] * p
        grad = np.append(np.bincount(ids, by_sentence[sentence], minlength=n_features), by_sentence.sum() + (pull * plain).sum() * p0)
        grad = (grad - np.append(w, 0) / SPREAD**2) / len(rows)
        m1, m2 = 0.9 * m1 + 0.1 * grad, 0.99 * m2 + 0.01 * grad**2
        move = RATE * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.99**step)) + 1e-8)
        w, base = w + move[:-1], float(np.clip(base + move[-1], -12, 0))
    return w, base


def train(
    labelled: DataFrame,
    work: Workspace,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_documents: int = 10_000,
    max_features: int = 3_000,
) -> ToxicityModel:
    """Fit a model on about ``max_documents`` labelled documents at most.

    ``max_features`` bounds the words and word beginnings it weighs. Rows with
    a null label are left out and null texts count as empty; without both kinds
    of label the model finds nothing toxic.
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    sample = bounded_sample(rows, id_col, max_documents).select(
        F.col(text_col).alias("text"), (F.col(label_col) > 0).cast("int").alias("label")
    )
    sample = work.save(sample, "labelled")
    total = sample.agg(F.count("*").alias("n"), F.sum("label").alias("toxic")).first()
    if not total.toxic or total.toxic == total.n:
        return ToxicityModel({}, -12.0)

    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    begins = [_beginnings("words", n) for n in PREFIXES]
    found = sample.select("label", words.alias("words")).select(
        "label", F.explode(F.array_distinct(F.concat("words", *begins))).alias("feature")
    )
    counts = found.groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("t")).where(F.col("n") >= FEWEST_DOCUMENTS)
    t, c = F.col("t") + 0.5, F.col("n") - F.col("t") + 0.5
    odds = F.log(t / (total.toxic + 1 - t)) - F.log(c / (total.n - total.toxic + 1 - c))
    scored = counts.select("feature", (odds / F.sqrt(1 / t + 1 / c)).alias("evidence")).where(F.col("evidence") >= LEAST_EVIDENCE)
    chosen = [r.feature for r in scored.orderBy(F.desc("evidence"), "feature").limit(max_features).collect()]
    weights, base = _fit(_instances(sample, {f: i for i, f in enumerate(chosen)}), len(chosen))
    return ToxicityModel(dict(zip(chosen, weights.tolist(), strict=True)), base)


def _sentence_odds(tokens: list[str], weights: WordRows) -> np.ndarray:
    """Summed word weights of each sentence; a sentence end has the value NaN in ``weights``."""
    values = weights.rows(tokens)
    ends = np.isnan(values)
    return np.bincount(np.cumsum(ends), np.where(ends, 0.0, values))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", offending: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``sentences``.

    ``sentences`` lists, in order, the numbers (from 0) of the sentences whose
    own probability is at least ``offending``; sentences end at ``.``, ``!``,
    ``?`` or a line break. The whole text is read; null and empty texts have
    the score of one empty sentence. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("score double, sentences array<int>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = ToxicityModel(**shared.value)
        def value(token: str) -> float:
            return m.word_weight(token) if token[0].isalpha() else np.nan

        weights = WordRows({}, np.zeros(0), value)
        for texts in batches:
            out = []
            for text in texts:
                tokens = TOKEN.findall((text or "").lower())
                z = m.base + (_sentence_odds(tokens, weights) if tokens else np.zeros(1))
                p = 1 / (1 + np.exp(-z))
                out.append((float(-np.expm1(-np.logaddexp(0, z).sum())), np.flatnonzero(p >= offending).tolist()))
            yield pd.DataFrame(out, columns=["score", "sentences"])

    judged = docs.withColumn("__toxicity", judge(F.col(text_col)))
    kept = [judged[c] for c in docs.columns if c not in ("score", "sentences")]
    return judged.select(*kept, "__toxicity.score", "__toxicity.sentences")
