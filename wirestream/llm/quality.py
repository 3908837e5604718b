"""Document quality from text statistics, by a regularised quadratic discriminant.

Each text becomes a dozen numbers: how long it is, how varied its words are, how
much of it is symbols, capitals or repeated sentences. Good and poor documents
each get a mean and a covariance of these; a new document's score compares its
distances to both. Poor documents differ from good ones in many ways, so the two
covariances are nothing alike, which a straight boundary could not express.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE_ENDS = re.compile(r"[.!?\n]+\s*")
STATISTICS = (
    "words", "word_length", "long_words", "short_words", "distinct_words", "symbols", "punctuation",
    "digits", "capitals", "lines", "sentence_length", "repeated_sentences",
)
KINDS = ("symbols", "punctuation", "digits", "capitals", "lines")
POOLED_DOCUMENTS = 100.0  # documents that the covariance of both classes together counts for in each
TYPICAL_WORDS = 20.0  # words of typical text that every text's statistics are mixed with
TO_DIAGONAL = 0.05  # share of the covariances between statistics that is taken off


def _byte_kinds() -> np.ndarray:
    """The position in ``KINDS`` of every byte, or their number for other bytes."""
    kinds = np.full(256, len(KINDS))
    for i, chars in enumerate((b"#$%&*+/<=>@[\\]^_`{|}~", b".,;:!?'\"()-", b"0123456789", bytes(range(65, 91)), b"\n")):
        kinds[list(chars)] = i
    return kinds


BYTE_KINDS = _byte_kinds()


def _share(part: float, whole: float) -> float:
    """The log odds of a share, finite for none and all."""
    return float(np.log((part + 0.5) / (max(whole - part, 0) + 0.5)))


def statistics(text: str | None) -> list[float]:
    """``STATISTICS`` of a whole text, each on a scale where its values spread evenly."""
    data = (text or "").encode()
    words = data.split()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    kinds = np.bincount(BYTE_KINDS[np.frombuffer(data, np.uint8)], minlength=len(KINDS) + 1)
    sentences = [s for s in SENTENCE_ENDS.split(text or "") if s]
    n, size = len(words), int(lengths.sum())
    return [
        np.log1p(n),
        np.log1p(size / max(n, 1)),
        _share(int((lengths > 9).sum()), n),
        _share(int((lengths < 4).sum()), n),
        np.log1p(len(set(words))) / np.log1p(max(n, 1)),
        *[_share(int(k), size) for k in kinds[: len(KINDS)]],
        np.log1p(n / max(len(sentences), 1)),
        _share(len(sentences) - len(set(sentences)), len(sentences)),
    ]


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``statistics`` in place of the text."""

    @F.pandas_udf("array<double>")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([statistics(t) for t in texts], dtype=object)

    kept = [c for c in docs.columns if c not in (text_col, "statistics")]
    return docs.select(*kept, of_texts(text_col).alias("statistics"))


def _settled(measured: DataFrame, typical: list[float]) -> DataFrame:
    """Draw the statistics of short texts, which chance decides, to the ``typical`` ones."""
    n = F.expm1(F.get("statistics", F.lit(0)))
    own = n / (n + TYPICAL_WORDS)
    drawn = F.transform(F.arrays_zip(F.col("statistics").alias("x"), F.array(*map(F.lit, typical)).alias("m")), lambda s: s["m"] + own * (s["x"] - s["m"]))
    return measured.withColumn("statistics", drawn)


@dataclass
class QualityModel:
    """``typical`` statistics, and for poor and good documents (in this order) their mean, the inverse Cholesky factor of their covariance, and a constant."""

    typical: list[float]
    means: np.ndarray
    whitening: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """How likely each row of statistics is that of a good document."""
        apart = np.einsum("kij,knj->kni", self.whitening, x[None] - self.means[:, None])
        density = self.constants[:, None] - 0.5 * (apart**2).sum(axis=2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def train(measured: DataFrame, label_col: str = "quality") -> QualityModel:
    """Fit a model to all rows of ``measure`` that have a label (above 0: good).

    Only sums over the rows of each class reach the driver. A class without
    rows is taken to look like the other one.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    x = [F.get("statistics", F.lit(i)) for i in range(size)]
    labelled = measured.where(F.col(label_col).isNotNull())
    typical = list(labelled.agg(*[F.coalesce(F.avg(v), F.lit(0.0)) for v in x]).first())
    sums = _settled(labelled, typical).groupBy((F.col(label_col) > 0).cast("int").alias("good")).agg(
        F.count("*"), F.array(*[F.sum(v) for v in x]), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs])
    )
    n, total, square = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for good, count, first, second in sums.collect():
        n[good], total[good] = count, first
        for (i, j), value in zip(pairs, second, strict=True):
            square[good, i, j] = square[good, j, i] = value

    means = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], total.sum(axis=0) / max(n.sum(), 1))
    scatter = square - n[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(axis=0) / max(n.sum(), 1)
    whitening, constants = [], []
    for k in range(2):
        covariance = (scatter[k] + POOLED_DOCUMENTS * pooled) / (n[k] + POOLED_DOCUMENTS)
        covariance += TO_DIAGONAL * (np.diag(np.diag(covariance)) - covariance) + 1e-3 * np.eye(size)
        factor = np.linalg.cholesky(covariance)
        whitening.append(np.linalg.inv(factor))
        constants.append(np.log((n[k] + 1) / (n.sum() + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(typical, means, np.array(whitening), np.array(constants))


def score(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Rows of ``measure`` with ``score`` (0 to 1, higher for better documents) in place of ``statistics``.

    Null texts count as empty ones, which have a score like any other text.
    Every row is kept; a column named ``score`` is replaced.
    """
    shared = measured.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def judge(rows: pd.Series) -> pd.Series:
        return pd.Series(QualityModel(**shared.value).scores(np.stack(rows.to_numpy()))) if len(rows) else pd.Series([], dtype=float)

    return _settled(measured, model.typical).select(*[c for c in measured.columns if c not in ("score", "statistics")], judge("statistics").alias("score"))
