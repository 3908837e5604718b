"""Language identification: known words first, shorter and shorter character n-grams for the rest.

The model holds, for each language, log frequencies of its commonest words and
of character n-grams of those words. A known word scores by its own frequency;
an unknown one backs off to its longest n-grams that the model has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirestream.llm.storage import Workspace
from wirestream.llm.words import LETTERS, WordRows, bounded_sample_per_label

UNDETERMINED = "und"
LONGEST_GRAM = 5
EDGE = "_"  # marks where a word begins and ends
SMOOTHING = 0.5


@dataclass
class LanguageModel:
    """Per-language log frequencies, each row centred so that only differences between languages count."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def back_off(self, word: str) -> np.ndarray:
        marked = f"{EDGE}{word}{EDGE}"
        for n in range(min(LONGEST_GRAM, len(marked)), 0, -1):
            found = [i for k in range(len(marked) - n + 1) if (i := self.grams.get(marked[k : k + n])) is not None]
            if found:
                return self.gram_scores[found].mean(axis=0)
        return np.zeros(len(self.languages))


def _score_table(counts: pd.DataFrame, key: str, languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    wide = counts.pivot_table(index=key, columns="lang", values="n", aggfunc="sum", fill_value=0)
    wide = wide.reindex(columns=languages, fill_value=0) + SMOOTHING
    logs = np.log((wide / wide.sum(axis=0)).to_numpy(dtype=float))
    return {k: i for i, k in enumerate(wide.index)}, logs - logs.mean(axis=1, keepdims=True)


def train(
    labelled: DataFrame,
    work: Workspace,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_documents: int = 10_000,
    max_words: int = 20_000,
    max_grams: int = 20_000,
) -> LanguageModel:
    """Fit a model on about ``max_documents`` labelled rows at most, an equal share for each language.

    ``max_words`` and ``max_grams`` bound what is kept for each language (the
    grams for each length too), and with it the model's size. Rows with a null
    text or language teach nothing; no labelled rows give a model without
    languages.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sample = bounded_sample_per_label(usable, id_col, lang_col, max_documents, work)
    tokens = F.explode(F.regexp_extract_all(F.lower(text_col), F.lit(r"(\p{L}+)"), 1))
    counts = sample.select(F.col(lang_col).alias("lang"), tokens.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    commonest = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    words = counts.withColumn("place", F.row_number().over(commonest)).where(F.col("place") <= max_words)
    words = work.save(words.select("lang", "word", "n"), "words")

    marked = words.select("lang", "n", F.concat(F.lit(EDGE), "word", F.lit(EDGE)).alias("word"))
    sizes = marked.withColumn("size", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length("word")))))
    starts = sizes.withColumn("at", F.explode(F.expr("sequence(1, length(word) - size + 1)")))
    grams = starts.groupBy("lang", "size", F.expr("substring(word, at, size)").alias("gram")).agg(F.sum("n").alias("n"))
    commonest = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "gram")
    grams = grams.withColumn("place", F.row_number().over(commonest)).where(F.col("place") <= max_grams)

    word_rows, gram_rows = words.toPandas(), grams.select("lang", "gram", "n").toPandas()
    languages = sorted(word_rows["lang"].unique())
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0)), {}, np.zeros((0, 0)))
    return LanguageModel(languages, *_score_table(word_rows, "word", languages), *_score_table(gram_rows, "gram", languages))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its probability among the model's languages.

    The whole text is read. A null text or one without letters gives ``und``
    with score 0, as does a model without languages; equal scores go to the
    language first in the alphabet. Columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = LanguageModel(**shared.value)
        rows = WordRows(m.words, m.word_scores, m.back_off)
        for texts in batches:
            out = []
            for text in texts:
                words = LETTERS.findall((text or "").lower())
                # Fractions and raised digits match like letters.
                if not m.languages or not any(c.isalpha() for w in words for c in w):
                    out.append((UNDETERMINED, 0.0))
                    continue
                total = rows.rows(words).sum(axis=0)
                odds = np.exp(total - total.max())
                out.append((m.languages[int(odds.argmax())], float(odds.max() / odds.sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    judged = docs.withColumn("__language", predict(F.col(text_col)))
    kept = [judged[c] for c in docs.columns if c not in ("lang_pred", "score")]
    return judged.select(*kept, "__language.lang_pred", "__language.score")
