"""Word values looked up by text, with values of new words computed once per worker."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestream.llm.storage import Workspace

# A run of letters of any script.
LETTERS = re.compile(r"[^\W\d_]+")

# New words remembered between documents before a worker starts afresh.
REMEMBERED = 300_000


class WordRows(dict):
    """Maps a word to its row in ``table``; rows of unknown words are made on demand."""

    def __init__(self, known: dict[str, int], table: np.ndarray, make: Callable[[str], np.ndarray]):
        super().__init__(known)
        self.known, self.make = known, make
        self.table, self.used = table, len(table)

    def __missing__(self, word: str) -> int:
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table, shape=(self.used + 1024, *self.table.shape[1:]))])
        self.table[self.used] = self.make(word)
        self[word] = self.used
        self.used += 1
        return self[word]

    def rows(self, words: list[str]) -> np.ndarray:
        """The value of every word, in order."""
        if len(self) > len(self.known) + REMEMBERED:
            self.clear()
            self.update(self.known)
            self.used = len(self.known)
        index = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        return self.table[index]


def bounded_sample(rows: DataFrame, id_col: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of their id, so the choice is repeatable."""
    keep = min(1.0, max_rows / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) < int(keep * 1_000_000))


def bounded_sample_per_label(rows: DataFrame, id_col: str, label_col: str, max_rows: int, work: Workspace) -> DataFrame:
    """Like ``bounded_sample``, with an equal share of ``max_rows`` for every label.

    A label with fewer rows than its share keeps them all, so a rare one never
    drops out as the table grows. Rows without a label are left out.
    """
    counts = rows.where(F.col(label_col).isNotNull()).groupBy(F.col(label_col).alias("__label")).agg(F.count("*").alias("__of_label"))
    # Written first, so that Spark knows its size when it plans the join.
    counts = work.save(counts, "labels")
    share = max_rows / max(1, counts.count())
    chance = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) / 1_000_000
    kept = rows.join(counts, F.col(label_col) == F.col("__label")).where(chance * F.col("__of_label") < share)
    return kept.drop("__label", "__of_label")
