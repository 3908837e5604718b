"""A persisted keyed count table, merged with every micro-batch's counts.

``MergedCounts`` is a ``foreachBatch`` sink: each batch's counts (computed
statelessly from the batch) are merged into the table with a full outer
join on the key -- known keys are updated, new keys inserted, none
duplicated -- and the result is written as a new version. A small commit log
records which batch each version applied; a batch at or below the last
committed id is a replay and is skipped, so every batch is applied once.

Versions alternate between two slots: the merge reads the committed slot and
writes the other, so storage stays at two copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestream.sinks.snapshots import append_batch
from wirestream.sources.snapshots import read_if_present


class MergedCounts:
    """Keyed all-time counts maintained by merging per-batch counts."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        batch_counts: Callable[[DataFrame], DataFrame],
        key: str = "word",
        value: str = "freq",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batch_counts = batch_counts
        self.key = key
        self.value = value
        self._last = None  # (batch_id, slot, n_commits)
        self._restore()

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def slot_path(self, slot: int) -> str:
        return f"{self.root}/slot={slot}"

    def _restore(self) -> None:
        log = read_if_present(self.spark, self.commits_path)
        if log is None:
            return
        top = log.orderBy(F.col("batch_id").desc()).limit(1).collect()
        if top:
            self._last = (top[0]["batch_id"], top[0]["slot"], log.count())

    def table(self) -> DataFrame:
        """The current table: ``<key>, <value>``."""
        if self._last is None:
            return self.spark.createDataFrame([], f"{self.key} string, {self.value} long")
        return self.spark.read.parquet(self.slot_path(self._last[1]))

    def handle(self, df: DataFrame, batch_id: int) -> None:
        if self._last is not None and batch_id <= self._last[0]:
            return
        delta = self.batch_counts(df).select(self.key, F.col(self.value).alias("__d"))
        base = self.table().select(self.key, F.col(self.value).alias("__b"))
        merged = base.join(delta, self.key, "full_outer").select(
            self.key,
            (F.coalesce("__b", F.lit(0)) + F.coalesce("__d", F.lit(0))).cast("long").alias(self.value),
        )
        n_commits = self._last[2] if self._last is not None else 0
        slot = n_commits % 2
        merged.write.mode("overwrite").parquet(self.slot_path(slot))
        commit = self.spark.createDataFrame([(slot,)], "slot int")
        append_batch(commit, self.commits_path, batch_id)
        self._last = (batch_id, slot, n_commits + 1)
