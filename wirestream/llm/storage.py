"""Intermediate tables in the shared work folder.

A written table cuts lineage: a lost executor re-reads files instead of
recomputing the plan, and values that depend on how rows were dealt to tasks
(such as ranks within a task) stay fixed from then on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirestream.session import work_root


class Workspace:
    """A fresh folder under the session's shared checkpoint folder for one run's tables."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.root = work_root(spark, prefix)
        self._written = 0

    def path(self, name: str) -> str:
        self._written += 1
        return f"{self.root}/{self._written:03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return the table read back."""
        path = self.path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
