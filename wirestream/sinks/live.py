"""Live tables: a streaming result published under a SQL name.

Each micro-batch writes the full result into one of two slots
(``<root>/slot=0`` and ``slot=1``, alternating) and repoints a temporary view
at it. Readers always see a complete table, the result never has to fit in
driver memory (unlike the memory sink), and storage stays at two copies
however long the stream runs. Each slot records the batch that wrote it, so
a restarted job finds the latest one; a replayed batch writes the same
result again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wirestream.sources.snapshots import is_missing

VERSION_COLUMN = "__version"


class LiveTable:
    """A named table that a streaming query republishes every batch."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self._latest: tuple[int, int] | None = None  # (slot, version)
        self._restored = False
        self._schema: StructType | None = None

    def slot_path(self, slot: int) -> str:
        return f"{self.root}/slot={slot}"

    def _restore(self) -> None:
        """Find which slot holds the newest version (after a restart)."""
        self._restored = True
        for slot in (0, 1):
            try:
                version = self.spark.read.parquet(self.slot_path(slot)).agg(F.max(VERSION_COLUMN)).first()[0]
            except AnalysisException as err:
                if is_missing(err):
                    continue
                raise
            if version is not None and (self._latest is None or version > self._latest[1]):
                self._latest = (slot, version)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the result of ``batch_id`` and point the view ``name`` at it.

        The write goes to the slot not holding the latest version, so readers
        of the current version (and a ``df`` computed from it) are never
        overwritten underneath.
        """
        if not self._restored:
            self._restore()
        slot = 0 if self._latest is None else 1 - self._latest[0]
        path = self.slot_path(slot)
        df.withColumn(VERSION_COLUMN, F.lit(int(batch_id)).cast("long")).write.mode("overwrite").parquet(path)
        self._latest = (slot, int(batch_id))
        # The schema is known, so reading needs no look into the files.
        self._schema = StructType([*df.schema.fields, StructField(VERSION_COLUMN, LongType())])
        self.latest().createOrReplaceTempView(self.name)

    def latest(self) -> DataFrame | None:
        """The most recently published result (also after a restart), or None."""
        if not self._restored:
            self._restore()
        if self._latest is None:
            return None
        reader = self.spark.read if self._schema is None else self.spark.read.schema(self._schema)
        return reader.parquet(self.slot_path(self._latest[0])).drop(VERSION_COLUMN)


class StateTable:
    """A streaming aggregation's state, read in place as a table under a SQL name.

    Spark's state data source reads the keyed state a checkpointed
    aggregation keeps, so the full running table is available without the
    query re-emitting it every batch. Columns are the grouping keys and the
    aggregate values, flattened. The view shows the latest committed batch:
    while a query runs it trails the batch in progress by one.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        checkpoint: str,
        rename: dict[str, str] | None = None,
        parts: Sequence[str] = ("key.*", "value.*"),
    ):
        self.spark = spark
        self.name = name
        self.checkpoint = checkpoint
        self.rename = dict(rename or {})
        self.parts = parts

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The state after ``batch_id`` (default: the latest committed batch)."""
        # Loading state needs the session's state-store coordinator, which the
        # streaming query manager starts; a session that has not run a query
        # yet starts it here.
        self.spark.streams.active
        reader = self.spark.read.format("statestore")
        if batch_id is not None:
            reader = reader.option("batchId", int(batch_id))
        state = reader.load(self.checkpoint).select(*self.parts)
        for old, new in self.rename.items():
            state = state.withColumnRenamed(old, new)
        return state

    def register(self, batch_id: int | None = None) -> DataFrame | None:
        """Point the view at the state (latest committed by default); None before any commit."""
        try:
            df = self.read(batch_id)
        except SparkRuntimeException as err:
            if "STDS_COMMITTED_BATCH_UNAVAILABLE" in str(err):
                return None
            raise
        df.createOrReplaceTempView(self.name)
        return df
