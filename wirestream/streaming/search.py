"""Phrase search over all headlines through a word index that grows with the feed."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestream.functions.text import headline_tokens
from wirestream.sinks.snapshots import append_batch
from wirestream.sources.feed import read_feed
from wirestream.sources.snapshots import read_if_present
from wirestream.streaming import queries as Q

FOUND_SCHEMA = "phrase string, file_name string, id string, headline string, n_matches long"


class HeadlineIndex:
    """Headlines, and the place of every word in them.

    Each micro-batch adds a part of its own to both tables; a replayed batch
    replaces its part. Word places are split into ``buckets`` folders by the
    word's hash, so that a search opens only those of its own words. The number
    of buckets must stay the same for the life of an index.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.headlines, self.places = (f"{root.rstrip('/')}/{part}" for part in ("headlines", "places"))
        self.buckets = buckets

    def _bucket(self, word: Column) -> Column:
        return F.pmod(F.xxhash64(word), F.lit(self.buckets)).cast("int")

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Index the headlines of one micro-batch."""
        rows = records.where("headline is not null").select("file_name", "id", "headline")
        append_batch(rows.withColumn("row", F.monotonically_increasing_id()), self.headlines, batch_id)
        # Read back, so that both tables hold the same row numbers.
        written = read_if_present(self.spark, self.headlines)
        if written is None:
            return
        words = written.where(F.col("batch_id") == batch_id).select("batch_id", "row", F.posexplode(headline_tokens("headline")).alias("place", "word"))
        # Rebalancing gives small buckets one file and splits large ones.
        split = words.withColumn("bucket", self._bucket(F.col("word"))).hint("rebalance", "bucket").sortWithinPartitions("bucket", "word")
        split.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", "bucket").parquet(self.places)

    def search(self, phrases: Sequence[str]) -> DataFrame:
        """One row per phrase and headline that holds its words in a row: ``FOUND_SCHEMA``.

        ``n_matches`` counts the words at which a match starts; matches may overlap.
        Phrases without words match nothing.
        """
        said = {p: re.findall("[a-z]+", p.lower()) for p in phrases}
        wanted = [(p, len(words), i, word) for p, words in said.items() for i, word in enumerate(words)]
        places = read_if_present(self.spark, self.places)
        if places is None or not wanted:
            return self.spark.createDataFrame([], FOUND_SCHEMA)
        words = sorted({w for *_, w in wanted})
        own = places.where(F.col("bucket").isin([self._bucket(F.lit(w)) for w in words]) & F.col("word").isin(words))
        asked = F.broadcast(self.spark.createDataFrame(wanted, "phrase string, n_words int, nth int, word string"))
        starts = own.join(asked, "word").groupBy("phrase", "n_words", "batch_id", "row", (F.col("place") - F.col("nth")).alias("start"))
        whole = starts.agg(F.count("*").alias("n")).where("n = n_words")
        matches = whole.groupBy("phrase", "batch_id", "row").agg(F.count("*").alias("n_matches"))
        found = self.spark.read.parquet(self.headlines).join(matches, ["batch_id", "row"])
        return found.select("phrase", "file_name", "id", "headline", "n_matches")


def search_feed(spark, folder, phrases, out, ck, arrivals=None, max_files_per_trigger=None) -> DataFrame:
    """Add the feed's new files to the index under ``out``, then search all headlines for ``phrases``."""
    index = HeadlineIndex(spark, out)
    records = read_feed(spark, folder, stream=True, max_files_per_trigger=max_files_per_trigger, arrivals=arrivals)
    Q.await_all([Q.start_query(records, "headline_index", ck, index.add, "append")])
    return index.search(phrases)
