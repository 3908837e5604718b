"""From raw documents to packed training sequences, one written table per stage.

Every stage takes ``(spark, docs, root)``: the documents its predecessor kept,
and the folder that holds the other tables. All but the last return documents
with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestream.llm import decontamination, language, line_dedup, packing, simhash
from wirestream.llm.queries import SEQUENCE_TOKENS, default_tokenizer
from wirestream.llm.storage import Workspace

ASIDE = "__own_"


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """Rename all columns but those ``used``, so that a stage's own columns cannot replace them."""
    return docs.withColumnsRenamed({c: f"{ASIDE}{c}" for c in docs.columns if c not in used})


def numbered(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """The documents with a number of their own for each row, written so that it stays the same."""
    return Workspace(spark, name).save(docs.withColumn(f"{ASIDE}row", F.monotonically_increasing_id()), "numbered")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text has no language: those without letters."""
    model = language.train(docs, Workspace(spark, "language"))
    judged = language.identify(set_aside(docs, "text"), model).where(F.col("lang_pred") != language.UNDETERMINED)
    return judged.select(*[F.col(c if c == "text" else f"{ASIDE}{c}").alias(c) for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take later copies of passages out of the texts; drop documents that had nothing else."""
    cut = line_dedup.drop_repeated_lines(set_aside(docs, "doc_id", "text"), Workspace(spark, "lines"))
    kept = cut.where((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.size("removed") == 0, F.col(f"{ASIDE}n_chars")).otherwise(F.length("text").cast("bigint"))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": length}
    return kept.select(*[columns.get(c, F.col(f"{ASIDE}{c}")).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    rows, row = numbered(spark, docs, "near-copies"), f"{ASIDE}row"
    groups = simhash.simhash_components(rows, Workspace(spark, "simhash"), id_col=row, shingle=4, max_bits=4)
    return rows.join(groups.where(F.col("component_id") != F.col(row)).select(row), row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows, row = numbered(spark, docs, "leaks"), f"{ASIDE}row"
    leaks = decontamination.find_contaminated(rows, spark.read.parquet(f"{root}/benchmark.parquet"), id_col=row)
    return rows.join(leaks.select(row).distinct(), row, "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, Workspace(spark, "packing"), default_tokenizer(), SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table in ``root``."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, root), name)
    return docs
