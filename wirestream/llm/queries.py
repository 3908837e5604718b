"""Each operator applied to its whole table, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirestream.llm import (
    collocations,
    decontamination,
    embeddings,
    language,
    licenses,
    line_dedup,
    manifest,
    packing,
    quality,
    simhash,
    toxicity,
    url_rules,
)
from wirestream.llm.storage import Workspace

SEQUENCE_TOKENS = 2048

SITE_RULES = [
    url_rules.site_rule("net/", "block"),
    url_rules.site_rule("example.net/en/", "allow"),
    url_rules.site_rule("example.com/de/", "block"),
    url_rules.site_rule("org/fr/", "allow"),
]
UNWANTED_HOSTS = [url_rules.host_word_rule(w, "block") for w in ("adult", "casino", "pills", "porn", "spam", "viagra")]


def default_tokenizer() -> str:
    """The byte-level BPE tokenizer file in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the rows that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token sequences of at most 2048 tokens that hold every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return packing.pack_documents(docs, Workspace(spark, "packing"), default_tokenizer(), SEQUENCE_TOKENS)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the rows that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = language.train(docs.where(~held_out()), Workspace(spark, "language"))
    return language.identify(docs.drop("lang"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out()).select("doc_id", "toxic")
    model = toxicity.train(docs.join(labels, "doc_id"), Workspace(spark, "toxicity"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 4 bits, over 4-word shingles."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return simhash.simhash_components(docs, Workspace(spark, "simhash"), shingle=4, max_bits=4)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by site rules, then by words that mark unwanted hosts."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    judged = url_rules.judge_urls(pages, [*SITE_RULES, *UNWANTED_HOSTS])
    by_site = F.when(F.col("rule").isin([r.name for r in SITE_RULES]), F.col("rule"))
    return judged.select("page_id", "host", "path", by_site.alias("rule"), "verdict")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that documents name: exact phrases, and longer notices that may differ in a few words."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = licenses.scan_licenses(docs, [*licenses.PHRASES, *licenses.NOTICES])
    phrases = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(phrases, lambda s: s["first_word"].cast("bigint"))
    names = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(phrases).alias("base_labels"),
        names(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["overlap"])), F.lit(0.0)).alias("score"),
        "spans",
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without later copies of passages of 50 words or more."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, Workspace(spark, "lines"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the items."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return decontamination.find_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more; the smallest id of each is kept."""
    found = embeddings.near_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"), Workspace(spark, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labels that are not held out."""
    work = Workspace(spark, "quality")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out()).select("doc_id", "quality")
    measured = work.save(quality.measure(docs), "measured")
    scored = quality.score(measured, quality.train(measured.join(labels, "doc_id")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words."""
    return collocations.collocations(spark.read.parquet(f"{root}/documents.parquet"), Workspace(spark, "collocations"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle tree over all documents, checked against a copy in which every seventh length is one too high."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    copy = [F.when(altered, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else F.col(c) for c in columns]
    leaf = manifest.row_digest([F.col(c) for c in columns])
    claim = F.when(altered, manifest.row_digest(copy)).otherwise(leaf)
    return manifest.prove(docs.select("doc_id", "lang", leaf.alias("leaf"), claim.alias("claim")), Workspace(spark, "manifest"))
