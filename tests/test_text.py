"""Hand-worked cases for tokens, keywords and breaking markers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wirestream.functions.text import breaking_marker, headline_tokens, is_breaking
from wirestream.operators.keywords import keyword_occurrences

# Effective stopwords of the feed: the fixed list, with one word repeated.
STOPWORDS = [
    "the", "a", "an", "and", "or", "of", "to", "in", "for", "on", "at", "by", "with", "as", "is",
    "are", "was", "were", "be", "been", "being", "this", "that", "these", "those", "it", "its",
    "from", "but", "not", "new", "says", "new", "after", "over", "into", "about", "up", "down",
    "breaking", "urgent", "developing", "exclusive",
]

CASES = [
    ("BREAKING: Port reopens after storm", ["port", "reopens", "storm"], True),
    ("urgently needed: tax, tax, TAX", ["urgently", "needed", "tax", "tax", "tax"], True),
    ("Developing nations don't agree", ["nations", "don", "agree"], True),
    (" URGENT: ferry late", ["ferry", "late"], False),
    ("Not breaking: AI café opens 24/7", ["caf", "opens"], False),
    ("COVID-19 null result", ["covid", "null", "result"], False),
    ("", [], False),
    (None, [], False),
    ("\tEXCLUSIVE tab first", ["tab", "first"], False),
    ("exclusiveness matters", ["exclusiveness", "matters"], True),
    ("Mid-line BREAKING: marker", ["mid", "line", "marker"], False),
]


@pytest.fixture(scope="module")
def headlines(spark):
    rows = [(str(i), h) for i, (h, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "id string, headline string")


def test_keywords_per_headline(spark, headlines):
    stop = spark.createDataFrame([(w,) for w in STOPWORDS], "word string")
    got = keyword_occurrences(headlines, stop, keep=["id"]).groupBy("id").agg(F.collect_list("word").alias("w"))
    by_id = {r["id"]: sorted(r["w"]) for r in got.collect()}
    for i, (_, want, _) in enumerate(CASES):
        assert by_id.get(str(i), []) == sorted(want), CASES[i][0]


def test_breaking_predicate(headlines):
    got = {r["id"]: r["b"] for r in headlines.select("id", is_breaking("headline").alias("b")).collect()}
    for i, (_, _, want) in enumerate(CASES):
        assert got[str(i)] is want, CASES[i][0]


def test_marker_is_upper_case_word(spark):
    df = spark.createDataFrame([("uRgEnT now",), ("Breakingly",), ("nothing",)], "headline string")
    got = [r[0] for r in df.select(breaking_marker("headline")).collect()]
    assert got == ["URGENT", "BREAKING", None]


def test_tokens_ignore_case_and_non_ascii_letters(spark):
    # Made-up headlines for the test; the dotted capital I lower-cases to i plus a combining dot.
    df = spark.createDataFrame([("İstanbul ŒUVRE naïve",), ("İSTANBUL œuvre NAÏVE",)], "h string")
    got = [r[0] for r in df.select(headline_tokens("h")).collect()]
    assert got[0] == got[1] == ["i", "stanbul", "uvre", "na", "ve"]


def test_long_headline_is_tokenised_whole(spark):
    text = " ".join(["alpha"] * 5000 + ["omega"])
    df = spark.createDataFrame([(text,)], "h string")
    toks = df.select(F.explode(headline_tokens("h")).alias("w")).groupBy("w").count()
    assert {r["w"]: r["count"] for r in toks.collect()} == {"alpha": 5000, "omega": 1}
