"""URL allow and block rules, looked up by their rarest word.

Each rule is a regular expression together with literal words that every
fitting URL must contain. The rule is indexed by the one of its words that the
fewest URLs have; a URL's words fetch the rules indexed under them, and only
those run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[^\p{L}\p{N}]+"
EVERY_URL = ""  # a word that all URLs have, for rules without one of their own


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path together; ``rank`` decides between fitting rules."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and the paths that start as given, like ``example.org/fr/``."""
    host, slash, path = site.partition("/")
    # The last word of a path that does not end there may go on in the URL.
    whole = re.split(r"[\W_]+", f"{host}{slash}{path}".lower())[:-1] if slash else re.split(r"[\W_]+", host.lower())
    pattern = rf"^(?:[^/]*\.)?{re.escape(host.lower())}(?=/|$){re.escape(slash + path)}"
    return Rule(site, verdict, pattern, tuple(w for w in whole if w), 1_000 + len(site))


def host_word_rule(word: str, verdict: str) -> Rule:
    """A rule for hosts that have ``word`` as a part between dots or hyphens."""
    return Rule(word, verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-]|/|$)", tuple(re.split(r"[\W_]+", word)), 0)


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for null URLs and those without ``://``."""
    rest = F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns(
        {"host": F.translate(host, upper, upper.lower()), "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)}
    )


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    Of several fitting rules the highest ``rank`` wins, then the first name.
    URLs without a fitting rule, null ones included, get ``default``. Every row
    is kept, repeated ones too; columns of the four names are replaced.
    """
    spark = pages.sparkSession
    split = with_host_and_path(pages.drop("host", "path", "rule", "verdict"), url_col)
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    places = split.select("host", "path").distinct()
    words = F.array_distinct(F.concat(F.split(F.lower(F.concat("host", "path")), SEPARATORS), F.array(F.lit(EVERY_URL))))
    by_word = places.select("host", "path", F.explode(words).alias("word"))

    rule_words = spark.createDataFrame([(r.name, w) for r in rules for w in r.words or (EVERY_URL,)], "name string, word string")
    seen = by_word.join(F.broadcast(rule_words.select("word").distinct()), "word").groupBy("word").count()
    common = {r["word"]: r["count"] for r in seen.collect()}  # at most one number for each word of the rules
    index = spark.createDataFrame(
        [(min(r.words or (EVERY_URL,), key=lambda w: (common.get(w, 0), w)), r.name, r.verdict, r.pattern, r.rank) for r in rules],
        "word string, rule string, verdict string, pattern string, rank int",
    )
    # The rules were given as a list, so their index is as small as that list.
    fitting = by_word.join(F.broadcast(index), "word").where(F.expr("rlike(concat(host, path), pattern)"))
    best = fitting.groupBy("host", "path").agg(F.min(F.struct(-F.col("rank"), "rule", "verdict")).alias("__best"))
    return split.join(best, ["host", "path"], "left").select(
        *[c for c in split.columns],
        F.col("__best.rule").alias("rule"),
        F.coalesce("__best.verdict", F.lit(default)).alias("verdict"),
    )
