"""Lexicon tone score of a headline, as a Spark expression.

Each keyword-like token found in the lexicon adds its weight (+1 for words of
a positive tone, -1 for a negative one). The score is the sum; the tone is
``positive``, ``negative`` or ``neutral`` by its sign. The lexicon is a small
literal map, so the lookup stays inside generated code: no join, no shuffle,
no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from wirestream.functions.text import headline_tokens

# Headline words of a clearly positive tone (weight +1).
POSITIVE_WORDS = (
    "achieves", "agree", "agreement", "approves", "boost", "boosts", "breakthrough",
    "celebrates", "champion", "gains", "growth", "launches", "opens", "praise",
    "praises", "rally", "recovers", "recovery", "record", "reopens", "rescue",
    "rises", "secures", "soars", "success", "surge", "title", "unveils", "victory",
    "win", "wins",
)

# Headline words of a clearly negative tone (weight -1).
NEGATIVE_WORDS = (
    "attack", "blocks", "collapse", "crash", "crisis", "criticizes", "cuts",
    "delays", "denies", "disaster", "downturn", "drops", "fails", "falls", "fire",
    "flood", "halts", "investigates", "killed", "loss", "losses", "probe", "probes",
    "protest", "protests", "rejects", "scandal", "shelves", "slump", "standoff",
    "storm", "strike", "threat", "warns",
)


def default_lexicon() -> dict[str, int]:
    """Word -> weight for the built-in lexicon."""
    lex = {w: 1 for w in POSITIVE_WORDS}
    lex.update({w: -1 for w in NEGATIVE_WORDS})
    return lex


def tone_score(headline: str | Column, lexicon: Mapping[str, int] | None = None) -> Column:
    """Sum of lexicon weights over the headline's tokens (0 for null headlines)."""
    lex = dict(lexicon) if lexicon is not None else default_lexicon()
    entries = []
    for word, weight in sorted(lex.items()):
        entries.extend([F.lit(word), F.lit(int(weight))])
    weights = F.create_map(*entries)
    tokens = F.coalesce(headline_tokens(headline), F.array().cast("array<string>"))
    per_token = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(weights, t), F.lit(0)))
    return F.aggregate(per_token, F.lit(0), lambda acc, x: acc + x)


def tone_label(score: str | Column) -> Column:
    """``positive`` / ``negative`` / ``neutral`` by the sign of the score."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > 0, "positive").when(s < 0, "negative").otherwise("neutral")
