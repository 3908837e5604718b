"""Column expressions over headline text: tokens, keywords and breaking markers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four words that mark a breaking-news headline when it starts with one.
BREAKING_MARKERS = ("BREAKING", "URGENT", "DEVELOPING", "EXCLUSIVE")

# A token is a maximal run of the letters a-z after lower-casing.
TOKEN_PATTERN = "([a-z]+)"

# Keywords are tokens longer than this many characters.
MIN_KEYWORD_CHARS_EXCLUSIVE = 2


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def marker_pattern(markers: Iterable[str] = BREAKING_MARKERS) -> str:
    """Anchored regex matching any marker at the first character.

    ``(?i)`` without the Unicode flag folds ASCII letters only, so a marker
    must be spelled with ASCII letters in any case. No word boundary and no
    colon is required: ``Urgently`` matches ``URGENT``.
    """
    words = "|".join(markers)
    return f"^(?i)({words})"


def is_breaking(headline: str | Column, markers: Iterable[str] = BREAKING_MARKERS) -> Column:
    """True when the headline starts with a breaking marker; null headlines give False."""
    h = _col(headline)
    return F.coalesce(h.rlike(marker_pattern(markers)), F.lit(False))


def breaking_marker(headline: str | Column, markers: Iterable[str] = BREAKING_MARKERS) -> Column:
    """The upper-case marker the headline starts with, or null."""
    h = _col(headline)
    found = F.regexp_extract(h, marker_pattern(markers), 1)
    return F.when(found != "", F.upper(found))


def headline_tokens(headline: str | Column) -> Column:
    """Array of lower-case tokens: each maximal run of a-z after lower-casing.

    Lower-casing uses Spark's Unicode default mapping; every other character
    (digits, apostrophes, accented and non-Latin letters, white space) splits.
    A null headline gives a null array, which explodes to no rows.
    """
    return F.regexp_extract_all(F.lower(_col(headline)), F.lit(TOKEN_PATTERN), 1)


def long_enough(word: str | Column, min_exclusive: int = MIN_KEYWORD_CHARS_EXCLUSIVE) -> Column:
    """Keyword length rule: strictly more than ``min_exclusive`` characters."""
    return F.length(_col(word)) > min_exclusive


def blank(text: str | Column) -> Column:
    """True when the text is null, empty or only white space."""
    t = _col(text)
    return t.isNull() | (F.regexp_replace(t, r"\s+", "") == "")
