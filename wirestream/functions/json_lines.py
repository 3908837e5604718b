"""Parse one feed line into the six record fields, JVM-side.

A feed line is meant to be exactly one JSON object. The parser

- treats empty or white-space-only lines as blank (they yield nothing);
- accepts a line only when it is exactly one JSON object, allowing surrounding
  white space (a trailing carriage return included). Truncated objects,
  objects followed by other text, single-quoted pseudo-JSON and any other JSON
  value (``null``, numbers, strings, lists) are rejected;
- fills the fields by name: unknown fields are ignored, missing or JSON-null
  fields are null, and a text field holding a number, boolean, list or object
  keeps that value's compact JSON text, with numbers as they were written;
- reads ``timestamp`` from ISO-8601 text (date, optional time after ``T`` or a
  space, optional fraction, optional ``Z`` or offset; UTC when no zone is
  given) or from an integer of epoch seconds; anything else is null, as are
  integers beyond Spark's timestamp range.

``with_parsed_line`` adds these columns to a DataFrame of lines. Strictness
comes from reading the line inside a wrapper, ``{"line": [<line>, {}], "end": 0}``:
Spark's JSON parsers stop after the first complete value, so trailing text
either breaks the wrapper or changes what it holds. Numbers are turned into
marked strings before the fields are read, since the JSON reader would rewrite
``1.50`` as ``1.5``; the mark also tells an integer timestamp from a text one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wirestream.schemas import RECORD_FIELDS

# Date, optional time (after T or a space, seconds and fraction optional),
# optional Z or numeric offset (its minutes optional).
ISO_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)

# Time, seconds, zone, minutes of the offset and its colon, where ``<date>T<time>|<zone>`` lacks them.
ISO_DEFAULTS = (
    (r"T\|", "T00:00:00|"),
    (r"T(\d{2}:\d{2})\|", "T$1:00|"),
    (r"\|$", "|Z"),
    (r"\|([+-]\d{2})$", "|$1:00"),
    (r"\|([+-]\d{2})(\d{2})$", "|$1:$2"),
    (r"\|", ""),
)

# The usual form of an instant, which Spark's own cast reads.
FULL_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})\z"

# Spark's timestamps count microseconds in 64 bits; no more seconds than this fit either way.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000 - 1

TEXT_FIELDS = tuple(f for f in RECORD_FIELDS if f != "timestamp")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(line: str | Column) -> Column:
    """The line without leading or trailing white space (space, tab, LF, VT, FF, CR)."""
    return F.btrim(_col(line), F.lit(WHITESPACE))


def iso_instant(text: Column) -> Column:
    """Instant of an ISO-8601 string, read as UTC when it has no zone; else null.

    A matching string is split into ``<date>T<time>|<zone>`` and what it leaves out is filled in.
    """
    full = F.regexp_replace(text, ISO_INSTANT, "$1T$2|$3")
    for left_out, filled in ISO_DEFAULTS:
        full = F.regexp_replace(full, left_out, filled)
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(full))


def epoch_seconds_instant(seconds: Column) -> Column:
    """Instant of an integer number of epoch seconds, null where no timestamp can hold it."""
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds))


# Whitespace trimmed around a line: Java's \\s set (space, tab, LF, VT, FF, CR).
WHITESPACE = " \t\n\u000b\f\r"

# Encloses the text of a number while it passes through the JSON reader as a string
# (a private-use character, which has no meaning in feed text).
NUMBER_MARK = "\ue000"

# A JSON number outside of strings that is a value, not a key. Every match begins
# where the last one ended, so none begins inside a string.
_NUMBER = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*[,}\]])"
)

# Where an object may have a number as a value; other numbers stand in lists.
_MAYBE_NUMBER = r'"\s*:\s*[-\d]'

# The wrapped line as from_json reads it: the six fields, with the compact JSON of non-string values.
_WRAPPER_SCHEMA = f"line array<struct<{', '.join(f'{f}: string' for f in RECORD_FIELDS)}>>, end string, __corrupt string"
_FIELD_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "__corrupt",
}


def _with_marked_numbers(json_text: Column) -> Column:
    marked = F.regexp_replace(json_text, _NUMBER, f'$1"{NUMBER_MARK}$2{NUMBER_MARK}"')
    return F.when(json_text.contains("[") | json_text.rlike(_MAYBE_NUMBER), marked).otherwise(json_text)


def _without_marks(value: Column) -> Column:
    """The value's own text: marked numbers lose their marks, and inside lists and objects their quotes."""
    plain = F.regexp_replace(value, f'"?{NUMBER_MARK}([-+.0-9eE]+){NUMBER_MARK}"?', "$1")
    return F.when(value.contains(NUMBER_MARK), plain).otherwise(value)


def with_parsed_line(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``df`` plus ``blank``, ``is_object`` and the six record fields parsed from ``line_col``.

    Each line is read once, with a fixed-schema ``from_json`` (strict quoting,
    malformed input flagged). ``blank`` and ``is_object`` are never null; the
    fields are null unless ``is_object``.
    """
    base = df.columns
    line = F.col(line_col)
    # Trimming looks at every character, and few lines need it.
    bare = F.when(line.startswith("{") & line.endswith("}"), line).otherwise(trimmed(line))
    wrapped = F.concat(F.lit('{"line":['), _with_marked_numbers(F.col("__t")), F.lit(',{}],"end":0}'))
    read = df.withColumn("__t", bare).select(*base, "__t", F.from_json(wrapped, _WRAPPER_SCHEMA, _FIELD_OPTIONS).alias("__j"))
    one_object = (
        F.col("__t").startswith("{") & F.col("__j.__corrupt").isNull() & F.col("__j.end").isNotNull() & (F.size("__j.line") == 2)
    )
    # Spark moves later filters ahead of a projection and would parse each line again for them, but not ahead of explode.
    records = read.select(
        *base,
        (line.isNull() | (F.col("__t") == "")).alias("blank"),
        F.explode_outer(F.array(F.when(one_object, F.col("__j.line")[0]))).alias("__r"),
    )
    fields = records.select(
        *base,
        "blank",
        F.col("__r").isNotNull().alias("is_object"),
        *[_without_marks(F.col(f"__r.{n}")).alias(n) for n in TEXT_FIELDS],
        F.col("__r.timestamp").alias("__ts"),
    )
    seconds = F.regexp_extract("__ts", f"^{NUMBER_MARK}(-?[0-9]+){NUMBER_MARK}$", 1).try_cast("bigint")
    instant = F.when(F.col("__ts").rlike(FULL_INSTANT), F.try_to_timestamp("__ts")).otherwise(
        F.coalesce(iso_instant(F.col("__ts")), epoch_seconds_instant(seconds))
    )
    return fields.withColumn("timestamp", instant).select(*base, "blank", "is_object", *RECORD_FIELDS)
