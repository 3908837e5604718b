"""Raw feed lines to typed records, with a quarantine for lines that are not records.

Input is any DataFrame with one text column per line (and optionally where it
came from). Parsing is a projection of built-in expressions, so it runs
per partition with no shuffle, in batch and in streaming alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirestream.functions.json_lines import with_parsed_line
from wirestream.schemas import RECORD_FIELDS


def parse_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, the original line, ``blank``, ``is_object`` and the six fields."""
    return with_parsed_line(lines.select(*keep, line_col), line_col)


def typed_records(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Records from the lines that are exactly one JSON object: ``keep`` + six fields."""
    parsed = parse_lines(lines, line_col, keep)
    return parsed.where("is_object").select(*keep, *RECORD_FIELDS)


def permissive_records(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Every non-blank line as a record; lines that are not one object give all-null fields."""
    parsed = parse_lines(lines, line_col, keep)
    return parsed.where(~F.col("blank")).select(*keep, *RECORD_FIELDS)


def quarantined_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, unchanged, with ``keep`` columns."""
    parsed = parse_lines(lines, line_col, keep)
    return parsed.where(~F.col("blank") & ~F.col("is_object")).select(*keep, line_col)
