"""Event-time expressions: event time with fallback, windows, UTC days and labels.

The expressions compute UTC calendar fields from epoch arithmetic, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(timestamp: str | Column, fallback: str | Column) -> Column:
    """The record's own timestamp, else the fallback (a column or an expression).

    A feed file's arrival time is the usual fallback; ``F.current_timestamp()``
    gives the processing time of the micro-batch instead.
    """
    return F.coalesce(_col(timestamp), _col(fallback))


def tumbling_window(ts: str | Column, size: str) -> Column:
    """Epoch-aligned ``[start, end)`` window struct of the given duration."""
    return F.window(_col(ts), size)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(F.call_function("div", midnight, F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hh_mm(ts: str | Column) -> Column:
    """``HH:mm`` label of an instant in UTC."""
    secs = F.unix_seconds(_col(ts))
    hours = F.floor(F.pmod(secs, F.lit(86_400)) / 3600)
    minutes = F.floor(F.pmod(secs, F.lit(3_600)) / 60)
    return F.format_string("%02d:%02d", hours, minutes)
