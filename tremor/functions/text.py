"""Report texts built from catalog columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(value: Column | str) -> Column:
    """A double in the shortest decimal form that reads back to the same value.

    Spark's double-to-string conversion already writes the shortest
    round-trip form with at least one fraction digit (``7.0``, ``54.662``,
    ``-0.5``); values below 0.001 or from 10^7 in magnitude use an exponent.
    Null is written as ``null``.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c.cast("string"), F.lit("null"))


def text_or_null(value: Column | str) -> Column:
    """A string column, with null written as ``null``."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c, F.lit("null"))


def utc_time_text(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ssZ`` in UTC (the session zone is pinned to UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss'Z'")
