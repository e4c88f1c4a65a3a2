"""Column expressions that read the text fields of catalog exports.

Every reader here is total: text that does not read gives null, never an
error, so a bad row can be set aside with its reason instead of failing
the job. The checks are plain Spark SQL expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An export time: four-digit year 1000-2999, three millisecond digits, UTC 'Z'.
EXPORT_TIME_PATTERN = r"^[12][0-9]{3}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_POSITIVE_INFINITY = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def export_instant(text: Column | str, keep_millis: bool = False) -> Column:
    """The UTC instant of an export time text, or null.

    Only the exact form ``YYYY-MM-DDTHH:MM:SS.fffZ`` with a year from 1000 to
    2999 and a real calendar date and time of day reads. The millisecond
    digits must be present; they are dropped (not rounded) unless
    ``keep_millis`` is set. The offset letter makes the parse independent
    of the session time zone.
    """
    t = _col(text)
    well_formed = t.rlike(EXPORT_TIME_PATTERN)
    if keep_millis:
        parsed = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    else:
        parsed = F.try_to_timestamp(
            F.concat(F.substring(t, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")
        )
    return F.when(well_formed, parsed)


def finite_number(text: Column | str) -> Column:
    """The number in a text field, or null unless it is a finite decimal.

    Surrounding spaces are ignored. ``NaN``, infinities, thousands or decimal
    commas and anything else that is not a plain decimal give null. The
    pattern is tested once per value and the cast is shared, so the check
    costs little more than the cast itself.
    """
    t = F.trim(_col(text))
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(_POSITIVE_INFINITY)), value)


def number_in_range(text: Column | str, low: float, high: float) -> Column:
    """A finite number within ``[low, high]`` (inclusive), else null."""
    t = F.trim(_col(text))
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (value >= F.lit(low)) & (value <= F.lit(high)), value)


def number_or_zero(text: Column | str) -> Column:
    """A finite number, or 0.0 when the text is null, empty or unreadable."""
    return F.coalesce(finite_number(text), F.lit(0.0))


def place_key(description: Column | str) -> Column:
    """The place key of a place description.

    The text before the first comma, then the part after the last ``'of '``
    in it (case-sensitive, nothing trimmed), or all of it when it holds no
    ``'of '``. ``'12 km NNE of Varnok Flats, Ostrel'`` gives ``'Varnok Flats'``.
    Null stays null.
    """
    return F.substring_index(F.substring_index(_col(description), ",", 1), "of ", -1)
