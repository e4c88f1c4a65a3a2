"""Reading catalog exports into the typed event catalog.

An export row is accepted when its time, its location and its magnitude
read; otherwise it is set aside with the first failing group, in the order
time, location, magnitude. Accepted plus rejected rows always equal the
input rows: nothing is dropped silently and nothing is deduplicated here
(repeated lines and revisions are resolved by :mod:`tremor.operators.versions`).

Each output is one projection over the raw rows: no shuffle, no Python, and
every check is a built-in expression, so it runs at scan speed and scales
with the number of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.parsing import (
    export_instant,
    finite_number,
    number_in_range,
    number_or_zero,
    place_key,
)
from tremor.schema import (
    CATALOG_COLUMNS,
    REJECT_LOCATION,
    REJECT_MAGNITUDE,
    REJECT_TIME,
)

REASON = "reject_reason"

# Export columns an ingest cannot do without.
REQUIRED_EXPORT_COLUMNS = ["time", "latitude", "longitude", "depth", "mag", "magType",
                           "id", "place", "type", "depthError", "magError"]


def typed_event_columns() -> dict[str, Column]:
    """Catalog columns computed from the raw export columns, by name."""
    return {
        "id": F.col("id"),
        "event_time": export_instant("time"),
        "latitude": number_in_range("latitude", -90.0, 90.0),
        "longitude": number_in_range("longitude", -180.0, 180.0),
        "place": place_key("place"),
        "magnitude": finite_number("mag"),
        "mag_type": F.col("magType"),
        "depth_km": finite_number("depth"),
        "mag_error": number_or_zero("magError"),
        "depth_error": number_or_zero("depthError"),
        "event_type": F.col("type"),
    }


# Catalog columns that decide whether a row is accepted: parsed once, ahead of the filter.
PARSED_COLUMNS = ["event_time", "latitude", "longitude", "magnitude", "depth_km"]


def parse_once(df: DataFrame, passthrough: list[Column], parsed: list[Column]) -> DataFrame:
    """Project ``passthrough`` columns and evaluate every ``parsed`` column once.

    A filter on a parsed column would otherwise be pushed below the
    projection and evaluate each parse a second time. Producing the parsed
    values from a one-element ``inline`` keeps such filters above them,
    while filters on the pass-through columns (the event type, say) still
    reach the file scan, and pass-through columns a job does not use are
    never read.
    """
    return df.select(*passthrough, F.inline(F.array(F.struct(*parsed))))


def accepted() -> Column:
    """A parsed row is accepted when its time, location and magnitude all read."""
    return (
        F.col("event_time").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & F.col("magnitude").isNotNull() & F.col("depth_km").isNotNull()
    )


def parsed_catalog(raw: DataFrame, extra: list[Column] | None = None,
                   extra_parsed: list[Column] | None = None) -> DataFrame:
    """Catalog columns of every raw row (nulls where a field does not read)."""
    cols = typed_event_columns()
    passthrough = [F.col("id"), cols["place"].alias("place"), F.col("magType").alias("mag_type"),
                   F.col("type").alias("event_type"), cols["mag_error"].alias("mag_error"),
                   cols["depth_error"].alias("depth_error"), *(extra or [])]
    parsed = [cols[c].alias(c) for c in PARSED_COLUMNS] + list(extra_parsed or [])
    return parse_once(raw, passthrough, parsed)


def typed_reason() -> Column:
    """First failing group of a row whose fields are parsed already, else null."""
    return (
        F.when(F.col("event_time").isNull(), F.lit(REJECT_TIME))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit(REJECT_LOCATION))
        .when(F.col("magnitude").isNull() | F.col("depth_km").isNull(), F.lit(REJECT_MAGNITUDE))
    )


def reject_reason() -> Column:
    """First failing group of a raw export row: time, location, magnitude, else null."""
    cols = typed_event_columns()
    return (
        F.when(cols["event_time"].isNull(), F.lit(REJECT_TIME))
        .when(cols["latitude"].isNull() | cols["longitude"].isNull(), F.lit(REJECT_LOCATION))
        .when(cols["magnitude"].isNull() | cols["depth_km"].isNull(), F.lit(REJECT_MAGNITUDE))
    )


def normalize_times(raw: DataFrame) -> DataFrame:
    """``id, time, event_time``: each raw time text with its whole-second UTC instant or null."""
    return raw.select("id", "time", export_instant("time").alias("event_time"))


def normalize_locations(raw: DataFrame) -> DataFrame:
    """``id, latitude, longitude, place``: typed, range-checked coordinates and the place key."""
    cols = typed_event_columns()
    return raw.select("id", *(cols[c].alias(c) for c in ("latitude", "longitude", "place")))


def normalize_magnitudes(raw: DataFrame) -> DataFrame:
    """``id, magnitude, mag_type, depth_km, mag_error, depth_error`` with the 0.0 error defaults."""
    cols = typed_event_columns()
    names = ("magnitude", "mag_type", "depth_km", "mag_error", "depth_error")
    return raw.select("id", *(cols[c].alias(c) for c in names))


@dataclass
class Ingested:
    """The two outputs of an ingest: accepted catalog rows and set-aside rows."""

    catalog: DataFrame
    quarantine: DataFrame


def ingest_exports(raw: DataFrame) -> Ingested:
    """Split raw export rows into typed catalog rows and quarantined rows.

    ``catalog`` has the catalog columns; ``quarantine`` has every raw
    column, all as text, plus ``reject_reason``. Both are lazy; writing
    both (:func:`tremor.sources.tables.write_ingest`) reads the raw rows
    once for each.
    """
    catalog = parsed_catalog(raw).where(accepted()).select(*CATALOG_COLUMNS)
    quarantine = raw.withColumn(REASON, reject_reason()).where(F.col(REASON).isNotNull())
    return Ingested(catalog, quarantine)


def accepted_catalog(raw: DataFrame) -> DataFrame:
    """The catalog rows of an ingest (repeats and revisions kept)."""
    return ingest_exports(raw).catalog
