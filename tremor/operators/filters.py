"""Row filters over the catalog.

All bounds are inclusive. Each filter is a plain predicate on catalog
columns, so Catalyst merges consecutive filters into one and pushes what it
can into the scan: the type test and the latitude/longitude box reach the
Parquet reader, and on a written catalog the date filter prunes whole years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.geo import circle_box, haversine_km
from tremor.schema import EARTHQUAKE


def is_earthquake() -> Column:
    """Exact, case-sensitive type test: 'Earthquake' or 'earthquake ' do not count."""
    return F.col("event_type") == F.lit(EARTHQUAKE)


def filter_earthquakes(catalog: DataFrame) -> DataFrame:
    """Keep only rows whose event type is exactly 'earthquake'."""
    return catalog.where(is_earthquake())


def utc_instant(value: dt.datetime) -> Column:
    """A timestamp literal; a naive ``datetime`` is read as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def filter_time_range(catalog: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Keep rows with ``start <= event_time <= end`` (instants, UTC), of any type."""
    cond = (F.col("event_time") >= utc_instant(start)) & (F.col("event_time") <= utc_instant(end))
    if "year" in catalog.columns:
        first, last = (x.astimezone(dt.timezone.utc) if x.tzinfo else x for x in (start, end))
        cond = cond & F.col("year").between(first.year, last.year)
    return catalog.where(cond)


def date_range_condition(start_date: Column, end_date: Column, ts: Column | None = None) -> Column:
    """``ts`` on a UTC day from ``start_date`` through ``end_date``, both inclusive.

    Written as ``ts >= start`` and ``ts < end + 1 day`` on the bare column,
    so the predicate stays a range that scans can use.
    """
    t = F.col("event_time") if ts is None else ts
    return (t >= F.to_timestamp(start_date)) & (t < F.to_timestamp(F.date_add(end_date, 1)))


def filter_date_range(catalog: DataFrame, start_date: dt.date, end_date: dt.date) -> DataFrame:
    """Keep rows on whole UTC days from ``start_date`` through ``end_date``, of any type."""
    cond = date_range_condition(F.lit(start_date), F.lit(end_date))
    if "year" in catalog.columns:
        cond = cond & F.col("year").between(start_date.year, end_date.year)
    return catalog.where(cond)


def radius_condition(lat: float, lon: float, radius_km: float) -> Column:
    """Box pre-test (pushed into the scan) and exact great-circle test."""
    box = circle_box(lat, lon, radius_km)
    exact = haversine_km(F.lit(float(lat)), F.lit(float(lon)), F.col("latitude"), F.col("longitude")) <= F.lit(
        float(radius_km)
    )
    return box.predicate() & exact


def filter_radius(catalog: DataFrame, lat: float, lon: float, radius_km: float) -> DataFrame:
    """Keep rows within ``radius_km`` of (lat, lon), of any type and date."""
    return catalog.where(radius_condition(lat, lon, radius_km))


def filter_min_magnitude(catalog: DataFrame, min_magnitude: float) -> DataFrame:
    """Keep rows with ``magnitude >= min_magnitude`` (scales compared as plain numbers).

    NaN never passes (Spark orders NaN above every number).
    """
    m = F.col("magnitude")
    return catalog.where((m >= F.lit(float(min_magnitude))) & ~F.isnan(m))
