"""Historical lookups: earthquakes within a radius of a point between two dates.

A single lookup is a chain of filters (type, dates, box, exact distance)
and a distributed sort. A table of lookups is answered in one job: every
valid request becomes a circle, circles meet events in the banded
equi-join of :mod:`tremor.operators.spatial`, each request's date range is
a residual condition, and each request's matches are numbered without
sending one request's matches to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators import filters
from tremor.operators.ranking import number_within_groups
from tremor.operators.spatial import as_circles, fits, join_circles
from tremor.operators.validation import (
    check_request,
    lookup_rules,
    valid_requests,
    validate_lookup_requests as mark_lookup_requests,
)
from tremor.schema import CATALOG_COLUMNS
from tremor.session import use_utc
from tremor.sources.tables import days_span, load_catalog, read_table, requests_span

# Sample request: 50 km around the busiest place, 2015 through 2020.
SAMPLE_LOOKUP = dict(latitude=57.318, longitude=-154.902, radius_km=50.0,
                     start_date=dt.date(2015, 1, 1), end_date=dt.date(2020, 12, 31))

LOOKUP_COLUMNS = ["id", "event_time", "place", "latitude", "longitude", "magnitude", "mag_type"]

# Request tables up to this many rows are broadcast as small tables.
SMALL_REQUEST_TABLE = 100_000


def strongest_first() -> list[Column]:
    """Order of matches: magnitude descending, then id, time, latitude, longitude.

    Rows equal on all of these are interchangeable; the place and scale
    (values before nulls) then make the order deterministic.
    """
    return [F.col("magnitude").desc(), F.col("id").asc(), F.col("event_time").asc(),
            F.col("latitude").asc(), F.col("longitude").asc(),
            F.col("place").asc_nulls_last(), F.col("mag_type").asc_nulls_last()]


def find_earthquakes(catalog: DataFrame, latitude: float, longitude: float, radius_km: float,
                     start_date: dt.date, end_date: dt.date) -> DataFrame:
    """Earthquake rows within the circle and the date range (unordered)."""
    quakes = filters.filter_earthquakes(catalog)
    in_range = filters.filter_date_range(quakes, start_date, end_date)
    return filters.filter_radius(in_range, latitude, longitude, radius_km)


def historical_lookup(spark: SparkSession, folder: str, latitude: float = SAMPLE_LOOKUP["latitude"],
                      longitude: float = SAMPLE_LOOKUP["longitude"], radius_km: float = SAMPLE_LOOKUP["radius_km"],
                      start_date: dt.date = SAMPLE_LOOKUP["start_date"],
                      end_date: dt.date = SAMPLE_LOOKUP["end_date"]) -> DataFrame:
    """Every matching earthquake, strongest first; raises ``ValueError`` for a bad request."""
    check_request(lookup_rules(), latitude=latitude, longitude=longitude, radius_km=radius_km,
                  start_date=start_date, end_date=end_date)
    catalog = load_catalog(spark, folder, within=days_span(start_date, end_date))
    found = find_earthquakes(catalog, latitude, longitude, radius_km, start_date, end_date)
    return found.select(*LOOKUP_COLUMNS).orderBy(*strongest_first())


def summarize_matches(matches: DataFrame, *keys: str) -> DataFrame:
    """Per key: ``n_matches`` and the strongest match's id, place, coordinate and magnitude.

    One aggregation that combines partially before its shuffle. Without keys
    there is one row, with nulls when nothing matches.
    """
    strongest = F.min(F.struct((-F.col("magnitude")).alias("neg"), "id", "event_time", "latitude", "longitude",
                               F.col("place").isNull().alias("_np"), "place", "magnitude"))
    summary = matches.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_matches"), strongest.alias("_s"))
    return summary.select(*keys, "n_matches", *[F.col(f"_s.{c}").alias(c)
                                                for c in ("id", "place", "latitude", "longitude", "magnitude")])


def lookup_summary(spark: SparkSession, folder: str, latitude: float = SAMPLE_LOOKUP["latitude"],
                   longitude: float = SAMPLE_LOOKUP["longitude"], radius_km: float = SAMPLE_LOOKUP["radius_km"],
                   start_date: dt.date = SAMPLE_LOOKUP["start_date"],
                   end_date: dt.date = SAMPLE_LOOKUP["end_date"]) -> DataFrame:
    """One row: number of matches and the strongest match (nulls when there is none)."""
    check_request(lookup_rules(), latitude=latitude, longitude=longitude, radius_km=radius_km,
                  start_date=start_date, end_date=end_date)
    catalog = load_catalog(spark, folder, within=days_span(start_date, end_date))
    found = find_earthquakes(catalog, latitude, longitude, radius_km, start_date, end_date)
    return summarize_matches(found)


def validate_lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup requests, each marked with the first rule it breaks."""
    return mark_lookup_requests(read_table(spark, folder, "lookup_requests"))


def _valid_lookups(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return valid_requests(read_table(spark, folder, "lookup_requests"), lookup_rules())


def request_matches(catalog: DataFrame, requests: DataFrame, earthquakes_only: bool = True,
                    apply_dates: bool = True) -> DataFrame:
    """``request_id`` and the catalog columns of every (request, row) match, with ``distance_km``."""
    events = filters.filter_earthquakes(catalog) if earthquakes_only else catalog
    events = events.select(*CATALOG_COLUMNS)
    circles = as_circles(requests, keep=[F.col("start_date").alias("c_start"), F.col("end_date").alias("c_end")])
    pairs = join_circles(events, circles)
    if apply_dates:
        pairs = pairs.where(filters.date_range_condition(F.col("c_start"), F.col("c_end")))
    return pairs


def radius_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid lookup request paired with every catalog row in its circle, any type or date."""
    catalog = load_catalog(spark, folder)
    pairs = request_matches(catalog, _valid_lookups(spark, folder), earthquakes_only=False, apply_dates=False)
    return pairs.select("request_id", "id", "event_time", "latitude", "longitude", "magnitude", "distance_km")


def batch_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The historical lookup of every valid request, each request's matches ranked strongest first."""
    requests = _valid_lookups(spark, folder)
    small = fits(requests, SMALL_REQUEST_TABLE)
    catalog = load_catalog(spark, folder, within=requests_span(requests))
    matches = request_matches(catalog, requests).select(
        "request_id", *LOOKUP_COLUMNS, "distance_km"
    )
    ranked = number_within_groups(matches, ["request_id"], strongest_first(), "rank", small_group_table=small)
    return ranked.select("request_id", "rank", *LOOKUP_COLUMNS, "distance_km")


def batch_lookup_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid lookup request: number of matches and the strongest match, nulls without one."""
    requests = _valid_lookups(spark, folder)
    matches = request_matches(load_catalog(spark, folder, within=requests_span(requests)), requests)
    summary = summarize_matches(matches, "request_id")
    return (
        requests.select("request_id")
        .join(summary, "request_id", "left")
        .select(
            "request_id", F.coalesce(F.col("n_matches"), F.lit(0)).cast("long").alias("n_matches"),
            "id", "place", "latitude", "longitude", "magnitude",
        )
    )
