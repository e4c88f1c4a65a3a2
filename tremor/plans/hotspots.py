"""Hotspots: the places with the most earthquakes, overall or in a date range.

A table of date ranges is answered from daily and monthly summaries:
earthquakes are first counted per (UTC day, place), keeping each pair's
earliest time, and those counts are summed per month. Each valid request's
range is split into whole months and leftover days, which meet the
summaries in equi-joins; the per-place sums give each request's ranking. The representative coordinate is then
looked up only for the ranked places, from the events at exactly their
earliest time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.operators import filters, places
from tremor.operators.spatial import fits
from tremor.operators.validation import (
    check_request,
    hotspot_rules,
    valid_requests,
    validate_hotspot_requests as mark_hotspot_requests,
)
from tremor.session import checkpoint_root, use_utc
from tremor.sources.tables import days_span, load_catalog, read_table, requests_span

SAMPLE_RANGE = (dt.date(2010, 1, 1), dt.date(2020, 12, 31))
TOP_K = 10

# Largest expanded (request, month) or (request, day) table that is broadcast.
BROADCAST_REQUEST_DAYS = 2_000_000


def count_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Earthquake rows per non-null place key."""
    return places.count_by_place(load_catalog(spark, folder))


def top_places(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k places with the most earthquakes, ranked."""
    return places.top_places(load_catalog(spark, folder), k)


def daily_place_counts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Earthquake count and largest magnitude per UTC day and place."""
    return places.daily_place_counts(load_catalog(spark, folder))


def rank_hotspots(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k busiest places over the whole catalog with a representative coordinate."""
    return places.rank_hotspots(load_catalog(spark, folder), k)


def hotspot_events(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Every earthquake of the k busiest places, tagged with the place's rank."""
    return places.hotspot_events(load_catalog(spark, folder), k)


def approx_top_places(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k busiest places from bounded per-task summaries (counts within 0.1% of all rows)."""
    return places.approx_top_places(load_catalog(spark, folder), k)


def top_hotspots(spark: SparkSession, folder: str, start_date: dt.date = SAMPLE_RANGE[0],
                 end_date: dt.date = SAMPLE_RANGE[1], k: int = TOP_K) -> DataFrame:
    """The k busiest places between two dates (whole UTC days); raises ``ValueError`` for a bad range."""
    check_request(hotspot_rules(), start_date=start_date, end_date=end_date)
    catalog = load_catalog(spark, folder, within=days_span(start_date, end_date))
    quakes = filters.filter_date_range(filters.filter_earthquakes(catalog), start_date, end_date)
    return places.rank_places(quakes, k)


def validate_hotspot_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The hotspot requests, each marked with the first rule it breaks."""
    return mark_hotspot_requests(read_table(spark, folder, "hotspot_requests"))


def daily_place_counts(quakes: DataFrame) -> DataFrame:
    """``day, place, n_events, first_time`` over earthquake rows with a place."""
    return (
        quakes.where(F.col("place").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "place")
        .agg(F.count(F.lit(1)).alias("n_events"), F.min("event_time").alias("first_time"))
    )


def _dates(start, stop):
    """Every date from ``start`` through ``stop``; empty when ``start`` is after ``stop``."""
    return F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<date>"))


def range_pieces(requests: DataFrame, lo: dt.date, hi: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split each request's date range (clipped to [lo, hi]) into whole months and leftover days.

    Returns ``(request_id, month)`` rows for the calendar months lying wholly
    inside the range and ``(request_id, day)`` rows for the days before the
    first and after the last whole month (all days when there is none). A
    range of n years expands to about 12n months and at most 60 days.
    """
    start = F.greatest(F.col("start_date"), F.lit(lo))
    stop = F.least(F.col("end_date"), F.lit(hi))
    clipped = requests.select("request_id", start.alias("_from"), stop.alias("_to")).where(
        F.col("_from") <= F.col("_to")
    )
    month_of_from = F.trunc("_from", "month")
    first_full = F.when(month_of_from == F.col("_from"), F.col("_from")).otherwise(F.add_months(month_of_from, 1))
    last_full = F.add_months(F.trunc(F.date_add("_to", 1), "month"), -1)
    pieces = clipped.select(
        "request_id", "_from", "_to", first_full.alias("_first_full"), last_full.alias("_last_full")
    ).withColumn("_has_months", F.col("_first_full") <= F.col("_last_full"))
    months = pieces.where("_has_months").select(
        "request_id",
        F.explode(F.sequence(F.col("_first_full"), F.col("_last_full"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    head = _dates(F.col("_from"), F.when(F.col("_has_months"), F.date_sub("_first_full", 1)).otherwise(F.col("_to")))
    tail = F.when(F.col("_has_months"), _dates(F.add_months("_last_full", 1), F.col("_to"))).otherwise(
        F.array().cast("array<date>")
    )
    days = pieces.select("request_id", F.explode(F.concat(head, tail)).alias("day"))
    return months, days


def rank_places_per_request(daily: DataFrame, requests: DataFrame, quakes: DataFrame, k: int) -> DataFrame:
    """Top k places of each request's date range from daily and monthly summaries.

    Request ranges are clipped to the first and last day that hold data (two
    scalars from one aggregate) and split into whole months and leftover
    days; the monthly summary answers the months and the daily one the
    days, so a long range costs about twelve rows per year per place.
    """
    lo, hi = daily.agg(F.min("day"), F.max("day")).first()
    if lo is None:
        lo = hi = dt.date(1970, 1, 1)
    monthly = daily.groupBy(F.trunc("day", "month").alias("month"), "place").agg(
        F.sum("n_events").alias("n_events"), F.min("first_time").alias("first_time")
    )
    request_months, request_days = range_pieces(requests, lo, hi)
    small = fits(request_days, BROADCAST_REQUEST_DAYS) and fits(request_months, BROADCAST_REQUEST_DAYS)
    if small:
        request_days, request_months = F.broadcast(request_days), F.broadcast(request_months)
    parts = (
        daily.join(request_days, "day").select("request_id", "place", "n_events", "first_time")
        .unionByName(monthly.join(request_months, "month").select("request_id", "place", "n_events", "first_time"))
    )
    totals = parts.groupBy("request_id", "place").agg(
        F.sum("n_events").cast("long").alias("n_events"), F.min("first_time").alias("first_time")
    )
    order = Window.partitionBy("request_id").orderBy(F.col("n_events").desc(), F.col("place").asc())
    top = totals.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    # At most k (place, time) pairs per request: broadcast whenever the requests were.
    wanted = top.select("place", F.col("first_time").alias("event_time")).distinct()
    firsts = (
        quakes.where(F.col("place").isNotNull())
        .select("place", "event_time", "id", "latitude", "longitude")
        .join(F.broadcast(wanted) if small else wanted, ["place", "event_time"])
        .groupBy("place", "event_time")
        .agg(F.min(F.struct("id", "latitude", "longitude")).alias("_first"))
    )
    return top.join(firsts, (top["place"] == firsts["place"]) & (top["first_time"] == firsts["event_time"])).select(
        "request_id", "rank", top["place"],
        F.col("_first.latitude").alias("latitude"), F.col("_first.longitude").alias("longitude"),
        "n_events",
    )


def batch_hotspots(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The top-ten ranking of every valid date range in the hotspot request table."""
    use_utc(spark)
    requests = valid_requests(read_table(spark, folder, "hotspot_requests"), hotspot_rules())
    quakes = filters.filter_earthquakes(load_catalog(spark, folder, within=requests_span(requests)))
    # The daily summary is read three times (its span, the day join, the monthly roll-up); it is
    # far smaller than the events, so it is written once to the checkpoint folder.
    checkpoint_root(spark)
    daily = daily_place_counts(quakes).checkpoint(eager=True)
    # Requests for the same dates are answered once, under the smallest of their ids.
    dates = ["start_date", "end_date"]
    ranges = requests.groupBy(*dates).agg(F.min("request_id").alias("range_id"))
    ranked = rank_places_per_request(daily, ranges.withColumnRenamed("range_id", "request_id"), quakes, k)
    asked = requests.join(ranges, dates).select("request_id", "range_id")
    return asked.join(ranked.withColumnRenamed("request_id", "range_id"), "range_id").drop("range_id")
