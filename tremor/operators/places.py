"""Counting and ranking places.

Counts are hash aggregations with a partial (map-side) step, so a place
holding a large share of all events costs one counter per task before the
shuffle, never one task's worth of rows.

A ranking keeps the k largest counts with a top-k (``TakeOrderedAndProject``)
rather than sorting every place. The representative coordinate of a place is
that of its earliest earthquake; it is computed for the k ranked places only:
the count step also keeps each place's earliest time, and only events at
exactly that time are joined back (a broadcast of k rows) and compared.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.operators.filters import filter_earthquakes
from tremor.session import checkpointed, ship_by_value

DEFAULT_K = 10

# Up to so many ranked places are sent to every task; a longer ranking is joined by a shuffle.
BROADCAST_TOP_ROWS = 10_000

ship_by_value(__name__)


def placed_earthquakes(catalog: DataFrame) -> DataFrame:
    """Earthquake rows that have a place key (repeats and revisions all count)."""
    return filter_earthquakes(catalog).where(F.col("place").isNotNull())


def count_by_place(catalog: DataFrame) -> DataFrame:
    """``place, n_events``: earthquake rows per non-null place key."""
    return placed_earthquakes(catalog).groupBy("place").agg(F.count(F.lit(1)).alias("n_events"))


def daily_place_counts(catalog: DataFrame) -> DataFrame:
    """``day, place, n_events, max_magnitude`` per UTC day and non-null place, over earthquake rows."""
    return placed_earthquakes(catalog).groupBy(F.to_date("event_time").alias("day"), "place").agg(
        F.count(F.lit(1)).alias("n_events"), F.max("magnitude").alias("max_magnitude")
    )


def _small(top: DataFrame, k: int) -> DataFrame:
    """A ranking of ``k`` places, marked for broadcast where that is few."""
    return F.broadcast(top) if k <= BROADCAST_TOP_ROWS else top


def _number_top(top: DataFrame, order: list) -> DataFrame:
    """Add ``rank`` 1..k to an already limited table of k rows."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_places(catalog: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``rank, place, n_events`` of the k places with the most earthquakes.

    Ties go to the place first in code-point order (Spark compares strings
    by their UTF-8 bytes, which is code-point order).
    """
    order = [F.col("n_events").desc(), F.col("place").asc()]
    top = count_by_place(catalog).orderBy(*order).limit(k)
    return _number_top(top, order).select("rank", "place", "n_events")


def rank_places(quakes: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``rank, place, latitude, longitude, n_events`` for already selected earthquakes.

    ``quakes`` holds the earthquake rows to count (a date range may already
    be applied); rows with a null place are not counted. The coordinate is
    that of the place's earliest row by event_time, then id, latitude,
    longitude.
    """
    placed = quakes.where(F.col("place").isNotNull())
    order = [F.col("n_events").desc(), F.col("place").asc()]
    # The ranked places are used twice, so they are computed once.
    top = checkpointed(
        placed.groupBy("place")
        .agg(F.count(F.lit(1)).alias("n_events"), F.min("event_time").alias("_first_time"))
        .orderBy(*order)
        .limit(k)
    )
    firsts = (
        placed.select("place", "event_time", "id", "latitude", "longitude")
        .join(_small(top.select("place", "_first_time"), k), "place")
        .where(F.col("event_time") == F.col("_first_time"))
        .groupBy("place")
        .agg(F.min(F.struct("id", "latitude", "longitude")).alias("_first"))
    )
    ranked = top.join(firsts, "place")
    return _number_top(ranked, order).select(
        "rank", "place",
        F.col("_first.latitude").alias("latitude"),
        F.col("_first.longitude").alias("longitude"),
        "n_events",
    )


def rank_hotspots(catalog: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Ranked hotspots over the whole catalog, each with its representative coordinate."""
    return rank_places(filter_earthquakes(catalog), k)


def hotspot_events(catalog: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Every earthquake row of the k busiest places, tagged with the place's rank.

    The k ranked places are broadcast (k rows) and joined to the events, so
    the event rows are never shuffled, however large a place is.
    """
    top = top_places(catalog, k).select("rank", "place")
    quakes = placed_earthquakes(catalog)
    return quakes.join(_small(top, k), "place").select("rank", *[c for c in quakes.columns if c != "year"])


# ---------------------------------------------------------------------------
# Approximate top places with mergeable frequency summaries.

SUMMARY_SIZE = 4096


def _frequent_places(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of one task's places: at most ``size`` counters.

    Counts are exact within the task, then every counter is lowered by the
    (size + 1)-th largest count and non-positive ones dropped. Each count is
    then at most n_task / (size + 1) below its true value, and never above.
    """
    counts: pd.Series | None = None
    for pdf in batches:
        part = pdf["place"].value_counts()
        counts = part if counts is None else counts.add(part, fill_value=0)
    if counts is None or counts.empty:
        return
    counts = counts.sort_values(ascending=False)
    if len(counts) > size:
        cut = counts.iloc[size]
        counts = counts.iloc[:size] - cut
        counts = counts[counts > 0]
    yield pd.DataFrame({"place": counts.index.astype(str), "n": counts.values.astype("int64")})


def approx_top_places(catalog: DataFrame, k: int = DEFAULT_K, summary_size: int = SUMMARY_SIZE) -> DataFrame:
    """``rank, place, n_estimate``: the k busiest places from per-task frequency summaries.

    Each task ships at most ``summary_size`` (place, count) pairs, whatever
    the number of distinct places, and the summaries are summed per place.
    An estimate is below the exact count by at most N / (summary_size + 1)
    in total, where N is the number of counted rows; with the default size
    that is under 0.025% of N.
    """
    size = int(summary_size)
    placed = placed_earthquakes(catalog).select("place")
    summaries = placed.mapInPandas(lambda it: _frequent_places(it, size), "place string, n long")
    order = [F.col("n_estimate").desc(), F.col("place").asc()]
    top = (
        summaries.groupBy("place").agg(F.sum("n").alias("n_estimate"))
        .orderBy(*order)
        .limit(k)
    )
    return _number_top(top, order).select("rank", "place", "n_estimate")
