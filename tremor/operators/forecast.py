"""Earthquake rates and Poisson exceedance probabilities.

The yearly rate of earthquakes is their count divided by the catalog's
assumed span (11 years by default, whatever the data covers), and the
chance of at least one in T years is ``1 - exp(-rate * T)``. Nothing is
fitted: a circle with no matching earthquake has rate and probability 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.operators.filters import filter_earthquakes, filter_min_magnitude, filter_radius
from tremor.operators.spatial import join_circles

# The span, in years, that counts are divided by to give yearly rates.
CATALOG_YEARS = 11.0


def rate_of(n_events: Column, catalog_years: float = CATALOG_YEARS) -> Column:
    """Yearly rate of a count over the catalog span."""
    return n_events.cast("double") / F.lit(float(catalog_years))


def poisson_at_least_one(annual_rate: Column, years: Column) -> Column:
    """Poisson probability of at least one event in ``years`` at ``annual_rate``."""
    return F.lit(1.0) - F.exp(-annual_rate * years.cast("double"))


def annual_rate(catalog: DataFrame, catalog_years: float = CATALOG_YEARS) -> DataFrame:
    """One row: ``n_events`` (earthquake rows of any date) and ``annual_rate``.

    A global aggregate, so it returns its row also when there are no earthquakes.
    """
    counted = filter_earthquakes(catalog).agg(F.count(F.lit(1)).alias("n_events"))
    return counted.withColumn("annual_rate", rate_of(F.col("n_events"), catalog_years))


def exceedance_probability(rates: DataFrame, years: Column | int, catalog_years: float = CATALOG_YEARS) -> DataFrame:
    """Add ``annual_rate`` and ``probability`` to a table with ``n_events``."""
    y = years if isinstance(years, Column) else F.lit(int(years))
    return (
        rates.withColumn("annual_rate", rate_of(F.col("n_events"), catalog_years))
        .withColumn("probability", poisson_at_least_one(F.col("annual_rate"), y))
    )


def count_in_circle(catalog: DataFrame, lat: float, lon: float, radius_km: float, min_magnitude: float) -> DataFrame:
    """One row ``n_events``: earthquakes within the circle of at least ``min_magnitude``, any date."""
    quakes = filter_min_magnitude(filter_radius(filter_earthquakes(catalog), lat, lon, radius_km), min_magnitude)
    return quakes.agg(F.count(F.lit(1)).alias("n_events"))


def count_in_circles(catalog: DataFrame, circles: DataFrame, key: str = "request_id") -> DataFrame:
    """``key, n_events`` for every circle, 0 when nothing matches.

    ``circles`` has ``key``, ``c_latitude``, ``c_longitude``, ``c_radius_km``
    and ``c_min_magnitude``. Matches are counted per circle with a partial
    aggregation before the shuffle, then attached to every circle.
    """
    quakes = filter_earthquakes(catalog).select("latitude", "longitude", "magnitude")
    # Few events reach the smallest magnitude asked for; the others need not meet any circle.
    least = circles.agg(F.min("c_min_magnitude")).first()[0]
    if least is not None:
        quakes = filter_min_magnitude(quakes, least)
    pairs = join_circles(quakes, circles)
    m = F.col("magnitude")
    counted = (
        pairs.where((m >= F.col("c_min_magnitude")) & ~F.isnan(m))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    return (
        circles.select(key)
        .join(counted, key, "left")
        .select(key, F.coalesce(F.col("_matched"), F.lit(0)).cast("long").alias("n_events"))
    )


def thresholds_in_circles(catalog: DataFrame, circles: DataFrame, thresholds: list[float], key: str) -> DataFrame:
    """``key, min_magnitude, n_events`` for every circle and distinct threshold, 0 when nothing matches.

    Each earthquake meets each circle once, however many thresholds there are.
    """
    levels = sorted({float(t) for t in thresholds})
    m = F.col("magnitude")
    quakes = filter_min_magnitude(filter_earthquakes(catalog), levels[0]).where(~F.isnan(m)).select("latitude", "longitude", "magnitude")
    counts = F.array(*[F.struct(F.lit(t).alias("min_magnitude"), F.count_if(m >= t).alias("n_events")) for t in levels])
    counted = join_circles(quakes, circles).groupBy(key).agg(counts.alias("counts"))
    none = F.array(*[F.struct(F.lit(t).alias("min_magnitude"), F.lit(0).cast("long").alias("n_events")) for t in levels])
    return circles.select(key).join(counted, key, "left").select(key, F.inline(F.coalesce("counts", none)))


def thresholds_in_circle(catalog: DataFrame, lat: float, lon: float, radius_km: float,
                         thresholds: list[float]) -> DataFrame:
    """``min_magnitude, n_events`` for each distinct threshold, in one pass over the circle.

    One aggregate with a conditional count per threshold, unpivoted to one
    row per threshold; thresholds with no match keep a zero count.
    """
    distinct = sorted({float(t) for t in thresholds})
    quakes = filter_radius(filter_earthquakes(catalog), lat, lon, radius_km)
    m = F.col("magnitude")
    counts = quakes.agg(*[
        F.count_if((m >= F.lit(t)) & ~F.isnan(m)).alias(f"n{i}") for i, t in enumerate(distinct)
    ])
    stacked = ", ".join(f"cast({t!r} as double), n{i}" for i, t in enumerate(distinct))
    return counts.selectExpr(f"stack({len(distinct)}, {stacked}) as (min_magnitude, n_events)")


def frequency_law(quakes: DataFrame, min_magnitude: float, target_magnitude: float,
                  catalog_years: float = CATALOG_YEARS) -> DataFrame:
    """Fit the Gutenberg-Richter law, log10 N = a - b M, to every place with an earthquake of ``min_magnitude``.

    N is the yearly number of earthquakes of magnitude M or more. ``b_value``
    is the maximum-likelihood estimate from the mean magnitude and
    ``annual_rate`` the law's rate at ``target_magnitude``, which may be too
    rare to count. The law's columns are null where every magnitude equals
    ``min_magnitude``: such a place tells nothing about the slope.
    """
    least, target = float(min_magnitude), float(target_magnitude)
    m = F.col("magnitude")
    places = quakes.where((m >= least) & ~F.isnan(m) & F.col("place").isNotNull()).groupBy("place").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg(m).alias("mean_magnitude"), F.max(m).alias("_most"))
    slope = F.when(F.col("_most") > least, F.lit(math.log10(math.e)) / (F.col("mean_magnitude") - least))
    fitted = places.withColumn("b_value", slope).withColumn(
        "a_value", F.log10(rate_of(F.col("n_events"), catalog_years)) + F.col("b_value") * least)
    rate = F.pow(F.lit(10.0), F.col("a_value") - F.col("b_value") * target)
    return fitted.select("place", "n_events", "mean_magnitude", "b_value", "a_value", rate.alias("annual_rate"))


def calibration(forecasts: DataFrame) -> DataFrame:
    """Compare ``probability`` with ``happened`` (0 or 1) in ten bands of probability.

    Per band with a forecast: their number ``n_cells``, the mean probability,
    the share that happened, and the Brier score (mean squared error; lower is better).
    """
    p, happened = F.col("probability"), F.col("happened").cast("double")
    return forecasts.groupBy(F.least(F.floor(10 * p), F.lit(9)).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg(p).alias("mean_probability"), F.avg(happened).alias("observed_share"),
        F.avg(F.pow(p - happened, 2)).alias("brier_score"))
