"""Forecasts: the Poisson chance of an earthquake of some magnitude near a point.

The count of matching earthquakes over the catalog's span gives a yearly
rate, and ``1 - exp(-rate * years)`` the chance of at least one. Single
forecasts are filters and one global aggregate; tables of forecasts (the
request table, the top hotspots, a world grid) count every circle in one
banded spatial join with per-circle partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.geo import lat_band, lon_cell
from tremor.operators import filters, forecast, places
from tremor.operators.addresses import place_addresses
from tremor.operators.forecast import CATALOG_YEARS, count_in_circles, exceedance_probability, thresholds_in_circles
from tremor.operators.spatial import join_circles
from tremor.operators.validation import (
    check_request,
    forecast_rules,
    valid_requests,
    validate_forecast_requests as mark_forecast_requests,
)
from tremor.session import checkpointed, scratch_path, use_utc
from tremor.sources.tables import days_span, load_catalog, read_table

SAMPLE_FORECAST = dict(latitude=57.318, longitude=-154.902, radius_km=50.0, min_magnitude=4.0, years=5)
SAMPLE_THRESHOLDS = (4.0, 4.5, 5.0, 6.0)
# Map defaults: 100 km around every cell centre, magnitude 2.5 and up, five years.
GRID_FORECAST = dict(radius_km=100.0, min_magnitude=2.5, years=5)
HOTSPOT_FORECAST = dict(radius_km=50.0, min_magnitude=4.0, years=5)
PLACE_FORECAST = dict(min_magnitude=4.0, years=5)
FREQUENCY_LAW = dict(min_magnitude=2.5, target_magnitude=6.0)
BACKTEST = dict(first_year=2010, split_year=2016, last_year=2020, radius_km=100.0, min_magnitude=3.0)


def annual_rate(spark: SparkSession, folder: str, catalog_years: float = CATALOG_YEARS) -> DataFrame:
    """One row: earthquake rows of any date and their yearly rate."""
    return forecast.annual_rate(load_catalog(spark, folder), catalog_years)


def forecast_probability(spark: SparkSession, folder: str, latitude: float = SAMPLE_FORECAST["latitude"],
                         longitude: float = SAMPLE_FORECAST["longitude"],
                         radius_km: float = SAMPLE_FORECAST["radius_km"],
                         min_magnitude: float = SAMPLE_FORECAST["min_magnitude"],
                         years: int = SAMPLE_FORECAST["years"],
                         catalog_years: float = CATALOG_YEARS) -> DataFrame:
    """One row echoing the request with its count, yearly rate and probability."""
    check_request(forecast_rules(), latitude=latitude, longitude=longitude, radius_km=radius_km,
                  min_magnitude=min_magnitude, years=years)
    counted = forecast.count_in_circle(load_catalog(spark, folder), latitude, longitude, radius_km, min_magnitude)
    rated = exceedance_probability(counted, int(years), catalog_years)
    return rated.select(
        F.lit(float(latitude)).alias("latitude"), F.lit(float(longitude)).alias("longitude"),
        F.lit(float(radius_km)).alias("radius_km"), F.lit(float(min_magnitude)).alias("min_magnitude"),
        F.lit(int(years)).alias("years"), F.col("n_events").cast("long").alias("n_events"),
        "annual_rate", "probability",
    )


def forecast_by_magnitude(spark: SparkSession, folder: str, latitude: float = SAMPLE_FORECAST["latitude"],
                          longitude: float = SAMPLE_FORECAST["longitude"],
                          radius_km: float = SAMPLE_FORECAST["radius_km"],
                          years: int = SAMPLE_FORECAST["years"],
                          thresholds: tuple[float, ...] = SAMPLE_THRESHOLDS) -> DataFrame:
    """One row per distinct magnitude threshold around one point, in a single pass."""
    for t in thresholds:
        check_request(forecast_rules(), latitude=latitude, longitude=longitude, radius_km=radius_km,
                      min_magnitude=t, years=years)
    counted = forecast.thresholds_in_circle(load_catalog(spark, folder), latitude, longitude, radius_km,
                                            list(thresholds))
    rated = exceedance_probability(counted, int(years))
    return rated.select("min_magnitude", F.col("n_events").cast("long").alias("n_events"), "annual_rate",
                        "probability")


def forecast_by_address(spark: SparkSession, folder: str, radius_km: float = SAMPLE_FORECAST["radius_km"],
                        years: int = SAMPLE_FORECAST["years"], thresholds: tuple[float, ...] = SAMPLE_THRESHOLDS) -> DataFrame:
    """The chance of an earthquake of each magnitude around the town of every address.

    Addresses whose town is unknown or ambiguous are written, with that
    reason, into a new folder beside the checkpoints.
    """
    use_utc(spark)
    for t in thresholds:
        check_request(forecast_rules(), latitude=0.0, longitude=0.0, radius_km=radius_km, min_magnitude=t, years=years)
    placed = checkpointed(place_addresses(read_table(spark, folder, "addresses"), read_table(spark, folder, "gazetteer")))
    placed.where("reason IS NOT NULL").select("address_id", "reason").write.parquet(f"{scratch_path(spark, 'addresses')}/unanswered")
    answered = placed.where("reason IS NULL")
    towns = answered.select("place_id", F.col("latitude").alias("c_latitude"), F.col("longitude").alias("c_longitude"),
                            F.lit(float(radius_km)).alias("c_radius_km")).distinct()
    rated = exceedance_probability(thresholds_in_circles(load_catalog(spark, folder), towns, list(thresholds), "place_id"), int(years))
    return answered.select("address_id", "place_id").join(rated, "place_id").select(
        "address_id", "place_id", "min_magnitude", "n_events", "annual_rate", "probability")


def validate_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast requests, each marked with the first rule it breaks."""
    return mark_forecast_requests(read_table(spark, folder, "forecast_requests"))


def batch_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast of every valid request; a request with no match has probability 0."""
    use_utc(spark)
    requests = valid_requests(read_table(spark, folder, "forecast_requests"), forecast_rules())
    circles = requests.select(
        "request_id", F.col("latitude").alias("c_latitude"), F.col("longitude").alias("c_longitude"),
        F.col("radius_km").alias("c_radius_km"), F.col("min_magnitude").alias("c_min_magnitude"),
    )
    counts = count_in_circles(load_catalog(spark, folder), circles)
    rated = exceedance_probability(counts.join(requests.select("request_id", "years"), "request_id"),
                                   F.col("years"))
    return rated.select("request_id", "n_events", "annual_rate", "probability")


def hotspot_forecast(spark: SparkSession, folder: str, radius_km: float = HOTSPOT_FORECAST["radius_km"],
                     min_magnitude: float = HOTSPOT_FORECAST["min_magnitude"],
                     years: int = HOTSPOT_FORECAST["years"], k: int = 10) -> DataFrame:
    """The forecast at each of the top hotspots' representative points."""
    catalog = load_catalog(spark, folder)
    ranked = checkpointed(places.rank_hotspots(catalog, k))  # used twice
    circles = ranked.select(
        "rank", F.col("latitude").alias("c_latitude"), F.col("longitude").alias("c_longitude"),
        F.lit(float(radius_km)).alias("c_radius_km"), F.lit(float(min_magnitude)).alias("c_min_magnitude"),
    )
    counts = count_in_circles(catalog, circles, key="rank")
    rated = exceedance_probability(counts, int(years))
    return ranked.withColumnRenamed("n_events", "n_place_events").join(rated, "rank").select(
        "rank", "place", "latitude", "longitude", "n_place_events", "n_events", "annual_rate", "probability",
    )


def quake_cells(quakes: DataFrame) -> DataFrame:
    """``cell_lat``, ``cell_lon`` of every one-degree cell that holds an earthquake.

    At most 180 x 360 cells whatever the catalog size: taken once rather than recomputed per use.
    """
    cells = quakes.select(lat_band("latitude").alias("cell_lat"), lon_cell("longitude").alias("cell_lon")).distinct()
    return quakes.sparkSession.createDataFrame(cells.collect(), cells.schema)


def forecast_grid(spark: SparkSession, folder: str, radius_km: float = GRID_FORECAST["radius_km"],
                  min_magnitude: float = GRID_FORECAST["min_magnitude"],
                  years: int = GRID_FORECAST["years"]) -> DataFrame:
    """The forecast at the centre of every one-degree cell that holds an earthquake.

    The cells are a grouping of the earthquakes (at most 180 x 360 rows by
    construction); each centre becomes a circle and all circles are counted
    in one spatial join.
    """
    catalog = load_catalog(spark, folder)
    cells = quake_cells(filters.filter_earthquakes(catalog))
    circles = cells.select(
        "cell_lat", "cell_lon",
        F.struct("cell_lat", "cell_lon").alias("cell"),
        (F.col("cell_lat") + 0.5).alias("c_latitude"), (F.col("cell_lon") + 0.5).alias("c_longitude"),
        F.lit(float(radius_km)).alias("c_radius_km"), F.lit(float(min_magnitude)).alias("c_min_magnitude"),
    )
    counts = count_in_circles(catalog, circles.drop("cell_lat", "cell_lon"), key="cell")
    rated = exceedance_probability(counts, int(years))
    return rated.select(
        F.col("cell.cell_lat").alias("cell_lat"), F.col("cell.cell_lon").alias("cell_lon"),
        (F.col("cell.cell_lat") + 0.5).cast("double").alias("center_lat"),
        (F.col("cell.cell_lon") + 0.5).cast("double").alias("center_lon"),
        "n_events", "annual_rate", "probability",
    )


def place_exceedance_probability(spark: SparkSession, folder: str,
                                 min_magnitude: float = PLACE_FORECAST["min_magnitude"],
                                 years: int = PLACE_FORECAST["years"]) -> DataFrame:
    """Per place with an earthquake: the yearly rate of those of at least a magnitude, and its chance."""
    quakes = places.placed_earthquakes(load_catalog(spark, folder))
    m = F.col("magnitude")
    counted = quakes.groupBy("place").agg(
        F.count_if((m >= F.lit(float(min_magnitude))) & ~F.isnan(m)).cast("long").alias("n_events")
    )
    return exceedance_probability(counted, int(years)).select("place", "n_events", "annual_rate", "probability")


def magnitude_frequency_law(spark: SparkSession, folder: str, min_magnitude: float = FREQUENCY_LAW["min_magnitude"],
                            target_magnitude: float = FREQUENCY_LAW["target_magnitude"]) -> DataFrame:
    """Per place: the Gutenberg-Richter law and the yearly rate it gives for a magnitude too rare to count."""
    quakes = places.placed_earthquakes(load_catalog(spark, folder))
    return forecast.frequency_law(quakes, min_magnitude, target_magnitude)


def forecast_backtest(spark: SparkSession, folder: str, first_year: int = BACKTEST["first_year"],
                      split_year: int = BACKTEST["split_year"], last_year: int = BACKTEST["last_year"],
                      radius_km: float = BACKTEST["radius_km"],
                      min_magnitude: float = BACKTEST["min_magnitude"]) -> DataFrame:
    """Test the forecast: rates from the years before ``split_year`` against the earthquakes of the years after.

    The forecast is made at the centre of every one-degree cell that holds an
    early earthquake. Returns one row per tenth of probability with the mean
    forecast, the share of cells where an earthquake came, and the Brier score.
    """
    if not first_year < split_year <= last_year:
        raise ValueError("years must satisfy first_year < split_year <= last_year")
    span = days_span(dt.date(first_year, 1, 1), dt.date(last_year, 12, 31))
    year = F.year("event_time")
    quakes = filters.filter_earthquakes(load_catalog(spark, folder, within=span)).where(year.between(first_year, last_year))
    quakes = quakes.select("latitude", "longitude", "magnitude", (year < split_year).alias("early"))
    cells = quake_cells(quakes.where("early"))
    circles = cells.select(
        "cell_lat", "cell_lon", (F.col("cell_lat") + 0.5).alias("c_latitude"), (F.col("cell_lon") + 0.5).alias("c_longitude"),
        F.lit(float(radius_km)).alias("c_radius_km"))
    counted = join_circles(filters.filter_min_magnitude(quakes, min_magnitude), circles).groupBy("cell_lat", "cell_lon").agg(
        F.count_if("early").alias("n_events"), F.max((~F.col("early")).cast("int")).alias("happened"))
    rated = cells.join(counted, ["cell_lat", "cell_lon"], "left").fillna(0, ["n_events", "happened"])
    forecasts = exceedance_probability(rated, last_year - split_year + 1, catalog_years=split_year - first_year)
    return forecast.calibration(forecasts)
