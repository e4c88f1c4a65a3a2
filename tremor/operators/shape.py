"""Record shapes: the nested event record, its flat form, and report texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.functions.text import number_text, text_or_null, utc_time_text


def nest_events(catalog: DataFrame) -> DataFrame:
    """Catalog rows as nested event records with the export data model's field names.

    ``datetime`` holds the UTC calendar fields of ``event_time``,
    ``location`` the coordinates and place key, ``magnitude`` the magnitude,
    its scale (``units``), depth and the two errors.
    """
    t = F.col("event_time")
    return catalog.select(
        "id",
        F.struct(
            F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"),
            F.hour(t).alias("hour"), F.minute(t).alias("minute"), F.second(t).alias("second"),
        ).alias("datetime"),
        F.struct("latitude", "longitude", "place").alias("location"),
        F.struct(
            F.col("magnitude").alias("magnitude"), F.col("mag_type").alias("units"),
            F.col("depth_km").alias("depth"), F.col("mag_error").alias("magError"),
            F.col("depth_error").alias("depthError"),
        ).alias("magnitude"),
        F.col("event_type").alias("eventtype"),
    )


def flatten_events(nested: DataFrame) -> DataFrame:
    """Nested records as sixteen flat columns; the magnitude becomes the model label ``label``."""
    return nested.select(
        "id",
        "datetime.year", "datetime.month", "datetime.day",
        "datetime.hour", "datetime.minute", "datetime.second",
        "location.latitude", "location.longitude", "location.place",
        F.col("magnitude.magnitude").alias("label"),
        "magnitude.units", "magnitude.depth", "magnitude.magError", "magnitude.depthError",
        "eventtype",
    )


def format_events(catalog: DataFrame) -> DataFrame:
    """``id`` and the four report texts of each event.

    ``time_text`` like ``2020-10-31 22:10:35Z``; ``location_text`` as
    ``latitude,longitude,place``; ``details_text`` as
    ``magnitude[mag_type],depth_km[km],mag_error,depth_error``;
    ``magnitude_text`` as ``magnitude [mag_type]``. Numbers use their
    shortest exact decimal form; a null place or scale reads ``null``.
    """
    mag, mag_type = number_text("magnitude"), text_or_null("mag_type")
    return catalog.select(
        "id",
        utc_time_text("event_time").alias("time_text"),
        F.concat_ws(",", number_text("latitude"), number_text("longitude"), text_or_null("place")).alias(
            "location_text"
        ),
        F.concat(
            mag, F.lit("["), mag_type, F.lit("],"),
            number_text("depth_km"), F.lit("[km],"),
            number_text("mag_error"), F.lit(","), number_text("depth_error"),
        ).alias("details_text"),
        F.concat(mag, F.lit(" ["), mag_type, F.lit("]")).alias("magnitude_text"),
    )
