"""Column names and types of the raw exports and of the typed catalog."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of the public catalog CSV export, in file order.
EXPORT_COLUMNS = [
    "time", "latitude", "longitude", "depth", "mag", "magType",
    "nst", "gap", "dmin", "rms", "net", "id", "updated", "place", "type",
    "horizontalError", "depthError", "magError", "magNst", "status",
    "locationSource", "magSource",
]

# Landing columns added to every exported row when a file is fetched.
LANDING_COLUMNS = ["export_file", "fetched_at"]

RAW_EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
    + [T.StructField("export_file", T.StringType()), T.StructField("fetched_at", T.TimestampType())]
)

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("export_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# The typed catalog: one row per accepted export row.
CATALOG_COLUMNS = [
    "id", "event_time", "latitude", "longitude", "place", "magnitude",
    "mag_type", "depth_km", "mag_error", "depth_error", "event_type",
]

CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("place", T.StringType()),
    T.StructField("magnitude", T.DoubleType()),
    T.StructField("mag_type", T.StringType()),
    T.StructField("depth_km", T.DoubleType()),
    T.StructField("mag_error", T.DoubleType()),
    T.StructField("depth_error", T.DoubleType()),
    T.StructField("event_type", T.StringType()),
])

# Columns of the current catalog, which also records the chosen version.
VERSIONED_COLUMNS = CATALOG_COLUMNS + ["updated", "export_file", "fetched_at"]

# The nested event record: datetime, location and magnitude parts, camel-case field names.
NESTED_EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("datetime", T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("second", T.IntegerType()),
    ])),
    T.StructField("location", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("place", T.StringType()),
    ])),
    T.StructField("magnitude", T.StructType([
        T.StructField("magnitude", T.DoubleType()),
        T.StructField("units", T.StringType()),
        T.StructField("depth", T.DoubleType()),
        T.StructField("magError", T.DoubleType()),
        T.StructField("depthError", T.DoubleType()),
    ])),
    T.StructField("eventtype", T.StringType()),
])

# Event types are matched exactly; only this one counts as an earthquake.
EARTHQUAKE = "earthquake"

# Reasons a raw row is set aside, in the order they are tested.
REJECT_TOKENS = "tokens"
REJECT_FIELDS = "fields"
REJECT_TIME = "time"
REJECT_LOCATION = "location"
REJECT_MAGNITUDE = "magnitude"
