"""Jobs over the catalog itself: ingest, cleaning views, filters, shapes, exports.

Every job takes a Spark session and a folder of tables and returns a lazy
DataFrame (or writes, where writing is the job). Parameters default to a
sample request so each job can run as is; pass your own for real use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators import aftershocks, filters, quality, shape
from tremor.operators.quality import ingest_quality_report as quality_report
from tremor.operators.spatial import with_distance
from tremor.operators.versions import latest_versions, version_history, versioned_rows
from tremor.schema import CATALOG_COLUMNS, NESTED_EVENT_SCHEMA
from tremor.session import scratch_path, use_utc
from tremor.sources import exports
from tremor.sources.csv_exports import ingest_csv
from tremor.sources.lines import parse_export_lines as parse_lines
from tremor.sources.tables import (
    CATALOG_TABLE, QUARANTINE_TABLE, days_span, ingest_into, instants_span, load_catalog, read_catalog_table,
    read_feed_lines, read_raw_exports, write_ingest_into,
)
from tremor.streaming.jobs import VERSIONED_SCHEMA, compact_current_catalog, read_current_catalog
from tremor.streaming.tables import BatchFolders

# Sample parameters: the busiest area of the catalog and a week of October 2020.
SAMPLE_POINT = (57.318, -154.902)
SAMPLE_RADIUS_KM = 50.0
SAMPLE_START = dt.datetime(2020, 10, 19, 0, 0, 0)
SAMPLE_END = dt.datetime(2020, 10, 26, 23, 59, 59)
SAMPLE_DAY = dt.date(2020, 10, 31)
SAMPLE_MIN_MAGNITUDE = 3.5
# The least magnitude that a forecast may ask for.
AFTERSHOCK_MIN_MAGNITUDE = 2.5
# The current-catalog table is compacted once in so many merges.
MERGES_PER_COMPACTION = 16
# Distances are measured from this point (Boston) in the distance report.
DISTANCE_ORIGIN = (42.3584, -71.0598)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_raw_exports(spark, folder)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return load_catalog(spark, folder).select(*CATALOG_COLUMNS)


def ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw export rows and return the typed catalog.

    Writes the catalog (partitioned by year) and the quarantine of rejected
    rows into a new folder beside the checkpoints, and reads the catalog back.
    """
    out = scratch_path(spark, "ingest")
    ingest_into(_raw(spark, folder), out)
    return read_catalog_table(spark, out)


def ingest_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV export files, given line by line, and return the typed catalog.

    Each file's fields are bound by its own header. Writes catalog and
    quarantine like :func:`ingest_exports`.
    """
    use_utc(spark)
    out = scratch_path(spark, "csv-ingest")
    write_ingest_into(ingest_csv(read_feed_lines(spark, folder)), out)
    return read_catalog_table(spark, out)


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected raw rows with their first reason."""
    return exports.ingest_exports(_raw(spark, folder)).quarantine


def normalize_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw time text with its whole-second UTC instant, or null."""
    return exports.normalize_times(_raw(spark, folder))


def normalize_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw row's checked coordinates and place key."""
    return exports.normalize_locations(_raw(spark, folder))


def normalize_magnitudes(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw row's magnitude, depth and error fields with the defaults."""
    return exports.normalize_magnitudes(_raw(spark, folder))


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: rows read, accepted, rejected by reason and repeated."""
    return quality_report(_raw(spark, folder))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows by network, failing field and text pattern, to trace which exporter writes which dirt."""
    return quality.quarantine_report(_raw(spark, folder))


def upsert_catalog(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge the folder's exports into the current catalog and return it: the latest version of every event id.

    ``table_root`` is where the table is kept; by default a new one is made
    beside the checkpoints.
    """
    return merge_exports_into(spark, _raw(spark, folder), table_root or scratch_path(spark, "current-catalog"))


def merge_exports_into(spark: SparkSession, raw: DataFrame, table_root: str) -> DataFrame:
    """Merge raw export rows into the current-catalog table kept under ``table_root``.

    New ids are inserted and older versions replaced; versions already held
    or older change nothing. A merge appends the incoming versions, and
    reading takes the newest of each id, so it costs what comes in and not
    the size of the table; now and then the table is compacted. A failed
    merge leaves the table as it was. The streaming upsert keeps the same
    kind of table. One writer at a time may merge into a table.
    """
    table = BatchFolders(table_root, VERSIONED_SCHEMA)
    held = table.batch_ids(spark)
    merge_id = held[-1] + 1 if held else 0
    table.write(latest_versions(versioned_rows(raw)), merge_id)
    if merge_id % MERGES_PER_COMPACTION == MERGES_PER_COMPACTION - 1:
        compact_current_catalog(spark, table_root)
    return read_current_catalog(spark, table_root)


def event_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each event with the time span in which it was the latest."""
    return version_history(versioned_rows(_raw(spark, folder)))


def mark_aftershocks(spark: SparkSession, folder: str, min_magnitude: float = AFTERSHOCK_MIN_MAGNITUDE) -> DataFrame:
    """The current catalog's earthquakes, aftershocks tied to the strongest earthquake they follow."""
    current = latest_versions(versioned_rows(_raw(spark, folder)))
    return aftershocks.mark_aftershocks(filters.filter_earthquakes(current), min_magnitude)


def parse_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows read from raw text lines by field position.

    Writes them and the quarantine of rejected lines into a new folder
    beside the checkpoints, and reads the rows back.
    """
    use_utc(spark)
    out, parsed = scratch_path(spark, "lines"), parse_lines(read_feed_lines(spark, folder))
    parsed.rows.write.parquet(f"{out}/{CATALOG_TABLE}")
    parsed.quarantine.write.parquet(f"{out}/{QUARANTINE_TABLE}")
    return spark.read.parquet(f"{out}/{CATALOG_TABLE}")


def parse_export_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines the positional reader rejects, with their reason."""
    use_utc(spark)
    return parse_lines(read_feed_lines(spark, folder)).quarantine


def filter_earthquakes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose type is exactly 'earthquake'."""
    return filters.filter_earthquakes(_catalog(spark, folder))


def filter_time_range(spark: SparkSession, folder: str, start: dt.datetime = SAMPLE_START,
                      end: dt.datetime = SAMPLE_END) -> DataFrame:
    """Catalog rows between two UTC instants, inclusive, of any type."""
    catalog = load_catalog(spark, folder, within=instants_span(start, end))
    return filters.filter_time_range(catalog, start, end).select(*CATALOG_COLUMNS)


def filter_date_range(spark: SparkSession, folder: str, start_date: dt.date = SAMPLE_DAY,
                      end_date: dt.date = SAMPLE_DAY) -> DataFrame:
    """Catalog rows on whole UTC days between two dates, inclusive, of any type."""
    catalog = load_catalog(spark, folder, within=days_span(start_date, end_date))
    return filters.filter_date_range(catalog, start_date, end_date).select(*CATALOG_COLUMNS)


def filter_radius(spark: SparkSession, folder: str, latitude: float = SAMPLE_POINT[0],
                  longitude: float = SAMPLE_POINT[1], radius_km: float = SAMPLE_RADIUS_KM) -> DataFrame:
    """Catalog rows within a radius of a point, of any type and date."""
    return filters.filter_radius(_catalog(spark, folder), latitude, longitude, radius_km)


def filter_min_magnitude(spark: SparkSession, folder: str,
                         min_magnitude: float = SAMPLE_MIN_MAGNITUDE) -> DataFrame:
    """Catalog rows of at least a magnitude, of any type and date."""
    return filters.filter_min_magnitude(_catalog(spark, folder), min_magnitude)


def event_distances(spark: SparkSession, folder: str, latitude: float = DISTANCE_ORIGIN[0],
                    longitude: float = DISTANCE_ORIGIN[1]) -> DataFrame:
    """Every catalog row with its great-circle distance from a point."""
    catalog = _catalog(spark, folder).select("id", "event_time", "latitude", "longitude")
    return with_distance(catalog, latitude, longitude)


def sort_by_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    """The whole catalog strongest first (a distributed range sort)."""
    order = ["magnitude", "id", "event_time", "latitude", "longitude"]
    return _catalog(spark, folder).orderBy(F.col(order[0]).desc(), *[F.col(c).asc() for c in order[1:]])


def nest_events(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows as nested event records (``datetime``, ``location``, ``magnitude`` parts)."""
    return shape.nest_events(_catalog(spark, folder))


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    """Nested records expanded into sixteen flat columns."""
    return shape.flatten_events(shape.nest_events(_catalog(spark, folder)))


def format_events(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with their report texts."""
    return shape.format_events(_catalog(spark, folder))


def write_nested_json(catalog: DataFrame, path: str) -> None:
    """Write catalog rows as nested JSON lines files into the folder ``path``."""
    shape.nest_events(catalog).write.mode("errorifexists").json(path)


def read_nested_json(spark: SparkSession, path: str) -> DataFrame:
    """Read nested JSON lines files back with the nested event schema."""
    return spark.read.schema(NESTED_EVENT_SCHEMA).json(path)


def export_nested_json(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the catalog as nested JSON lines and return the records read back.

    ``path`` defaults to a fresh folder under the session's checkpoint root.
    """
    target = path or scratch_path(spark, "nested-json")
    write_nested_json(_catalog(spark, folder), target)
    return read_nested_json(spark, target)
