"""Reading the service's tables and writing the catalog.

A folder of tables holds one Parquet table per name (``quake_rows``,
``feed_lines``, ``lookup_requests`` ...). Once an ingest has run, the same
folder may also hold ``catalog``: the typed catalog written partitioned by
year, which every analysis then reads instead of re-parsing the raw rows.
Reading the written catalog lets Parquet skip years, row groups (the files
are sorted by time) and columns; reading the raw rows still works and gives
the same answers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.schema import CATALOG_COLUMNS, CATALOG_SCHEMA
from tremor.session import use_utc
from tremor.sources.exports import Ingested, ingest_exports

CATALOG_TABLE = "catalog"
QUARANTINE_TABLE = "quarantine"
# The files that an ingest has read; written last, when catalog and quarantine are finished.
INGESTED_TABLE = "ingested_files"
YEAR = "year"


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table of a folder."""
    return spark.read.parquet(table_path(folder, name))


# Raw export bytes per task when a scan is spread out.
SPREAD_BYTES_PER_TASK = 1 << 20


def _input_files(df: DataFrame) -> list[tuple[str, int, int]]:
    """Path, size and time of change of the files a DataFrame reads (listed by the file system, not read)."""
    sc = df.sparkSession.sparkContext
    jvm, conf = sc._jvm, sc._jsc.hadoopConfiguration()
    found = []
    for name in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(name)
        status = path.getFileSystem(conf).getFileStatus(path)
        found.append((name, status.getLen(), status.getModificationTime()))
    return found


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parsing raw text is the costly part of every job over raw rows. A table
    held in one or two large row groups is read by one or two tasks, so such
    a scan is redistributed round-robin over up to one task per core, about
    one task per MB of input. A table that is split well is read as it is,
    and a tiny one is not worth a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits >= cores:
        return df
    total = sum(size for _, size, _ in _input_files(df))
    tasks = min(cores, -(-total // SPREAD_BYTES_PER_TASK))
    return df.repartition(tasks) if tasks > splits else df


def read_raw_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export rows (``quake_rows``) of a folder."""
    return spread_scan(read_table(spark, folder, "quake_rows"))


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export text lines (``feed_lines``) of a folder."""
    return spread_scan(read_table(spark, folder, "feed_lines"))


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _later(instant: dt.datetime, step: dt.timedelta) -> dt.datetime:
    """``instant + step``, or the last instant there is; no event lies that late."""
    return instant + step if instant <= dt.datetime.max - step else dt.datetime.max


def days_span(start_date: dt.date, end_date: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The instants of whole UTC days from ``start_date`` through ``end_date``, stop exclusive."""
    return (dt.datetime(start_date.year, start_date.month, start_date.day),
            _later(dt.datetime(end_date.year, end_date.month, end_date.day), dt.timedelta(days=1)))


def requests_span(requests: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    """The whole UTC days from the earliest ``start_date`` to the latest ``end_date`` of a request table.

    One small aggregate over the requests; None when there is no request.
    """
    first, last = requests.agg(F.min("start_date"), F.max("end_date")).first()
    if first is None or last is None:
        return None
    return days_span(first, last) if first <= last else None


def instants_span(start: dt.datetime, end: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Whole seconds covering ``start`` through ``end`` (UTC), stop exclusive."""
    def utc(x: dt.datetime) -> dt.datetime:
        return x.astimezone(dt.timezone.utc).replace(tzinfo=None) if x.tzinfo else x
    return utc(start).replace(microsecond=0), _later(utc(end).replace(microsecond=0), dt.timedelta(seconds=1))


def _export_text(instant: dt.datetime) -> str:
    return instant.isoformat(timespec="milliseconds") + "Z"


def _covers_exports(spark: SparkSession, folder: str) -> bool:
    """Whether the ingest finished and the files of the raw table are those it read, unchanged.

    Compares names, sizes and times of change; no row is read but the list of files.
    """
    known = _try_read(spark, f"{folder.rstrip('/')}/{INGESTED_TABLE}")
    if known is None:
        return False
    raw = _try_read(spark, table_path(folder, "quake_rows"))
    return raw is None or sorted(_input_files(raw)) == sorted(map(tuple, known.collect()))


def load_catalog(spark: SparkSession, folder: str,
                 within: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """The typed catalog of a folder.

    Uses the written ``catalog`` table when it is finished and covers every
    raw export row of the folder (keeping its ``year`` partition column,
    which date filters use for pruning), else derives the catalog from the
    raw export rows.

    ``within`` (UTC instants, start inclusive, stop exclusive, whole
    seconds) is a hint for jobs that only need events in that span; the
    jobs still apply their exact filters. On raw rows it becomes a range on
    the time text, which reaches the Parquet scan: accepted times have one
    fixed-width form, so their text order is their time order, and rows
    whose time does not read are not in the catalog anyway.
    """
    use_utc(spark)
    written = _try_read(spark, f"{folder.rstrip('/')}/{CATALOG_TABLE}")
    if written is not None and _covers_exports(spark, folder):
        if within is not None:
            start, stop = within
            last = stop - dt.timedelta(microseconds=1)
            written = written.where(F.col(YEAR).between(start.year, last.year))
        return written
    raw = read_table(spark, folder, "quake_rows")
    if within is not None:
        start, stop = within
        raw = raw.where((F.col("time") >= F.lit(_export_text(start))) & (F.col("time") < F.lit(_export_text(stop))))
    return ingest_exports(spread_scan(raw)).catalog


def write_catalog(catalog: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the catalog partitioned by year of ``event_time``.

    Rows are dealt to tasks by ranges of time, so a year is written by few
    tasks, into few files with tight row-group statistics for time filters.
    """
    (
        catalog.select(*CATALOG_COLUMNS)
        .withColumn(YEAR, F.year("event_time"))
        .repartitionByRange(YEAR, "event_time")
        .sortWithinPartitions(YEAR, "event_time")
        .write.mode(mode)
        .partitionBy(YEAR)
        .parquet(path)
    )


def write_quarantine(quarantine: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write set-aside rows with their reason, partitioned by reason."""
    quarantine.write.mode(mode).partitionBy("reject_reason").parquet(path)


def write_ingest(ingested: Ingested, catalog_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    """Write both outputs of an ingest."""
    write_catalog(ingested.catalog, catalog_path, mode)
    write_quarantine(ingested.quarantine, quarantine_path, mode)


def write_ingest_into(ingested: Ingested, out_folder: str) -> None:
    """Write the two outputs of an ingest as ``catalog`` and ``quarantine`` tables of ``out_folder``."""
    base = out_folder.rstrip("/")
    write_ingest(ingested, f"{base}/{CATALOG_TABLE}", f"{base}/{QUARANTINE_TABLE}")
    files = ingested.catalog.sparkSession.createDataFrame(_input_files(ingested.catalog), "path string, size long, changed long")
    files.coalesce(1).write.mode("overwrite").parquet(f"{base}/{INGESTED_TABLE}")


def read_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog rows that an ingest wrote into ``folder``, none if it accepted none."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{folder.rstrip('/')}/{CATALOG_TABLE}").select(*CATALOG_COLUMNS)


def ingest_into(raw: DataFrame, out_folder: str) -> None:
    """Ingest raw export rows into ``catalog`` and ``quarantine`` tables of ``out_folder``."""
    use_utc(raw.sparkSession)
    write_ingest_into(ingest_exports(raw), out_folder)


def ingest_folder(spark: SparkSession, folder: str, out_folder: str) -> None:
    """Ingest a folder's raw export rows (``quake_rows``) into ``out_folder``."""
    ingest_into(read_raw_exports(spark, folder), out_folder)
