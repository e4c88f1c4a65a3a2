"""Streaming jobs: the catalog and its reports kept current as export files land.

Each ``start_*`` function takes a stream of landing rows (see
:mod:`tremor.streaming.sources`), output and checkpoint locations, and a
trigger, and returns the running ``StreamingQuery``. Progress and
aggregation state live in the checkpoint, so a stopped job resumes where it
stopped; outputs are written per batch id (see :mod:`tremor.streaming.tables`),
so a replayed batch never adds a row twice.

* Row outputs (catalog, quarantine, parsed lines, alerts, per-file quality
  reports) are appended one folder per batch.
* Counts (per place, per day and place, per forecast request) are
  streaming aggregations with no watermark: a late row still updates its
  old day. The per-day table appends the rows each batch changes and reads
  resolve the newest total per key; the small tables (per place, per
  request, the top ten) are rewritten.
* The current catalog is merge-on-read: each batch appends its newest
  version of each id, and reading resolves the newest version per id, so
  an older version never replaces a newer one and a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tremor.operators import filters
from tremor.operators.forecast import exceedance_probability
from tremor.operators.quality import ingest_quality_report
from tremor.operators.spatial import join_circles
from tremor.operators.versions import latest_versions, versioned_rows
from tremor.schema import CATALOG_SCHEMA, RAW_EXPORT_SCHEMA, VERSIONED_COLUMNS
from tremor.session import checkpointed
from tremor.sources.exports import REASON, ingest_exports
from tremor.sources.lines import PARSED_COLUMNS, number_lines, parse_export_lines
from tremor.streaming.tables import BATCH_COLUMN, BatchFolders, Snapshots

AVAILABLE_NOW = {"availableNow": True}

QUARANTINE_SCHEMA = T.StructType(RAW_EXPORT_SCHEMA.fields + [T.StructField(REASON, T.StringType())])

VERSIONED_SCHEMA = T.StructType(
    CATALOG_SCHEMA.fields
    + [T.StructField("updated", T.TimestampType()), T.StructField("export_file", T.StringType()),
       T.StructField("fetched_at", T.TimestampType())]
)

PARSED_LINE_SCHEMA = T.StructType(
    [T.StructField("export_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [f for f in CATALOG_SCHEMA.fields]
)

LINE_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("export_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField(REASON, T.StringType()),
])

PLACE_COUNT_SCHEMA = T.StructType([T.StructField("place", T.StringType()), T.StructField("n_events", T.LongType())])

DAILY_COUNT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("place", T.StringType()),
    T.StructField("n_events", T.LongType()), T.StructField("max_magnitude", T.DoubleType()),
])

HOTSPOT_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("place", T.StringType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("n_events", T.LongType()),
])

FORECAST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("n_events", T.LongType()),
    T.StructField("annual_rate", T.DoubleType()), T.StructField("probability", T.DoubleType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("magnitude", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
])


def _start(df: DataFrame, write_batch, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def _earthquakes(raw_stream: DataFrame) -> DataFrame:
    return filters.filter_earthquakes(ingest_exports(raw_stream).catalog)


# ---------------------------------------------------------------------------
# Row outputs.

def start_ingest_exports(raw_stream: DataFrame, catalog_root: str, quarantine_root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append accepted rows to the catalog (by year) and rejected rows, with reason, to the quarantine."""
    catalog = BatchFolders(catalog_root, CATALOG_SCHEMA, partition_by=["year"])
    quarantine = BatchFolders(quarantine_root, QUARANTINE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ingested = ingest_exports(batch)
        catalog.write(ingested.catalog.withColumn("year", F.year("event_time")), batch_id)
        quarantine.write(ingested.quarantine, batch_id)
        batch.unpersist()

    return _start(raw_stream, write_batch, checkpoint, trigger)


def read_ingested(spark: SparkSession, catalog_root: str, quarantine_root: str) -> tuple[DataFrame, DataFrame]:
    """The catalog and quarantine written so far by :func:`start_ingest_exports`."""
    return (BatchFolders(catalog_root, CATALOG_SCHEMA).read(spark),
            BatchFolders(quarantine_root, QUARANTINE_SCHEMA).read(spark))


QUALITY_SCHEMA = T.StructType([
    T.StructField("export_file", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_accepted", T.LongType()),
    T.StructField("n_bad_time", T.LongType()), T.StructField("n_bad_location", T.LongType()),
    T.StructField("n_bad_magnitude", T.LongType()), T.StructField("n_repeated", T.LongType()),
])


def start_quality_report(raw_stream: DataFrame, report_root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append the quality report of each batch's export files as they land.

    The file source hands each file to exactly one micro-batch, whole, so a
    file's report computed from its batch alone is final: only new rows are
    ever grouped, however large the catalog grows.
    """
    out = BatchFolders(report_root, QUALITY_SCHEMA)
    return _start(raw_stream, lambda batch, batch_id: out.write(ingest_quality_report(batch), batch_id),
                  checkpoint, trigger)


def read_quality_report(spark: SparkSession, report_root: str) -> DataFrame:
    """The per-file quality report of every export file consumed so far."""
    return BatchFolders(report_root, QUALITY_SCHEMA).read(spark)


def start_parse_lines(line_stream: DataFrame, rows_root: str, quarantine_root: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Parse landing text lines by field position; append rows and quarantined lines."""
    rows_out = BatchFolders(rows_root, PARSED_LINE_SCHEMA)
    quarantine = BatchFolders(quarantine_root, LINE_QUARANTINE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = parse_export_lines(number_lines(batch))
        rows_out.write(parsed.rows, batch_id)
        quarantine.write(parsed.quarantine, batch_id)
        batch.unpersist()

    return _start(line_stream, write_batch, checkpoint, trigger)


def read_parsed_lines(spark: SparkSession, rows_root: str, quarantine_root: str) -> tuple[DataFrame, DataFrame]:
    """The parsed rows and quarantined lines written so far by :func:`start_parse_lines`."""
    rows = BatchFolders(rows_root, PARSED_LINE_SCHEMA).read(spark).select(*PARSED_COLUMNS)
    return rows, BatchFolders(quarantine_root, LINE_QUARANTINE_SCHEMA).read(spark)


def start_circle_alerts(raw_stream: DataFrame, lookups: DataFrame, alerts_root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """One alert per (standing lookup, arriving earthquake) inside the circle and date range.

    ``lookups`` is a static table of valid lookup requests; the stream meets
    it in the banded spatial join, so only nearby requests are tested.
    """
    circles = lookups.select(
        "request_id", F.col("latitude").alias("c_latitude"), F.col("longitude").alias("c_longitude"),
        F.col("radius_km").alias("c_radius_km"), F.col("start_date").alias("c_start"),
        F.col("end_date").alias("c_end"),
    )
    quakes = _earthquakes(raw_stream).select("id", "event_time", "latitude", "longitude", "magnitude")
    alerts = (
        join_circles(quakes, circles)
        .where(filters.date_range_condition(F.col("c_start"), F.col("c_end")))
        .select("request_id", "id", "event_time", "magnitude", "distance_km")
    )
    out = BatchFolders(alerts_root, ALERT_SCHEMA)
    return _start(alerts, lambda batch, batch_id: out.write(batch, batch_id), checkpoint, trigger)


def read_alerts(spark: SparkSession, alerts_root: str) -> DataFrame:
    """The alerts written so far."""
    return BatchFolders(alerts_root, ALERT_SCHEMA).read(spark)


# ---------------------------------------------------------------------------
# The current catalog.

def start_upsert_catalog(raw_stream: DataFrame, versions_root: str, checkpoint: str,
                         trigger: dict | None = None, batches_per_compaction: int | None = None) -> StreamingQuery:
    """Append each batch's newest version of every id it holds.

    With ``batches_per_compaction`` the table is compacted between batches,
    each time so many have come in. Readers see the same rows before and after.
    """
    out = BatchFolders(versions_root, VERSIONED_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out.write(latest_versions(versioned_rows(batch)), batch_id)
        if batches_per_compaction and (batch_id + 1) % batches_per_compaction == 0:
            compact_current_catalog(batch.sparkSession, versions_root)

    return _start(raw_stream, write_batch, checkpoint, trigger)


def read_current_catalog(spark: SparkSession, versions_root: str) -> DataFrame:
    """The current catalog: the newest version of each id over the compacted base and later batches.

    A base without later batches is the current catalog as it stands.
    """
    table = BatchFolders(versions_root, VERSIONED_SCHEMA)
    compacted = table.read_compacted(spark)
    return latest_versions(table.read_since_base(spark)) if compacted is None else compacted.select(*VERSIONED_COLUMNS)


def compact_current_catalog(spark: SparkSession, versions_root: str) -> int | None:
    """Write the resolved current catalog as a new base covering every batch so far.

    Reads then resolve only the batches written after it, so their cost
    stops growing with the number of batches. A base counts once it is
    finished, so a compaction that stops halfway changes nothing and the next
    one starts anew; a batch that the base covers may be written again without
    effect. Returns the last batch id the base covers (None when there is
    nothing to compact).
    """
    return BatchFolders(versions_root, VERSIONED_SCHEMA).compact(spark, latest_versions)


# ---------------------------------------------------------------------------
# Counts.

def start_place_counts(raw_stream: DataFrame, table_root: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Running count of earthquake rows per place, rewritten after each batch."""
    counts = (
        _earthquakes(raw_stream).where(F.col("place").isNotNull())
        .groupBy("place").agg(F.count(F.lit(1)).alias("n_events"))
    )
    table = Snapshots(table_root, PLACE_COUNT_SCHEMA)
    return _start(counts, lambda batch, batch_id: table.write(batch, batch_id), checkpoint, trigger, "complete")


def start_daily_place_counts(raw_stream: DataFrame, table_root: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Earthquake count and largest magnitude per (UTC day, place); late rows update old days.

    The aggregation keeps no watermark, so no row is ever dropped for
    lateness. Each batch emits only the (day, place) rows it changed, with
    their new totals, and appends just those; :func:`read_daily_place_counts`
    takes the newest total of each key, so a batch costs what it changed,
    not the size of the table.
    """
    counts = (
        _earthquakes(raw_stream).where(F.col("place").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "place")
        .agg(F.count(F.lit(1)).alias("n_events"), F.max("magnitude").alias("max_magnitude"))
    )
    out = BatchFolders(table_root, DAILY_COUNT_SCHEMA)
    return _start(counts, lambda changed, batch_id: out.write(changed, batch_id), checkpoint, trigger, "update")


def _newest_counts(changes: DataFrame) -> DataFrame:
    newest = Window.partitionBy("day", "place").orderBy(F.col(BATCH_COLUMN).desc())
    return (
        changes.withColumn("_pick", F.row_number().over(newest))
        .where(F.col("_pick") == 1)
        .select(*[f.name for f in DAILY_COUNT_SCHEMA.fields])
    )


def read_daily_place_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The current (day, place) counts: the newest total of each key over all batches."""
    return _newest_counts(BatchFolders(table_root, DAILY_COUNT_SCHEMA).read_since_base(spark))


def compact_daily_place_counts(spark: SparkSession, table_root: str) -> int | None:
    """Write the current (day, place) counts as a new base, so reads stop revisiting older batches."""
    return BatchFolders(table_root, DAILY_COUNT_SCHEMA).compact(spark, _newest_counts)


def start_top_hotspots(raw_stream: DataFrame, table_root: str, checkpoint: str, k: int = 10,
                       trigger: dict | None = None) -> StreamingQuery:
    """The ranking of the k busiest places so far, replaced after each batch.

    The state holds, per place, the count and the earliest row by time, id
    and coordinate; a late row can change both.
    """
    per_place = (
        _earthquakes(raw_stream).where(F.col("place").isNotNull())
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("n_events"),
             F.min(F.struct("event_time", "id", "latitude", "longitude")).alias("_first"))
    )
    table = Snapshots(table_root, HOTSPOT_SCHEMA)

    def write_batch(places: DataFrame, batch_id: int) -> None:
        order = [F.col("n_events").desc(), F.col("place").asc()]
        top = places.orderBy(*order).limit(k)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        table.write(ranked.select("rank", "place", F.col("_first.latitude").alias("latitude"),
                                  F.col("_first.longitude").alias("longitude"), "n_events"), batch_id)

    return _start(per_place, write_batch, checkpoint, trigger, "complete")


def start_forecast_table(raw_stream: DataFrame, requests: DataFrame, table_root: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """The forecast of every standing (valid) forecast request over the earthquakes seen so far."""
    circles = requests.select(
        "request_id", F.col("latitude").alias("c_latitude"), F.col("longitude").alias("c_longitude"),
        F.col("radius_km").alias("c_radius_km"), F.col("min_magnitude").alias("c_min_magnitude"),
    )
    quakes = _earthquakes(raw_stream).select("latitude", "longitude", "magnitude")
    m = F.col("magnitude")
    least = requests.agg(F.min("min_magnitude")).first()[0]
    if least is not None:
        quakes = quakes.where(m >= F.lit(least))
    counts = (
        join_circles(quakes, circles)
        .where((m >= F.col("c_min_magnitude")) & ~F.isnan(m))
        .groupBy("request_id").agg(F.count(F.lit(1)).alias("matched"))
    )
    table = Snapshots(table_root, FORECAST_SCHEMA)
    standing = requests.select("request_id", "years")

    def write_batch(matched: DataFrame, batch_id: int) -> None:
        # A join skips partitions without requests, but the counts' state is stored only where all rows are read.
        joined = standing.join(checkpointed(matched), "request_id", "left").withColumn(
            "n_events", F.coalesce(F.col("matched"), F.lit(0)).cast("long")
        )
        table.write(exceedance_probability(joined, F.col("years")), batch_id)

    return _start(counts, write_batch, checkpoint, trigger, "complete")


def read_table(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    """The current version of a table kept by one of the count jobs."""
    return Snapshots(table_root, schema).read(spark)
