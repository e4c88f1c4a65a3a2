"""Per-file quality report of incoming exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.schema import EXPORT_COLUMNS, REJECT_LOCATION, REJECT_MAGNITUDE, REJECT_TIME
from tremor.sources.exports import reject_reason, typed_event_columns


def ingest_quality_report(raw: DataFrame) -> DataFrame:
    """One row per export file: rows read, accepted, rejected by reason, repeated.

    Two aggregations. The first counts the copies of identical rows (every
    column equal, nulls equal), known by a 256-bit digest of their text, so
    only digests and reject reasons are shuffled; the second sums those per
    file. A file's repeats are its rows minus its distinct rows. Both
    aggregations combine partially before their shuffle, so a large file is
    no harder than a small one.
    """
    # JSON leaves null fields out, so a null and an empty text differ.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*EXPORT_COLUMNS)), 256))
    rows = raw.select("export_file", "fetched_at", reject_reason().alias("_reason"), digest.alias("_digest"))
    tagged = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies, reason = F.col("_copies"), F.col("_reason")

    def n_with(r: str):
        return F.sum(F.when(reason == F.lit(r), copies).otherwise(F.lit(0))).cast("long")

    return tagged.groupBy("export_file").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.sum(copies).cast("long").alias("n_rows"),
        F.sum(F.when(reason.isNull(), copies).otherwise(F.lit(0))).cast("long").alias("n_accepted"),
        n_with(REJECT_TIME).alias("n_bad_time"),
        n_with(REJECT_LOCATION).alias("n_bad_location"),
        n_with(REJECT_MAGNITUDE).alias("n_bad_magnitude"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("n_repeated"),
    )


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Count rejected export rows by network, first failing field and the pattern of its text.

    In a pattern every digit is a 9 and all else is kept; a missing text is
    ``<null>``. ``first_file`` and ``last_file`` are the export files fetched
    first and last that hold the pattern, ties going to the smaller name. Rows
    are counted per file first, so the second grouping sees few.
    """
    cols = typed_event_columns()
    sources = {"event_time": "time", "latitude": "latitude", "longitude": "longitude", "magnitude": "mag", "depth_km": "depth"}
    failing = F.coalesce(*[F.when(cols[c].isNull(), F.struct(F.lit(text).alias("field"), F.col(text).alias("text")))
                           for c, text in sources.items()])
    rejected = raw.select("net", "export_file", "fetched_at", reject_reason().alias("reason"), failing.alias("failing")).where("reason IS NOT NULL")
    pattern = F.coalesce(F.regexp_replace("failing.text", "[0-9]", "9"), F.lit("<null>"))
    keys = ["net", "field", "pattern", "reason"]
    files = rejected.select("net", "failing.field", pattern.alias("pattern"), "reason", "export_file", F.unix_micros("fetched_at").alias("at")).groupBy(
        *keys, "export_file").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    return files.groupBy(*keys).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"),
        F.min_by("export_file", F.struct("first", "export_file")).alias("first_file"),
        F.min_by("export_file", F.struct(-F.col("last"), "export_file")).alias("last_file"))
