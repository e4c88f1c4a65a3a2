"""Reading catalog exports as downloaded: CSV text with a header in each file.

Fields belong to columns by the names in their own file's header, so files of
different column orders load side by side. A line is one record. Lines that
have more or fewer fields than their header, or a quote left open, are set
aside; nothing is shifted or padded silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators.spatial import fits
from tremor.schema import CATALOG_COLUMNS, EXPORT_COLUMNS, REJECT_FIELDS
from tremor.session import checkpointed, use_utc
from tremor.sources.exports import REASON, REQUIRED_EXPORT_COLUMNS, Ingested, parsed_catalog, typed_reason
from tremor.sources.lines import number_lines

# One field with the comma before it: quoted, with doubled quotes inside, or plain, or empty.
_FIELD = r'\G,((?:"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+)?)(?=,|\z)'
# Files up to this many have their headers broadcast; a header is a few hundred bytes.
BROADCAST_HEADERS = 100_000


def _written_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def _value(field: Column) -> Column:
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def read_export_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``export_file, line_no, line`` of CSV files; paths may be files or folders of them."""
    use_utc(spark)
    lines = spark.read.option("lineSep", "\n").text(paths)
    return number_lines(lines.select(F.col("_metadata.file_name").alias("export_file"),
                                     F.col("_metadata.file_block_start").alias("block_start"), F.col("value").alias("line")))


def csv_rows(lines: DataFrame) -> DataFrame:
    """The raw export columns of every line that is neither a header nor empty.

    ``lines`` has ``export_file``, ``line_no`` and ``line``; the first line of
    a file is its header. Adds the columns of ``lines`` and ``fits``, whether the
    line has the fields that its header names; if not, its export columns are
    null. Raises ``ValueError`` for a file whose header lacks a needed column.
    """
    lines = lines.select("export_file", "line_no", F.regexp_replace("line", r"\r\z", "").alias("line"))
    names = F.transform(_written_fields(F.col("header")), _value)
    headers = checkpointed(
        lines.groupBy("export_file").agg(F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("header_no"))
        .select("export_file", "header_no", F.size(names).alias("width"),
                F.array(*[F.array_position(names, c).cast("int") for c in EXPORT_COLUMNS]).alias("places")))
    place = {c: F.col("places")[i] for i, c in enumerate(EXPORT_COLUMNS)}
    missing = F.array_compact(F.array(*[F.when(place[c] == 0, F.lit(c)) for c in REQUIRED_EXPORT_COLUMNS]))
    bad = headers.select("export_file", missing.alias("missing")).where(F.size("missing") > 0).first()
    if bad:
        raise ValueError(f"export files lack required columns: {', '.join(bad.missing)} in {bad.export_file}")
    small = F.broadcast(headers) if fits(headers, BROADCAST_HEADERS) else headers
    records = lines.join(small, "export_file").where((F.col("line_no") > F.col("header_no")) & (F.col("line") != ""))
    split = records.withColumn("written", _written_fields(F.col("line")))
    whole = (F.size("written") == F.col("width")) & (F.array_join("written", ",") == F.col("line"))
    return split.withColumn("fits", whole).select(
        "export_file", "line_no", "line", "fits",
        *[F.when(F.col("fits") & (place[c] > 0), _value(F.get("written", place[c] - 1))).alias(c) for c in EXPORT_COLUMNS])


def ingest_csv(lines: DataFrame) -> Ingested:
    """Typed catalog rows of CSV lines, and the lines set aside with their reason.

    The checks are those of :func:`tremor.sources.exports.ingest_exports`, after
    the reason ``fields`` for a line that does not have its header's fields.
    ``quarantine`` has ``export_file``, ``line_no``, ``line`` and ``reject_reason``.
    """
    kept = ["export_file", "line_no", "line", "fits"]
    typed = parsed_catalog(csv_rows(lines), extra=[F.col(c) for c in kept])
    judged = typed.withColumn(REASON, F.when(~F.col("fits"), F.lit(REJECT_FIELDS)).otherwise(typed_reason()))
    return Ingested(judged.where(F.col(REASON).isNull()).select(*CATALOG_COLUMNS),
                    judged.where(F.col(REASON).isNotNull()).select("export_file", "line_no", "line", REASON))
