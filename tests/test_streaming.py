"""Streaming jobs equal their batch counterparts across a stop and a restart."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import normalized, spark_rows
from tremor.plans import forecast
from tremor.schema import EXPORT_COLUMNS
from tremor.sources.exports import ingest_exports
from tremor.sources.tables import read_table
from tremor.streaming import jobs


ARROW_SCHEMA = pa.schema(
    [pa.field(c, pa.string()) for c in EXPORT_COLUMNS]
    + [pa.field("export_file", pa.string()), pa.field("fetched_at", pa.timestamp("us", tz="UTC"))]
)


def land(raw_pdf, landing, files):
    """Write the given export files of a pandas frame as Parquet files, mtime = fetch time."""
    os.makedirs(landing, exist_ok=True)
    for name in files:
        part = raw_pdf[raw_pdf["export_file"] == name]
        table = pa.Table.from_pandas(part, schema=ARROW_SCHEMA, preserve_index=False)
        path = os.path.join(landing, f"{name}.parquet")
        pq.write_table(table, path)
        stamp = part["fetched_at"].iloc[0].timestamp()
        os.utime(path, (stamp, stamp))


@pytest.fixture(scope="module")
def odd_exports(spark, odd):
    raw = read_table(spark, odd, "quake_rows")
    pdf = raw.toPandas()
    pdf["fetched_at"] = pdf["fetched_at"].dt.tz_localize("UTC")
    files = list(pdf.groupby("export_file")["fetched_at"].min().sort_values().index)
    return raw, pdf, files


def same(a, b):
    return normalized(spark_rows(a)) == normalized(spark_rows(b))


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from tremor.cli import JOBS, main

    assert "batch_forecast" in JOBS and "historical_lookup" in JOBS
    out = str(tmp_path / "forecast")
    assert main(["batch_forecast", sf0001, out]) == 0
    assert spark.read.parquet(out).count() == forecast.batch_forecast(spark, sf0001).count()
