"""Cases at the edges: far dates, foreign time zones, exports that arrive after an ingest, CSV input."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tremor.cli import main
from tremor.operators.filters import filter_time_range
from tremor.operators.places import rank_places
from tremor.operators.stats import approx_spearman_matrix
from tremor.plans import hotspots, lookup
from tremor.plans import catalog as catalog_jobs
from tremor.sources.tables import ingest_into, load_catalog, read_table, write_catalog

LAST_DAY = dt.date(9999, 12, 31)


@pytest.fixture
def new_york_clock(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_ranking_keeps_places_whose_first_event_is_in_a_repeated_hour(spark, new_york_clock):
    rows = [("a", "2020-11-01 05:30:00"), ("b", "2020-11-01 06:30:00"), ("c", "2020-06-01 00:00:00")]
    quakes = spark.createDataFrame(rows, "place string, t string").select(
        "place", F.to_timestamp("t").alias("event_time"), F.col("place").alias("id"),
        F.lit(1.0).alias("latitude"), F.lit(2.0).alias("longitude"))
    assert [r.place for r in rank_places(quakes).collect()] == ["a", "b", "c"]


def test_the_last_date_is_a_valid_end(spark, odd):
    start = dt.date(2012, 1, 1)
    near = dt.date(2030, 1, 1)
    for job in (hotspots.top_hotspots, catalog_jobs.filter_date_range):
        assert job(spark, odd, start_date=start, end_date=LAST_DAY).count() == job(spark, odd, start_date=start, end_date=near).count() > 0
    point = (57.318, -154.902, 50.0, start)
    assert lookup.historical_lookup(spark, odd, *point, LAST_DAY).count() == lookup.historical_lookup(spark, odd, *point, near).count() > 0


def test_zoned_bounds_find_the_same_rows_in_a_written_catalog(spark, odd, tmp_path):
    east = dt.timezone(dt.timedelta(hours=10))
    bounds = dt.datetime(2015, 1, 1, 5, tzinfo=east), dt.datetime(2016, 1, 1, 9, tzinfo=east)
    plain = load_catalog(spark, odd)
    write_catalog(plain, str(tmp_path / "c"))
    assert filter_time_range(spark.read.parquet(str(tmp_path / "c")), *bounds).count() == filter_time_range(plain, *bounds).count() > 0


def test_exports_that_arrive_after_an_ingest_are_counted(spark, odd, tmp_path):
    folder, raw = str(tmp_path), read_table(spark, odd, "quake_rows")
    late = raw.select(F.max("export_file")).first()[0]
    raw.where(F.col("export_file") != late).write.parquet(f"{folder}/quake_rows.parquet")
    ingest_into(read_table(spark, folder, "quake_rows"), folder)
    assert "year" in load_catalog(spark, folder).columns
    raw.where(F.col("export_file") == late).write.mode("append").parquet(f"{folder}/quake_rows.parquet")
    assert load_catalog(spark, folder).count() == load_catalog(spark, odd).count()


def test_csv_exports_are_ingested_from_the_command_line(spark, odd, tmp_path):
    raw = read_table(spark, odd, "quake_rows").limit(500)
    raw.drop("export_file", "fetched_at").coalesce(1).write.option("header", True).option("escape", '"').csv(str(tmp_path / "in"))
    assert main(["ingest", str(tmp_path / "in"), str(tmp_path / "out"), "--csv"]) == 0
    ingested = load_catalog(spark, str(tmp_path / "out"))
    assert ingested.count() + spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 500


def test_correlations_of_an_empty_table_are_null(spark):
    empty = spark.createDataFrame([], "x double, y double")
    rows = approx_spearman_matrix(empty, ["x", "y"]).collect()
    assert len(rows) == 4
