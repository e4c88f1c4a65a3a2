"""Shapes, exports, revisions, request rules, approximate rankings and query plans."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tremor.operators import places, shape
from tremor.operators.quality import ingest_quality_report
from tremor.operators.validation import check_request, forecast_rules, lookup_rules, magnitude_point_rules
from tremor.operators.versions import latest_versions, merge_versions, versioned_rows
from tremor.plans import catalog as catalog_jobs
from tremor.plans import forecast, hotspots, lookup, magnitude
from tremor.sources.exports import ingest_exports
from tremor.sources.tables import ingest_folder, load_catalog, read_table


def test_flatten_gives_back_every_catalog_value(spark, sf001):
    cat = load_catalog(spark, sf001)
    flat = shape.flatten_events(shape.nest_events(cat))
    back = flat.select(
        "id", F.make_timestamp("year", "month", "day", "hour", "minute", "second").alias("event_time"),
        "latitude", "longitude", "place", F.col("label").alias("magnitude"), F.col("units").alias("mag_type"),
        F.col("depth").alias("depth_km"), F.col("magError").alias("mag_error"),
        F.col("depthError").alias("depth_error"), F.col("eventtype").alias("event_type"),
    )
    assert back.exceptAll(cat.select(*back.columns)).count() == 0
    assert cat.select(*back.columns).exceptAll(back).count() == 0


def test_json_export_round_trip(spark, sf001, tmp_path):
    cat = load_catalog(spark, sf001)
    path = str(tmp_path / "json")
    catalog_jobs.write_nested_json(cat, path)
    back = catalog_jobs.read_nested_json(spark, path)
    nested = shape.nest_events(cat)
    assert back.exceptAll(nested).count() == 0 and nested.exceptAll(back).count() == 0
    first = open(next((tmp_path / "json").glob("part-*.json")), encoding="utf-8").readline()
    assert first.startswith('{"id":') and '"datetime":{"year":' in first


def test_report_texts(spark):
    rows = [("a", dt.datetime(2020, 10, 31, 22, 10, 35), 54.662, -159.675, "Alpha", 7.0, "mww", 28.4, 0.0, 3.2,
             "earthquake"),
            ("b", dt.datetime(2011, 1, 2, 3, 4, 5), -0.5, 179.0, None, -0.5, None, 10.0, 0.04, 1.0, "earthquake")]
    df = spark.createDataFrame(rows, "id string, event_time timestamp, latitude double, longitude double, "
                                     "place string, magnitude double, mag_type string, depth_km double, "
                                     "mag_error double, depth_error double, event_type string")
    got = {r.id: r for r in shape.format_events(df).collect()}
    assert got["a"].time_text == "2020-10-31 22:10:35Z"
    assert got["a"].location_text == "54.662,-159.675,Alpha"
    assert got["a"].details_text == "7.0[mww],28.4[km],0.0,3.2"
    assert got["a"].magnitude_text == "7.0 [mww]"
    assert got["b"].location_text == "-0.5,179.0,null"
    assert got["b"].magnitude_text == "-0.5 [null]"
    assert got["b"].details_text == "-0.5[null],10.0[km],0.04,1.0"


def test_current_catalog_laws(spark, odd):
    raw = read_table(spark, odd, "quake_rows")
    versions = versioned_rows(raw)
    current = latest_versions(versions)
    assert current.count() == current.select("id").distinct().count()
    assert current.count() == ingest_exports(raw).catalog.select("id").distinct().count()
    again = merge_versions(current, versions)
    assert again.exceptAll(current).count() == 0 and current.exceptAll(again).count() == 0
    shuffled = latest_versions(versions.repartition(7).orderBy(F.rand(3)))
    assert shuffled.exceptAll(current).count() == 0
    older = versions.withColumn("updated", F.col("updated") - F.expr("INTERVAL 1 DAY"))
    assert merge_versions(current, older).exceptAll(current).count() == 0


def test_quality_report_adds_up(spark, odd):
    raw = read_table(spark, odd, "quake_rows")
    report = ingest_quality_report(raw)
    totals = report.agg(*[F.sum(c).alias(c) for c in
                          ["n_rows", "n_accepted", "n_bad_time", "n_bad_location", "n_bad_magnitude", "n_repeated"]]).first()
    ingested = ingest_exports(raw)
    assert totals.n_rows == raw.count()
    assert totals.n_accepted == ingested.catalog.count()
    assert totals.n_bad_time + totals.n_bad_location + totals.n_bad_magnitude == ingested.quarantine.count()
    assert totals.n_repeated == raw.count() - raw.distinct().count()


@pytest.mark.parametrize("rules,values,message", [
    (lookup_rules(), dict(latitude=91.0, longitude=0.0, radius_km=1.0, start_date=dt.date(2015, 1, 1),
                          end_date=dt.date(2015, 1, 2)), "latitude value error"),
    (lookup_rules(), dict(latitude=float("nan"), longitude=0.0, radius_km=1.0, start_date=dt.date(2015, 1, 1),
                          end_date=dt.date(2015, 1, 2)), "latitude value error"),
    (lookup_rules(), dict(latitude=0.0, longitude=0.0, radius_km=0.0, start_date=dt.date(2015, 1, 1),
                          end_date=dt.date(2015, 1, 2)), "radius value error"),
    (lookup_rules(), dict(latitude=0.0, longitude=0.0, radius_km=1.0, start_date=dt.date(2016, 1, 1),
                          end_date=dt.date(2015, 1, 2)), "start/end date error"),
    (lookup_rules(), dict(latitude=0.0, longitude=0.0, radius_km=1.0, start_date=dt.date(2009, 12, 31),
                          end_date=dt.date(2015, 1, 2)), "start date must be after 1/1/2010"),
    (forecast_rules(), dict(latitude=0.0, longitude=0.0, radius_km=1.0, min_magnitude=2.4, years=5),
     "magnitude value error"),
    (forecast_rules(), dict(latitude=0.0, longitude=0.0, radius_km=1.0, min_magnitude=2.5, years=0),
     "years value error"),
    (magnitude_point_rules(), dict(latitude=0.0, longitude=0.0, depth_km=700.5), "depth value error"),
])
def test_single_requests_are_checked(rules, values, message):
    with pytest.raises(ValueError, match=message.replace("/", ".")):
        check_request(rules, **values)


def test_boundaries_are_valid():
    check_request(lookup_rules(), latitude=90.0, longitude=-180.0, radius_km=0.001,
                  start_date=dt.date(2010, 1, 1), end_date=dt.date(2010, 1, 1))
    check_request(forecast_rules(), latitude=-90.0, longitude=180.0, radius_km=1.0, min_magnitude=2.5, years=1)
    check_request(magnitude_point_rules(), latitude=0.0, longitude=0.0, depth_km=0.0)


def test_bad_request_raises_before_reading(spark):
    with pytest.raises(ValueError, match="radius value error"):
        lookup.historical_lookup(spark, "/nonexistent", radius_km=-1.0)
    with pytest.raises(ValueError, match="years value error"):
        forecast.forecast_probability(spark, "/nonexistent", years=0)


def test_approx_top_places_within_bounds(spark, sf001):
    cat = load_catalog(spark, sf001)
    exact = {r.place: r.n_events for r in places.count_by_place(cat).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    for size in (4096, 20):
        got = places.approx_top_places(cat.repartition(6), summary_size=size).collect()
        if size == 4096:
            assert len(got) == 10
            for r in got:
                assert abs(r.n_estimate - exact[r.place]) <= 0.001 * n
                assert exact[r.place] >= tenth - 0.002 * n
            reported = {r.place for r in got}
            assert all(p in reported for p, c in exact.items() if c > tenth + 0.002 * n)
        for r in got:
            assert r.n_estimate <= exact[r.place]


def test_batch_jobs_equal_single_requests(spark, sf001):
    lookups = read_table(spark, sf001, "lookup_requests").where("request_id in (1, 4, 6, 22)").collect()
    batch = lookup.batch_lookup(spark, sf001)
    summaries = {r.request_id: r for r in lookup.batch_lookup_summary(spark, sf001).collect()}
    for req in lookups:
        single = lookup.historical_lookup(spark, sf001, req.latitude, req.longitude, req.radius_km,
                                          req.start_date, req.end_date).collect()
        mine = batch.where(F.col("request_id") == req.request_id).orderBy("rank").collect()
        assert [r.id for r in single] == [r.id for r in mine]
        one = lookup.lookup_summary(spark, sf001, req.latitude, req.longitude, req.radius_km,
                                    req.start_date, req.end_date).first()
        assert one.n_matches == summaries[req.request_id].n_matches
        assert one.id == summaries[req.request_id].id
    forecasts = {r.request_id: r for r in forecast.batch_forecast(spark, sf001).collect()}
    for req in read_table(spark, sf001, "forecast_requests").where("request_id in (1, 5, 6, 7, 8)").collect():
        one = forecast.forecast_probability(spark, sf001, req.latitude, req.longitude, req.radius_km,
                                            req.min_magnitude, req.years).first()
        assert one.n_events == forecasts[req.request_id].n_events
    by_mag = {r.min_magnitude: r.n_events for r in forecast.forecast_by_magnitude(spark, sf001).collect()}
    assert by_mag[4.0] >= by_mag[4.5] >= by_mag[5.0] >= by_mag[6.0]
    ranges = read_table(spark, sf001, "hotspot_requests").where("request_id in (1, 2, 4)").collect()
    batch_hot = hotspots.batch_hotspots(spark, sf001)
    for req in ranges:
        single = [tuple(r) for r in hotspots.top_hotspots(spark, sf001, req.start_date, req.end_date).collect()]
        mine = [tuple(r)[1:] for r in batch_hot.where(F.col("request_id") == req.request_id).collect()]
        assert sorted(single) == sorted(mine)


def test_prediction_is_stable_and_batch_equals_single(spark, sf001):
    a = magnitude.predict_magnitude(spark, sf001).first().prediction
    b = magnitude.predict_magnitude(spark, sf001).first().prediction
    assert a == b
    points = {r.request_id: r for r in magnitude.batch_predict_magnitude(spark, sf001).collect()}
    p = points[1]
    single = magnitude.predict_magnitude(spark, sf001, p.latitude, p.longitude, p.depth_km).first().prediction
    assert abs(single - p.prediction) < 1e-12


def test_written_catalog_gives_the_same_answers(spark, sf001, tmp_path):
    out = str(tmp_path / "tables")
    ingest_folder(spark, sf001, out)
    written = load_catalog(spark, out)
    assert "year" in written.columns
    derived = load_catalog(spark, sf001)
    cols = [c for c in derived.columns]
    assert written.select(*cols).exceptAll(derived).count() == 0 and derived.exceptAll(written.select(*cols)).count() == 0
    set_aside = spark.read.parquet(f"{out}/quarantine").count()
    assert written.count() + set_aside == read_table(spark, sf001, "quake_rows").count()
    plan = lookup.find_earthquakes(written, 57.318, -154.902, 50.0, dt.date(2015, 1, 1), dt.date(2020, 12, 31))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in text
    assert "PushedFilters: [IsNotNull(event_type), IsNotNull(event_time), IsNotNull(latitude)" in text


def test_core_plans_run_no_python(spark, sf001):
    jobs = [lookup.historical_lookup, lookup.batch_lookup, hotspots.rank_hotspots, hotspots.batch_hotspots,
            forecast.batch_forecast, forecast.forecast_grid, catalog_jobs.upsert_catalog,
            catalog_jobs.ingest_quality_report]
    for job in jobs:
        text = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in text and "ArrowEval" not in text, job.__name__
        assert "NestedLoop" not in text and "Cartesian" not in text, job.__name__


def test_merging_exports_into_a_table(spark, odd, tmp_path):
    raw = read_table(spark, odd, "quake_rows")
    files = sorted(r.export_file for r in raw.select("export_file").distinct().collect())
    first = raw.where(F.col("export_file").isin(files[: len(files) // 2]))
    rest = raw.where(~F.col("export_file").isin(files[: len(files) // 2]))
    root = str(tmp_path / "current")
    catalog_jobs.merge_exports_into(spark, rest, root)
    catalog_jobs.merge_exports_into(spark, first, root)
    merged = catalog_jobs.merge_exports_into(spark, first, root)
    whole = latest_versions(versioned_rows(raw))
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def _tiny_catalog(spark):
    rows = [
        ("e1", dt.datetime(2015, 1, 1, 0, 0, 1), 10.0, 20.0, "Alpha", 3.0, "ml", 5.0, 0.0, 0.0, "earthquake"),
        ("e2", dt.datetime(2015, 1, 2, 0, 0, 1), 10.1, 20.1, "Beta", 4.5, "mb", 5.0, 0.0, 0.0, "earthquake"),
        ("e3", dt.datetime(2015, 1, 3, 0, 0, 1), 10.1, 20.1, "Beta", 2.0, "mb", 5.0, 0.0, 0.0, "Earthquake"),
        ("e4", dt.datetime(2015, 1, 4, 0, 0, 1), 10.2, 20.2, None, 5.0, "mb", 5.0, 0.0, 0.0, "earthquake"),
    ]
    return spark.createDataFrame(rows, "id string, event_time timestamp, latitude double, longitude double, "
                                       "place string, magnitude double, mag_type string, depth_km double, "
                                       "mag_error double, depth_error double, event_type string")


def test_short_rankings_and_empty_results(spark):
    cat = _tiny_catalog(spark)
    top = places.top_places(cat, 10).collect()
    assert [(r.rank, r.place, r.n_events) for r in top] == [(1, "Alpha", 1), (2, "Beta", 1)]
    assert places.rank_hotspots(cat.where("false"), 10).count() == 0
    many = places.rank_hotspots(cat, places.BROADCAST_TOP_ROWS + 1).collect()  # joined by a shuffle
    assert [(r.rank, r.place, r.n_events) for r in many] == [(1, "Alpha", 1), (2, "Beta", 1)]
    found = lookup.find_earthquakes(cat, -40.0, 100.0, 10.0, dt.date(2010, 1, 1), dt.date(2020, 1, 1))
    assert found.count() == 0


def test_rates_and_zero_probability(spark):
    from tremor.operators.forecast import annual_rate, count_in_circle, exceedance_probability

    cat = _tiny_catalog(spark)
    row = annual_rate(cat, catalog_years=10.0).first()
    assert row.n_events == 3 and abs(row.annual_rate - 0.3) < 1e-12
    assert annual_rate(cat.where("false")).first().n_events == 0
    none = exceedance_probability(count_in_circle(cat, -40.0, 100.0, 50.0, 2.5), 5).first()
    assert none.n_events == 0 and none.probability == 0.0
    some = exceedance_probability(count_in_circle(cat, 10.0, 20.0, 50.0, 4.0), 5).first()
    assert some.n_events == 2
    assert abs(some.probability - (1 - math.exp(-(2 / 11.0) * 5))) < 1e-12


def test_top_places_is_a_top_k_plan(spark):
    plan = places.top_places(_tiny_catalog(spark), 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject(limit=10" in plan


def test_range_pieces_cover_each_range_exactly(spark):
    import calendar
    import random

    from tremor.plans.hotspots import range_pieces

    rng = random.Random(3)
    base = dt.date(2010, 1, 1)
    reqs = []
    for i in range(300):
        a = base + dt.timedelta(days=rng.randint(-40, 4100))
        reqs.append((i, a, a + dt.timedelta(days=rng.choice([0, 1, 5, 27, 28, 30, 31, 59, 60, 365, 1000, 5000]))))
    reqs += [(1000, dt.date(2016, 2, 1), dt.date(2016, 2, 29)), (1001, dt.date(2016, 2, 29), dt.date(2016, 3, 1)),
             (1002, dt.date(2016, 3, 1), dt.date(2016, 2, 1))]
    lo, hi = dt.date(2010, 1, 3), dt.date(2020, 12, 30)
    months, days = range_pieces(spark.createDataFrame(reqs, "request_id long, start_date date, end_date date"), lo, hi)
    cover = {}
    for r in months.collect():
        for d in range(calendar.monthrange(r.month.year, r.month.month)[1]):
            cover.setdefault(r.request_id, []).append(r.month + dt.timedelta(days=d))
    for r in days.collect():
        cover.setdefault(r.request_id, []).append(r.day)
    for i, a, b in reqs:
        a2, b2 = max(a, lo), min(b, hi)
        want = [a2 + dt.timedelta(days=k) for k in range((b2 - a2).days + 1)] if a2 <= b2 else []
        assert sorted(cover.get(i, [])) == want, (i, a, b)


def test_time_span_hint_keeps_exact_boundaries(spark, tmp_path):
    from tremor.schema import EXPORT_COLUMNS
    from tremor.sources.tables import days_span, instants_span

    def row(i, time):
        values = {c: None for c in EXPORT_COLUMNS}
        values.update(time=time, latitude="1.0", longitude="2.0", depth="3.0", mag="2.0", id=f"t{i}",
                      place="x", type="earthquake")
        return tuple(values[c] for c in EXPORT_COLUMNS) + ("f.csv", dt.datetime(2021, 1, 1))

    times = ["2014-12-31T23:59:59.999Z", "2015-01-01T00:00:00.000Z", "2015-06-01T12:00:00.500Z",
             "2020-12-31T23:59:59.999Z", "2021-01-01T00:00:00.000Z", " 2015-06-01T12:00:00.000Z",
             "2015-06-01T12:00:00Z", "2015/06/01 12:00:00"]
    folder = str(tmp_path)
    schema = ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS) + ", export_file string, fetched_at timestamp"
    spark.createDataFrame([row(i, t) for i, t in enumerate(times)], schema).write.parquet(f"{folder}/quake_rows.parquet")
    start, end = dt.date(2015, 1, 1), dt.date(2020, 12, 31)
    hinted = load_catalog(spark, folder, within=days_span(start, end))
    from tremor.operators.filters import filter_date_range, filter_time_range
    exact = filter_date_range(load_catalog(spark, folder), start, end)
    assert sorted(r.id for r in filter_date_range(hinted, start, end).collect()) == sorted(r.id for r in exact.collect())
    assert sorted(r.id for r in exact.collect()) == ["t1", "t2", "t3"]
    a, b = dt.datetime(2015, 6, 1, 12, 0, 0, 700000), dt.datetime(2020, 12, 31, 23, 59, 59)
    got = filter_time_range(load_catalog(spark, folder, within=instants_span(a, b)), a, b)
    assert sorted(r.id for r in got.collect()) == ["t3"]


def test_forecast_probability_monotone(spark, sf001):
    def p(**kw):
        params = dict(latitude=57.318, longitude=-154.902, radius_km=50.0, min_magnitude=3.0, years=5)
        params.update(kw)
        return forecast.forecast_probability(spark, sf001, **params).first().probability

    assert p(years=1) <= p(years=5) <= p(years=20)
    assert p(radius_km=10.0) <= p(radius_km=50.0) <= p(radius_km=200.0)
    assert p(min_magnitude=2.5) >= p(min_magnitude=3.5) >= p(min_magnitude=5.0)
    assert 0.0 <= p(min_magnitude=9.0) <= p(years=1) <= 1.0
