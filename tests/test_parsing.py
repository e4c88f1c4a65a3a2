"""Reading export text: times, numbers, place keys, whole rows and CSV files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tremor.functions.parsing import export_instant, finite_number, place_key
from tremor.schema import EXPORT_COLUMNS
from tremor.sources.csv_exports import ingest_csv, read_export_lines
from tremor.sources.exports import ingest_exports

VALID = "2020-10-31T22:10:35.880Z"


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


def test_valid_time_drops_the_fraction(spark):
    assert one(spark, export_instant, VALID) == dt.datetime(2020, 10, 31, 22, 10, 35)


def test_millis_kept_when_asked(spark):
    got = one(spark, lambda c: export_instant(c, keep_millis=True), VALID)
    assert got == dt.datetime(2020, 10, 31, 22, 10, 35, 880000)


FORM = "{:04}-{:02}-{:02}T{:02}:{:02}:{:02}.{:03}Z"
LEAP_EVENING = (2016, 2, 29, 18, 45, 7, 250)


@pytest.mark.parametrize("field, value", [(0, 3001), (0, 999), (1, 13), (1, 0), (2, 30), (2, 0), (3, 25), (3, 24), (4, 61), (5, 60)])
def test_a_field_out_of_range_makes_the_time_null(spark, field, value):
    parts = list(LEAP_EVENING)
    parts[field] = value
    assert one(spark, export_instant, FORM.format(*LEAP_EVENING)) is not None
    assert one(spark, export_instant, FORM.format(*parts)) is None


@pytest.mark.parametrize("change", [
    lambda t: t.replace(".250", ""), lambda t: t.replace(".250", ".2"), lambda t: " " + t, lambda t: t + "\n",
    lambda t: t.replace("-", "/"), lambda t: t.replace("T", " "), lambda t: t.rstrip("Z"), lambda t: "1456771507250",
    lambda t: "", lambda t: None,
])
def test_another_form_makes_the_time_null(spark, change):
    assert one(spark, export_instant, change(FORM.format(*LEAP_EVENING))) is None


def test_parsed_times_order_like_their_texts(spark):
    steps = [dt.timedelta(seconds=7 ** n) for n in range(1, 11)]
    moments = [dt.datetime(2010, 3, 1) + step for step in steps]
    texts = [FORM.format(*m.timetuple()[:6], 0) for m in moments]
    assert [one(spark, export_instant, t) for t in texts] == moments


@pytest.mark.parametrize("text,value", [
    ("1.66", 1.66), (" 2.3", 2.3), (" 7 ", 7.0), ("-0.8", -0.8), ("1e3", 1000.0), (".5", 0.5), ("+3", 3.0),
])
def test_numbers_that_read(spark, text, value):
    assert one(spark, finite_number, text) == value


@pytest.mark.parametrize("text", ["NaN", "Infinity", "-Infinity", "inf", "12,5", "-", "", None, "bad",
                                  "1.5d", "0x1p3", "1e999"])
def test_numbers_that_do_not_read(spark, text):
    assert one(spark, finite_number, text) is None


@pytest.mark.parametrize("text,key", [
    ("12 km NNE of Varnok Flats, Ostrel", "Varnok Flats"),
    ("3 km N of Isle of Zanquì, Irrin", "Zanquì"),
    ("Belfra, Faral", "Belfra"),
    ("0km East of Antarctica", "Antarctica"),
    ("south of the Gamma Islands", "the Gamma Islands"),
    ("Delta, South", "Delta"),
    ("8 km S of Iota, Kappa, South", "Iota"),
    ("  padded of  Name , x", " Name "),
    (None, None),
])
def test_place_keys(spark, text, key):
    assert one(spark, place_key, text) == key


def _raw_row(**values):
    row = {c: None for c in EXPORT_COLUMNS}
    row.update(time=VALID, latitude="54.6", longitude="-159.6", depth="28.4", mag="7.6", magType="mww",
               id="r", place="99 km SE of Alpha, North", type="earthquake")
    row.update(values)
    return tuple(row[c] for c in EXPORT_COLUMNS) + ("f.csv", dt.datetime(2021, 1, 1))


def _raw_frame(spark, rows):
    schema = ", ".join(f"`{c}` string" for c in EXPORT_COLUMNS) + ", export_file string, fetched_at timestamp"
    return spark.createDataFrame(rows, schema)


def test_ingest_accepts_rejects_and_keeps_every_row(spark):
    rows = [
        _raw_row(id="ok", magError="0.04", depthError="3.2"),
        _raw_row(id="empty-errors", magError="", depthError=None),
        _raw_row(id="bad-lat", latitude="91.25"),
        _raw_row(id="bad-lon", longitude="-180.01"),
        _raw_row(id="nan-mag", mag="NaN"),
        _raw_row(id="no-depth", depth=""),
        _raw_row(id="bad-time", time="2020-02-30T01:00:00.000Z", latitude="bad"),
        _raw_row(id="negative", depth="-0.8", mag="-0.5", type="quarry blast"),
        _raw_row(id="ok-again"),
    ]
    raw = _raw_frame(spark, rows)
    ingested = ingest_exports(raw)
    accepted = {r.id: r for r in ingested.catalog.collect()}
    reasons = {r.id: r.reject_reason for r in ingested.quarantine.collect()}
    assert ingested.catalog.count() + ingested.quarantine.count() == raw.count()
    assert reasons == {"bad-lat": "location", "bad-lon": "location", "nan-mag": "magnitude",
                       "no-depth": "magnitude", "bad-time": "time"}
    assert accepted["ok"].mag_error == 0.04 and accepted["ok"].depth_error == 3.2
    assert accepted["empty-errors"].mag_error == 0.0 and accepted["empty-errors"].depth_error == 0.0
    assert accepted["negative"].depth_km == -0.8 and accepted["negative"].magnitude == -0.5
    assert accepted["ok"].place == "Alpha" and accepted["ok"].event_time == dt.datetime(2020, 10, 31, 22, 10, 35)


# Invented export lines, one per edge case, in the public export's column order.
DIRTY_CSV = """time,latitude,longitude,depth,mag,magType,nst,gap,dmin,rms,net,id,updated,place,type,horizontalError,depthError,magError,magNst,status,locationSource,magSource
2020-10-31T23:59:59.880Z,54.6,-159.6,28.4,7.6,mww,,,,,xx,r01,,"99 km SE of Alpha, North",earthquake,5.1,3.2,0.04,,reviewed,xx,xx
2020-10-02T01:00:00.000Z,19.2,-155.4,33.0,2.1,md,,,,,xx,r02,,"4 km E of Bēta, West",earthquake,,,,,reviewed,xx,xx
2020-10-03T01:00:00.000Z,-24.5,179.9,510.0,4.6,mb,,,,,xx,r03,,"south of the Gamma Islands",earthquake,9.9,8.1,0.1,,reviewed,xx,xx
2020-10-04T01:00:00.000Z,16.1,-96.5,10.0,4.1,mb,,,,,xx,r04,,"Delta, South",earthquake,2.0,1.9,0.2,,reviewed,xx,xx
2020-10-05T01:00:00.000Z,54.2,-4.5,5.0,1.2,ml,,,,,xx,r05,,"3 km N of Isle of Eta, East",earthquake,1.0,2.0,0.3,,reviewed,xx,xx
2020-10-06T01:00:00.000Z,35.0,-117.6,-0.8,1.4,ml,,,,,xx,r06,,"5 km NW of Theta, West",quarry blast,0.3,31.6,0.1,,reviewed,xx,xx
2020-10-07T01:00:00.000Z,12.1,-68.2,10.0,4.0,mb,,,,,xx,r07,,"8 km S of Iota, Kappa, South",earthquake,4.0,1.8,0.1,,reviewed,xx,xx
2020-10-08T01:00:00.000Z,1.0,1.0,1.0,,ml,,,,,xx,r08,,"1 km N of Alpha, North",earthquake,1,1,1,,reviewed,xx,xx
2020-10-09T01:00:00Z,1.0,1.0,1.0,3.0,ml,,,,,xx,r09,,"1 km N of Alpha, North",earthquake,1,1,1,,reviewed,xx,xx
2020-02-30T01:00:00.000Z,1.0,1.0,1.0,3.0,ml,,,,,xx,r10,,"1 km N of Alpha, North",earthquake,1,1,1,,reviewed,xx,xx
2020-10-11T01:00:00.000Z,bad,1.0,1.0,3.0,ml,,,,,xx,r11,,"1 km N of Alpha, North",earthquake,1,1,1,,reviewed,xx,xx
2020-10-12T01:00:00.000Z,1.0,1.0,1.0,NaN,ml,,,,,xx,r12,,"1 km N of Alpha, North",earthquake,1,1,1,,reviewed,xx,xx
2020-10-13T01:00:00.000Z,1.0,1.0,1.0,3.0,ml,,,,,xx,r13,,"1 km N of Alpha, South",earthquake,,,,,,,
"""


def test_csv_reader_binds_by_name_and_honours_quotes(spark, tmp_path):
    path = tmp_path / "dirty.csv"
    path.write_text(DIRTY_CSV, encoding="utf-8")
    lines = read_export_lines(spark, str(path))
    assert {r.export_file for r in lines.select("export_file").distinct().collect()} == {"dirty.csv"}
    ingested = ingest_csv(lines)
    got = {r.id: r for r in ingested.catalog.collect()}
    reasons = {r.line.split(",")[11]: r.reject_reason for r in ingested.quarantine.collect()}
    assert reasons == {"r08": "magnitude", "r09": "time", "r10": "time", "r11": "location", "r12": "magnitude"}
    assert got["r01"].place == "Alpha" and got["r01"].mag_error == 0.04 and got["r01"].depth_error == 3.2
    assert got["r01"].event_time == dt.datetime(2020, 10, 31, 23, 59, 59)
    assert got["r02"].place == "Bēta" and got["r02"].mag_error == 0.0
    assert got["r03"].place == "the Gamma Islands" and got["r03"].event_type == "earthquake"
    assert got["r04"].place == "Delta"
    assert got["r05"].place == "Eta"
    assert got["r06"].event_type == "quarry blast" and got["r06"].depth_km == -0.8
    assert got["r07"].place == "Iota" and got["r07"].event_type == "earthquake"
    assert got["r13"].place == "Alpha"


def test_csv_files_of_different_columns_load_side_by_side(spark, tmp_path):
    (tmp_path / "a.csv").write_text(DIRTY_CSV, encoding="utf-8")
    (tmp_path / "b.csv").write_text(
        "mag,type,longitude,latitude,id,time,depth,magType,place,depthError,magError,comment\r\n"
        '3.5,earthquake,10.5,-20.5,s01,2020-10-05T01:00:00.000Z,7,ml,"5 km N of ""Old"" Alpha, East",,0.5,"a, b"\r\n'
        "\r\n"
        '3.5,earthquake,10.5,-20.5,s02,2020-10-05T01:00:00.000Z,7,ml,5 km N of Alpha, East,,0.5,\r\n'
        '3.5,earthquake,10.5,-20.5,s03,2020-10-05T01:00:00.000Z,7,ml,"5 km N of Alpha, East,,0.5,\r\n'
        '3.5,earthquake,10.5,-20.5,s04,2020-10-05T01:00:00.000Z,7,ml\r\n'
        ",,,,,,,,,,,\n", encoding="utf-8")
    ingested = ingest_csv(read_export_lines(spark, str(tmp_path)))
    rows = {r.id: r for r in ingested.catalog.collect()}
    assert len(rows) == 9 and (rows["s01"].latitude, rows["s01"].longitude) == (-20.5, 10.5)
    assert rows["s01"].place == '"Old" Alpha' and rows["s01"].mag_error == 0.5
    aside = {(r.export_file, r.line_no): r.reject_reason for r in ingested.quarantine.collect()}
    assert {k[1]: v for k, v in aside.items() if k[0] == "b.csv"} == {4: "fields", 5: "fields", 6: "fields", 7: "time"}
    assert len(aside) == 4 + 5


def test_csv_reader_requires_columns(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text("time,latitude\n2020-10-31T23:59:59.880Z,1.0\n", encoding="utf-8")
    with pytest.raises(ValueError, match="lack required columns"):
        ingest_csv(read_export_lines(spark, str(path)))
