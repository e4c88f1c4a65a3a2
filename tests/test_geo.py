"""Great-circle distance, circle boxes and the banded join against brute force."""

from __future__ import annotations

import math
import random

import pytest

from tremor.functions.geo import circle_box, haversine_km
from tremor.operators.filters import filter_radius
from tremor.operators.spatial import join_circles


def py_haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    h = min(h, 1.0)
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_known_distance(spark):
    df = spark.createDataFrame([(42.3584, -71.0598, 40.7143, -74.006)], "a double, b double, c double, d double")
    d = df.select(haversine_km("a", "b", "c", "d").alias("d")).first().d
    assert abs(d - 305.836) < 0.001


def test_distance_laws(spark):
    rows = [(0.0, 0.0, 0.0, 0.0), (10.0, 20.0, -10.0, -160.0), (-10.0, -160.0, 10.0, 20.0), (45.0, 0.0, -45.0, 180.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r.d for r in df.select(haversine_km("a", "b", "c", "d").alias("d")).collect()]
    assert got[0] == 0.0
    assert abs(got[1] - got[2]) < 1e-9
    assert all(0.0 <= d <= 20015.09 for d in got)
    assert not any(math.isnan(d) for d in got)


CIRCLES = [
    (57.318, -154.902, 50.0), (-17.9, 179.9, 50.0), (89.8, 0.0, 100.0), (-89.0, 10.0, 200.0),
    (0.0, -179.99, 300.0), (30.0, 0.0, 15000.0), (90.0, 180.0, 15000.0), (-90.0, -180.0, 0.001),
    (60.0, 179.5, 800.0), (10.0, 20.0, 500.0),
]


def _random_points(n, seed=7):
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        lat = math.degrees(math.asin(rng.uniform(-1, 1)))
        pts.append((f"p{i}", lat, rng.uniform(-180, 180)))
    # points on and near the special places
    pts += [("pole", 90.0, 0.0), ("south", -90.0, 45.0), ("am1", -17.9, -179.95), ("am2", -17.9, 180.0),
            ("edge", 0.0, -180.0 + 1e-9), ("east", 0.0, 180.0), ("west", 0.0, -180.0)]
    return pts


@pytest.mark.parametrize("lat,lon,radius", CIRCLES)
def test_box_never_excludes_a_point_in_the_circle(lat, lon, radius):
    box = circle_box(lat, lon, radius)
    for _, plat, plon in _random_points(20000):
        if py_haversine(lat, lon, plat, plon) <= radius:
            assert box.lat_min <= plat <= box.lat_max
            if box.lon_ranges:
                assert any(lo <= plon <= hi for lo, hi in box.lon_ranges)


def test_filter_radius_equals_brute_force(spark):
    pts = _random_points(5000)
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    for lat, lon, radius in CIRCLES:
        got = {r.id for r in filter_radius(df, lat, lon, radius).collect()}
        want = {i for i, a, b in pts if py_haversine(lat, lon, a, b) <= radius}
        assert got == want, (lat, lon, radius)


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_banded_join_equals_brute_force(spark, broadcast_rows):
    pts = _random_points(4000)
    events = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    circles = spark.createDataFrame(
        [(i, a, b, r) for i, (a, b, r) in enumerate(CIRCLES)],
        "request_id long, c_latitude double, c_longitude double, c_radius_km double",
    )
    got = sorted((r.request_id, r.id) for r in join_circles(events, circles, broadcast_rows=broadcast_rows).collect())
    want = sorted(
        (i, pid) for i, (a, b, r) in enumerate(CIRCLES) for pid, pa, pb in pts if py_haversine(a, b, pa, pb) <= r
    )
    assert got == want


def test_banded_join_plan_has_no_nested_loop(spark):
    events = spark.createDataFrame([("a", 1.0, 2.0)], "id string, latitude double, longitude double")
    circles = spark.createDataFrame([(1, 1.0, 2.0, 10.0)], "request_id long, c_latitude double, c_longitude double, c_radius_km double")
    plan = join_circles(events, circles)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan


def test_repeated_rows_give_repeated_pairs(spark):
    events = spark.createDataFrame([("a", 1.0, 2.0), ("a", 1.0, 2.0)], "id string, latitude double, longitude double")
    circles = spark.createDataFrame([(1, 1.0, 2.0, 10.0), (2, 1.01, 2.0, 10.0)],
                                    "request_id long, c_latitude double, c_longitude double, c_radius_km double")
    assert join_circles(events, circles).count() == 4


def test_box_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "pts")
    spark.createDataFrame(_random_points(100), "id string, latitude double, longitude double").write.parquet(path)
    plan = filter_radius(spark.read.parquet(path), 57.318, -154.902, 50.0)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude" in plan
