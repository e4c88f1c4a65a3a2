"""Nearest earthquakes against a plain search, and towns found from free-text addresses."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from tremor.operators.addresses import place_addresses, town_key
from tremor.operators.nearest import nearest_earthquakes

QUAKE = "id string, event_time timestamp, latitude double, longitude double, magnitude double, depth_km double"


def _km(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return round(2 * 6371.0 * math.atan2(math.sqrt(min(h, 1)), math.sqrt(max(0, 1 - h))), 3)


def test_nearest_equals_a_plain_search(spark):
    pick = random.Random(5)
    # A crowd at one town, many at one and the same place, and some anywhere.
    places = [(57 + pick.gauss(0, 0.05), -155 + pick.gauss(0, 0.05)) for _ in range(600)] + [(57.0, -155.0)] * 200
    places += [(math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180)) for _ in range(200)]
    quakes = [(f"q{i:04}", dt.datetime(2020, 1, 1), *at, 3.0, 1.0) for i, at in enumerate(places)]
    points = [(57.0, -155.0), (57.3, -155.4), (90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (10.0, 20.0), (10.0, 20.0), (-57.0, 25.0)]
    asked = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "request_id long, latitude double, longitude double")
    table = spark.createDataFrame(quakes, QUAKE)
    for k in (1, 7):
        got = {(r.request_id, r.rank): (r.distance_km, r.id) for r in nearest_earthquakes(table, asked, k).collect()}
        best = {i: sorted((_km(p, q[2:4]), q[0]) for q in quakes)[:k] for i, p in enumerate(points)}
        want = {(i, n): found for i, rows in best.items() for n, found in enumerate(rows, 1)}
        assert {key: i for key, (_, i) in got.items()} == {key: i for key, (_, i) in want.items()}
        assert all(abs(got[key][0] - want[key][0]) < 0.0011 for key in want)


def test_few_or_no_earthquakes(spark):
    asked = spark.createDataFrame([(1, 10.0, 20.0)], "request_id long, latitude double, longitude double")
    one = spark.createDataFrame([("a", None, -10.0, -160.0, None, None)], QUAKE)
    assert [(r.request_id, r.rank, r.id) for r in nearest_earthquakes(one, asked).collect()] == [(1, 1, "a")]
    assert nearest_earthquakes(one.limit(0), asked).count() == 0
    assert nearest_earthquakes(one, asked.limit(0)).count() == 0
    with pytest.raises(ValueError):
        nearest_earthquakes(one, asked, 0)


def test_town_of_an_address(spark):
    assert town_key("3 Low Road, ulvik  springs ,OSTREL") == town_key("Ülvik Springs,Ostrel") == "ulvik springs,ostrel"
    assert town_key("Ulvik Springs") is town_key("") is town_key(None) is None
    towns = [(1, "Ülvik", "Ostrel", 1.0, 2.0), (2, "Kelm", "Ostrel", 1.0, 2.0), (3, "kelm", "Ostrel", 3.0, 2.0),
             (4, "Far", "Ostrel", float("nan"), 2.0), (5, None, "Ostrel", 1.0, 2.0), (6, "Kelm", "Ostrel", None, 2.0)]
    gazetteer = spark.createDataFrame(towns, "place_id long, name string, region string, latitude double, longitude double")
    texts = ["1 Street, Ülvik, ostrel", "Kelm, Ostrel", "Far, Ostrel", "Ülvik", None, ", Ostrel"]
    addresses = spark.createDataFrame(list(enumerate(texts)), "address_id long, address string")
    got = {r.address_id: (r.place_id, r.reason) for r in place_addresses(addresses, gazetteer).collect()}
    assert got == {0: (1, None), 1: (None, "ambiguous"), **{i: (None, "unknown") for i in (2, 3, 4, 5)}}
