"""Great-circle geometry as Spark column expressions.

Distances use the haversine formula on a sphere of radius 6371.0 km, with
the haversine term capped at 1 so that nearly antipodal points give the
half circumference instead of NaN.

A distance test cannot be pushed into a file scan, so the radius searches
first test a latitude/longitude box that holds the whole circle. The box is
a plain range predicate: it reaches the Parquet reader as pushed filters
and, on a catalog written with its columns typed, skips row groups. The
exact distance test then runs on the few rows the box keeps.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Widening of every box, in degrees (about 10 cm), so rounding in the
# box arithmetic never excludes a point that the exact test accepts.
BOX_PAD_DEG = 1e-6


def _col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


@dataclass(frozen=True)
class Box:
    """Latitude range and longitude ranges that hold a circle on the sphere."""

    lat_min: float
    lat_max: float
    lon_ranges: tuple[tuple[float, float], ...]  # empty tuple: every longitude

    def predicate(self, lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
        """A range predicate true for every point of the circle."""
        la, lo = _col(lat), _col(lon)
        cond = (la >= self.lat_min) & (la <= self.lat_max)
        if self.lon_ranges:
            lon_cond = None
            for low, high in self.lon_ranges:
                part = (lo >= low) & (lo <= high)
                lon_cond = part if lon_cond is None else (lon_cond | part)
            cond = cond & lon_cond
        return cond


def circle_box(lat: float, lon: float, radius_km: float) -> Box:
    """The box that holds every point within ``radius_km`` of (lat, lon).

    With the angular radius d, latitude lies in lat +/- d. If the circle
    reaches a pole every longitude is possible; otherwise longitude lies
    within lon +/- asin(sin d / cos lat), split in two ranges where it
    crosses the antimeridian.
    """
    d = radius_km / EARTH_RADIUS_KM
    d_deg = math.degrees(d)
    lat_min = max(-90.0, lat - d_deg - BOX_PAD_DEG)
    lat_max = min(90.0, lat + d_deg + BOX_PAD_DEG)
    if abs(lat) + d_deg >= 90.0 or d >= math.pi / 2:
        return Box(lat_min, lat_max, ())
    dlon = math.degrees(math.asin(min(1.0, math.sin(d) / math.cos(math.radians(lat))))) + BOX_PAD_DEG
    low, high = lon - dlon, lon + dlon
    if high - low >= 360.0:
        return Box(lat_min, lat_max, ())
    ranges = []
    if low < -180.0:
        ranges += [(low + 360.0, 180.0), (-180.0, high)]
    elif high > 180.0:
        ranges += [(low, 180.0), (-180.0, high - 360.0)]
    else:
        ranges.append((low, high))
    return Box(lat_min, lat_max, tuple(ranges))


# ---------------------------------------------------------------------------
# Grid cells, the equi-join key of the radius join.

def lat_band(lat: Column | str) -> Column:
    """The one-degree latitude band of a point: floor(lat), with 90 in band 89."""
    return F.least(F.floor(_col(lat)), F.lit(89)).cast("int")


def lon_cell(lon: Column | str) -> Column:
    """The one-degree longitude cell of a point: floor(lon), with 180 in cell 179."""
    return F.least(F.floor(_col(lon)), F.lit(179)).cast("int")


def circle_bands(lat: Column, radius_km: Column) -> Column:
    """Array of every latitude band a circle can touch."""
    d_deg = F.degrees(radius_km / F.lit(EARTH_RADIUS_KM))
    low = F.greatest(F.floor(lat - d_deg - BOX_PAD_DEG), F.lit(-90)).cast("int")
    high = F.least(F.floor(lat + d_deg + BOX_PAD_DEG), F.lit(89)).cast("int")
    return F.sequence(low, high)


def circle_cells(lat: Column, lon: Column, radius_km: Column) -> Column:
    """Array of every longitude cell a circle can touch, in [-180, 179].

    All 360 cells when the circle reaches a pole or spans every longitude;
    otherwise the cells of lon +/- asin(sin d / cos lat), wrapped over the
    antimeridian.
    """
    d = radius_km / F.lit(EARTH_RADIUS_KM)
    d_deg = F.degrees(d)
    every = F.sequence(F.lit(-180), F.lit(179))
    reaches_pole = (F.abs(lat) + d_deg >= 90.0) | (d >= math.pi / 2)
    ratio = F.sin(d) / F.cos(F.radians(lat))
    dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) + BOX_PAD_DEG
    low = F.floor(lon - dlon).cast("int")
    high = F.floor(lon + dlon).cast("int")
    wrapped = F.array_distinct(
        F.transform(F.sequence(low, high), lambda c: F.pmod(c + 180, F.lit(360)) - 180)
    )
    return F.when(reaches_pole | (high - low >= 359), every).otherwise(wrapped)
