"""Column expressions shared by the jobs: parsing, geodesy, report text and hashing."""

from tremor.functions.geo import EARTH_RADIUS_KM, circle_box, haversine_km
from tremor.functions.hashing import trains
from tremor.functions.parsing import export_instant, finite_number, number_or_zero, place_key

__all__ = [
    "EARTH_RADIUS_KM",
    "circle_box",
    "export_instant",
    "finite_number",
    "haversine_km",
    "number_or_zero",
    "place_key",
    "trains",
]
