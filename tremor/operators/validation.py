"""Request rules: which lookup, hotspot, forecast and scoring requests are answered.

Each kind of request has an ordered list of rules; the first rule a request
breaks gives its ``error_field`` and ``error_message``, and both are null
when every rule passes. A null or NaN value breaks its rule. The same rule
lists check a single request in Python (raising ``ValueError``) and mark a
whole table of requests in Spark, so the two can never disagree.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Requests may not start before the catalog's first day (that day is allowed).
CATALOG_START = dt.date(2010, 1, 1)


@dataclass(frozen=True)
class Rule:
    """One request rule: a value must lie in a range, or two dates must be ordered."""

    field: str
    message: str
    column: str
    low: float | dt.date | None = None
    high: float | dt.date | None = None
    strictly_above: float | None = None
    ordered_with: str | None = None  # this column must be <= that column

    def broken(self) -> Column:
        """Spark predicate: true when a row breaks the rule."""
        c = F.col(self.column)
        bad = c.isNull()
        if self.ordered_with is not None:
            other = F.col(self.ordered_with)
            return bad | other.isNull() | (c > other)
        if not isinstance(self.low, dt.date) and not isinstance(self.high, dt.date):
            bad = bad | F.isnan(c)
        if self.low is not None:
            bad = bad | (c < F.lit(self.low))
        if self.high is not None:
            bad = bad | (c > F.lit(self.high))
        if self.strictly_above is not None:
            bad = bad | (c <= F.lit(self.strictly_above))
        return bad

    def broken_by(self, values: dict) -> bool:
        """Python check of one request given as a dict of parameters."""
        v = values.get(self.column)
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return True
        if self.ordered_with is not None:
            other = values.get(self.ordered_with)
            return other is None or v > other
        if self.low is not None and v < self.low:
            return True
        if self.high is not None and v > self.high:
            return True
        if self.strictly_above is not None and v <= self.strictly_above:
            return True
        return False


def _position_rules() -> list[Rule]:
    return [
        Rule("latitude", "latitude value error", "latitude", low=-90.0, high=90.0),
        Rule("longitude", "longitude value error", "longitude", low=-180.0, high=180.0),
    ]


def _date_rules(catalog_start: dt.date) -> list[Rule]:
    return [
        Rule("startDate", "start/end date error", "start_date", ordered_with="end_date"),
        Rule("startDate", "start date must be after 1/1/2010", "start_date", low=catalog_start),
    ]


def lookup_rules(catalog_start: dt.date = CATALOG_START) -> list[Rule]:
    """Rules of a historical lookup request."""
    return _position_rules() + [
        Rule("radius", "radius value error", "radius_km", strictly_above=0.0),
    ] + _date_rules(catalog_start)


def hotspot_rules(catalog_start: dt.date = CATALOG_START) -> list[Rule]:
    """Rules of a hotspot request (a date range)."""
    return _date_rules(catalog_start)


def forecast_rules() -> list[Rule]:
    """Rules of a forecast request."""
    return _position_rules() + [
        Rule("radius", "radius value error", "radius_km", strictly_above=0.0),
        Rule("magnitude", "magnitude value error", "min_magnitude", low=2.5),
        Rule("years", "years value error", "years", low=1),
    ]


def magnitude_point_rules() -> list[Rule]:
    """Rules of a point to be scored by the magnitude model."""
    return _position_rules() + [
        Rule("depth", "depth value error", "depth_km", low=0.0, high=700.0),
    ]


def mark_requests(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``error_field`` and ``error_message`` of the first broken rule (null if none)."""
    field, message = None, None
    for rule in rules:
        cond = rule.broken()
        field = F.when(cond, F.lit(rule.field)) if field is None else field.when(cond, F.lit(rule.field))
        message = F.when(cond, F.lit(rule.message)) if message is None else message.when(cond, F.lit(rule.message))
    return requests.withColumn("error_field", field).withColumn("error_message", message)


def valid_requests(requests: DataFrame, rules: list[Rule]) -> DataFrame:
    """Only the requests that break no rule, with their own columns."""
    cond = None
    for rule in rules:
        broken = rule.broken()
        cond = broken if cond is None else (cond | broken)
    return requests.where(~cond)


def validate_lookup_requests(requests: DataFrame, catalog_start: dt.date = CATALOG_START) -> DataFrame:
    """Mark each lookup request with the first rule it breaks."""
    return mark_requests(requests, lookup_rules(catalog_start))


def validate_hotspot_requests(requests: DataFrame, catalog_start: dt.date = CATALOG_START) -> DataFrame:
    """Mark each hotspot request with the first rule it breaks."""
    return mark_requests(requests, hotspot_rules(catalog_start))


def validate_forecast_requests(requests: DataFrame) -> DataFrame:
    """Mark each forecast request with the first rule it breaks."""
    return mark_requests(requests, forecast_rules())


def validate_magnitude_points(points: DataFrame) -> DataFrame:
    """Mark each point to be scored with the first rule it breaks."""
    return mark_requests(points, magnitude_point_rules())


def check_request(rules: list[Rule], **values) -> None:
    """Raise ``ValueError`` with the message of the first rule a single request breaks."""
    for rule in rules:
        if rule.broken_by(values):
            raise ValueError(rule.message)
