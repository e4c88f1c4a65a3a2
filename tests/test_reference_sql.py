"""Each job with reference SQL returns the same rows as that SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_rows
from tremor.plans import catalog, forecast, hotspots, lookup, magnitude
from tremor.plans.reference_sql import REFERENCE_SQL

MODULES = [catalog, forecast, hotspots, lookup, magnitude]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    cols, rows = duck_rows(sf001, REFERENCE_SQL[name])
    assert_same_rows(job(name)(spark, sf001), cols, rows)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    cols, rows = duck_rows(odd, REFERENCE_SQL[name])
    assert_same_rows(job(name)(spark, odd), cols, rows)
