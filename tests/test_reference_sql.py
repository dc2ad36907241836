"""Each job with a plain-SQL statement of its result returns the same rows as that SQL run by DuckDB."""

import datetime as dt

import pytest

from carestar.plans import jobs
from carestar.plans.reference_sql import reference_sql, reference_sql_names
from rowsets import duck_connection, duck_rows, spark_rows

NAMES = reference_sql_names()

#: Arguments of jobs whose SQL states them as literals.
ARGUMENTS = {
    "calendar_dimension_build": {"now": dt.datetime(2026, 2, 1)},
    "completion_time_curve": {"as_of": dt.date(2026, 1, 1)},
    "patient_retention_purge": {"cutoff": dt.datetime(2024, 1, 1)},
}


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, duck_sf, name):
    got = spark_rows(getattr(jobs, name)(spark, sf001, **ARGUMENTS.get(name, {})))
    want = duck_rows(duck_sf, reference_sql(name))
    assert got == want


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, duck_odd, name):
    got = spark_rows(getattr(jobs, name)(spark, odd_dir, **ARGUMENTS.get(name, {})))
    want = duck_rows(duck_odd, reference_sql(name))
    assert got == want
