"""Every query with a reference statement returns the same rows as DuckDB running that statement."""

import pytest

from adlens.plans import catalog
from adlens.plans.reference_sql import REFERENCE_SQL
from tests.oracle import diff, duck, duck_rows, spark_rows

NAMES = sorted(REFERENCE_SQL)


def _check(spark, data_dir, name):
    query = getattr(catalog, name)
    s_cols, s_rows = spark_rows(query(spark, data_dir))
    d_cols, d_rows = duck_rows(duck(data_dir), REFERENCE_SQL[name])
    assert s_cols == d_cols
    assert s_rows == d_rows, diff(s_rows, d_rows)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, name):
    _check(spark, odd, name)
