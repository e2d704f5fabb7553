"""Every query with reference SQL returns what the SQL returns, on the regular
tables and on the small tables full of nulls, repeats and odd values."""

from __future__ import annotations

import pytest

from tests.oracle import compare, sql_names


@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql(spark, sf001, name):
    compare(spark, sf001, name)


@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    compare(spark, odd_dir, name)
