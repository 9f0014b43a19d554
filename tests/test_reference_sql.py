"""Spark queries agree with their DuckDB reference SQL on the sf0.01 tables and on odd rows."""

import os

import pytest

from klinekit.plans import catalog
from klinekit.sql import reference_sql
from tests.compare import compare

ORDERED = {"list_symbols", "ordered_range", "rollup_minute", "first_n_candles"}


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_sql(spark, sf001, name):
    assert compare(spark, getattr(catalog, name), reference_sql()[name], sf001, ordered=name in ORDERED) is None


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_sql_on_odd_rows(spark, data_dir, name):
    """The same agreement on tables with nulls, repeated rows and repeated keys whose rows differ."""
    odd = os.path.join(data_dir, "odd")
    assert compare(spark, getattr(catalog, name), reference_sql()[name], odd, ordered=name in ORDERED) is None
