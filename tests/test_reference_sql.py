"""Each query with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from isobar import jobs
from isobar.operators.sql import available, reference_sql
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from tests.conftest import data_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, name, scale):
    base = os.path.join(data_dir(), scale)
    if not os.path.isdir(base):
        base = os.path.join(os.path.dirname(data_dir()), scale)
    df = getattr(jobs, name)(spark, base)
    expected = rows_of_duckdb(reference_sql(name), base, df.columns)
    assert_same_rows(rows_of_spark(df), expected)
