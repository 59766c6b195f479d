"""Every job that has a DuckDB statement returns the same rows as it."""

from __future__ import annotations

import pytest

from stationlab import jobs, sqlspec
from tests.conftest import data_dir
from tests.rowcompare import assert_same_rows, pandas_rows, spark_rows

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sqlspec.names())
def test_job_matches_statement(spark, name, folder):
    tables = data_dir(folder)
    df = getattr(jobs, name)(spark, tables)
    expected = sqlspec.run(name, tables)
    assert list(df.columns) == list(expected.columns)
    assert_same_rows(spark_rows(df), pandas_rows(expected))
