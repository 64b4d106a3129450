"""Every job that has an expected-result statement returns the same rows as DuckDB."""

import inspect

import pytest

from oreline.plans import expected_sql, expected_sql_names, queries
from tests.compare import assert_same, duck, rows_of


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, data_dir, name, folder_name):
    folder = data_dir / folder_name
    job = getattr(queries, name)
    kwargs = {"write": False} if "write" in inspect.signature(job).parameters else {}
    df = job(spark, str(folder), **kwargs)
    assert_same(rows_of(df), duck(folder, expected_sql(name)))
