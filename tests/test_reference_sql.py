"""Each dataset with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from stratum import datasets
from stratum.plans.reference_sql import available, reference_sql
from tests.conftest import assert_same_rows, data_dir, duckdb_views


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    actual = getattr(datasets, name)(spark, path)
    expected = duckdb_views(path).execute(reference_sql(name))
    assert_same_rows(actual, expected)
