"""Every query that plain SQL can state is compared with that SQL,
run in DuckDB over the same tables, on a regular scale and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from sitewatch.plans import plain_sql, published, queries
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(plain_sql.BY_QUERY))
def test_query_matches_plain_sql(spark, name, folder):
    path = data_dir(folder)
    expected = duck(path).execute(plain_sql.BY_QUERY[name]).df()
    actual = getattr(queries if hasattr(queries, name) else published, name)(spark, path)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual.toPandas(), expected)
