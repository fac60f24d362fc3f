"""Every query that has a SQL statement returns the same rows as that statement on DuckDB."""

from __future__ import annotations

import pytest

from docketflow import entrypoints as ep
from docketflow.sql_checks import statements

from .frames import assert_same, duck

SQL = statements()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    df = getattr(ep, name)(spark, root)
    assert_same(df, duck(root), SQL[name])
