"""Check that each query returns the same rows as its SQL equivalent, where one exists."""

import importlib
import importlib.util

import pytest

from tests.comparing import assert_matches_sql
from waitmart.cli import discover_queries


def iter_queries_with_sql():
    for name, query in discover_queries().items():
        sql_module = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module):
            if sql := getattr(importlib.import_module(sql_module), name.upper(), None):
                yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, input_dir), sql, input_dir)
