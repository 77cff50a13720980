"""Test that each query with a reference SQL statement returns the same rows as DuckDB."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, query_param


def queries_with_sql():
    for package in ("uploads", "queue", "history", "coverage", "catalog"):
        queries = import_module(f"gridtally.plans.{package}.queries")
        statements = vars(import_module(f"gridtally.plans.{package}.sql"))
        for name, query in vars(queries).items():
            if callable(query) and name.upper() in statements:
                yield query_param(query, statements[name.upper()])


@pytest.mark.parametrize("statement", list(queries_with_sql()))
def test_query_matches_reference_sql(result, data_dir, statement):
    assert_matches_sql(result, data_dir, statement)
