"""Test that queries return no rows on empty input, or raise if they require portal links."""

import pytest

from gridtally.cli import discover_queries
from gridtally.plans.ingest.portal import LayoutChangedError
from tests.support import query_param

PORTAL_DEPENDENT_QUERY_NAMES = (
    "release_ingest",
    "release_ingest_new_columns",
    "release_ingest_separators",
    "monthly_refresh",
)
PORTAL_INDEPENDENT_QUERIES = [
    query
    for name, query in discover_queries().items()
    if name not in PORTAL_DEPENDENT_QUERY_NAMES
]


@pytest.mark.parametrize(
    "data_dir",
    [query_param(query, "empty_dir") for query in PORTAL_INDEPENDENT_QUERIES],
    indirect=True,
)
def test_query_returns_no_rows_on_empty_tables(result):
    assert result.isEmpty()


@pytest.mark.parametrize("name", PORTAL_DEPENDENT_QUERY_NAMES)
def test_ingest_raises_on_empty_portal(spark, empty_dir, name):
    with pytest.raises(LayoutChangedError):
        discover_queries()[name](spark, empty_dir)
