"""Test helpers for building input tables and comparing results."""

import math
from collections import Counter
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.schemas import SCHEMAS


def mark_query(query):
    """Return the pytest marker that tells the `result` fixture which query to run."""
    return pytest.mark.query.with_args(query)


def query_param(query, *values):
    """Return a pytest parameter set for a test on the result of `query`."""
    return pytest.param(*values, marks=mark_query(query), id=query.__name__)


def arrow_table(name, rows):
    """Build an Arrow table from dicts using the schema of table `name`; omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def frame(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


@cache
def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def run_sql(data_dir, statement):
    """Run DuckDB SQL against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in statement:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_tuples(result):
    """Convert a DataFrame, an Arrow table or any iterable of rows to a list of tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that rows and their counts match in any order, with floats to nine significant digits."""
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}, missing: {missing}"


def assert_matches_sql(result, data_dir, statement):
    expected = run_sql(data_dir, statement)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure_before(monkeypatch, target_class, method_name, table_name):
    """Make the next call to `method_name` on table `table_name` raise `Stopped` before it runs."""
    original = getattr(target_class, method_name)
    failure_pending = [True]

    def fail_once(self, *args, **kwargs):
        if self.name == table_name and failure_pending:
            failure_pending.clear()
            raise Stopped
        return original(self, *args, **kwargs)

    monkeypatch.setattr(target_class, method_name, fail_once)


def _count_rows(result):
    return Counter(tuple(map(_plain, row)) for row in to_tuples(result))


def _plain(value):
    if not isinstance(value, float):
        return value
    return "NaN" if math.isnan(value) else float(f"{round(value, 11):.9g}")
