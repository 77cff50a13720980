"""Batch jobs and reports, with one package per domain.

Each package contains functions over DataFrames and tables, a `queries` module that runs them on a
directory of Parquet tables, and a `sql` module with the equivalent queries in DuckDB SQL.
"""
