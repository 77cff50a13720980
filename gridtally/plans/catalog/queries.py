"""Catalog jobs over a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans.catalog.columns import (
    check_columns,
    find_type_mismatches,
    build_insert_column_lists,
    filter_tables_by_pattern,
)
from gridtally.plans.catalog.metadata import register_tables
from gridtally.sources.datasets import read_dataset
from gridtally.sources.tables import Database

# Default timestamp of the monthly run, fixed so that results are reproducible.
RUN_AT = datetime(2024, 11, 1)


def discover_state_tables(
    spark: SparkSession,
    data_dir: str,
    schema: str = "roh",
    include_pattern: str = "coverage_",
    exclude_pattern: str = "bridge",
) -> DataFrame:
    """List a schema's state tables and whether each has the columns required for historisation."""
    columns_df = read_dataset(spark, data_dir, "catalog_columns")
    return check_columns(
        filter_tables_by_pattern(columns_df, schema, include_pattern, exclude_pattern)
    )


def retyped_state_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column type mismatches between state tables, which prevent reading them as one table."""
    return find_type_mismatches(
        filter_tables_by_pattern(read_dataset(spark, data_dir, "catalog_columns"))
    )


def table_column_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's column list for an insert into the coverage table."""
    return build_insert_column_lists(read_dataset(spark, data_dir, "catalog_columns"))


def register_dataset_metadata(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Register every state table in a new data catalog and return its records."""
    columns_df = filter_tables_by_pattern(
        read_dataset(spark, data_dir, "catalog_columns")
    )
    metadata_table = Database.scratch(spark, "catalog").table("dataset_metadata")
    register_tables(
        columns_df.select("table_schema", "table_name").distinct(),
        metadata_table,
        run_at,
    )
    return metadata_table.read()
