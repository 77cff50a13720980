"""Reports on a database's column metadata, such as `information_schema.columns`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    lit,
    size,
    sort_array,
    struct,
)

from gridtally.operators.joins import join_lookup
from gridtally.operators.keyed import first_per_key
from gridtally.schemas import MEASURES, EXCLUDED_COLUMNS

# The columns a state table needs for historisation.
HISTORY_COLUMNS = (
    "id",
    *MEASURES,
    "actual",
    "change_from",
    "change_to",
    "partitioned",
    "valid_from",
    "valid_to",
)


def filter_tables_by_pattern(
    columns_df: DataFrame,
    schema: str = "roh",
    include_pattern: str = "coverage_",
    exclude_pattern: str = "bridge",
) -> DataFrame:
    """Keep the columns of tables in `schema` that match `include_pattern` but not `exclude_pattern`.

    Both are case-insensitive regular expressions that may match anywhere in the table name.
    """
    table_name = col("table_name")
    is_match = table_name.rlike(f"(?i){include_pattern}") & ~table_name.rlike(
        f"(?i){exclude_pattern}"
    )
    return columns_df.filter((col("table_schema") == schema) & is_match)


def check_columns(
    columns_df: DataFrame, expected_columns: Sequence[str] = HISTORY_COLUMNS
) -> DataFrame:
    """Report missing and extra columns, relative to `expected_columns`, for each table in one schema."""
    actual_names = col("names")
    expected_names = lit(sorted(expected_columns))
    missing_names = array_except(expected_names, actual_names)
    tables_df = columns_df.groupBy("table_name").agg(
        sort_array(collect_set("column_name")).alias("names")
    )
    return tables_df.select(
        "table_name",
        size(actual_names).cast("bigint").alias("column_count"),
        array_join(missing_names, "|").alias("missing_columns"),
        array_join(array_except(actual_names, expected_names), "|").alias(
            "extra_columns"
        ),
        (size(missing_names) == 0).alias("ready"),
    )


def find_type_mismatches(columns_df: DataFrame) -> DataFrame:
    """Return the columns in one schema whose type differs from the most common type for that name."""
    grouped = columns_df.groupBy("column_name", col("data_type").alias("usual_type"))
    type_counts_df = grouped.agg(count("*").alias("usual_tables"))
    common_types_df = first_per_key(
        type_counts_df, ["column_name"], [desc("usual_tables"), "usual_type"]
    )
    return (
        join_lookup(columns_df, common_types_df, ["column_name"])
        .filter(col("data_type") != col("usual_type"))
        .select("table_name", "column_name", "data_type", "usual_type", "usual_tables")
    )


def build_insert_column_lists(
    columns_df: DataFrame, excluded_columns: Sequence[str] = EXCLUDED_COLUMNS
) -> DataFrame:
    """Build a comma-separated list of each table's double-quoted column names, in ordinal order.

    Names are not escaped, so a list is only safe to use in SQL if no name contains a double quote.
    """
    sorted_columns = sort_array(collect_list(struct("ordinal_position", "column_name")))
    column_list = concat(
        lit('"'), array_join(sorted_columns["column_name"], '","'), lit('"')
    )
    return (
        columns_df.filter(~col("column_name").isin(*excluded_columns))
        .groupBy("table_schema", "table_name")
        .agg(column_list.alias("cols"), count("*").alias("column_count"))
    )
