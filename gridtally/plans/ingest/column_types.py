"""Schema inference for archives and schema drift detection across releases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count_distinct,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    when,
)

from gridtally.functions.csv_text import field_value, is_decimal, is_integer
from gridtally.functions.releases import extract_release_from_link
from gridtally.operators.calendar import ReleaseCalendar
from gridtally.operators.shapes import concat_sorted_distinct
from gridtally.schemas import RELEASE
from gridtally.sources.archives import decode_blocks, split_blocks
from gridtally.sources.scratch import pin
from gridtally.sources.zips import inflate

# One bit flag per value kind, so a column's values can be aggregated into a single bitmask.
_EMPTY = 1
_INTEGER = 2
_DECIMAL = 4
_BOOLEAN = 8
_TEXT = 16

# SQL types in order of preference, each mapped to the bitmask of value kinds it can store.
_SQL_TYPES = {
    "int8": _INTEGER,
    "float8": _EMPTY | _INTEGER | _DECIMAL,
    "bool": _BOOLEAN,
}
_MAX_TEXT_LENGTH = 100
_TEXT_TYPE = f"varchar({_MAX_TEXT_LENGTH})"

SPARK_TYPES = {
    "int8": "bigint",
    "float8": "double",
    "bool": "boolean",
    _TEXT_TYPE: "string",
}


def infer_types(archives_df: DataFrame) -> DataFrame:
    """Infer the column types of each archive's first data member from all of its values.

    Archives whose first member is malformed CSV produce no rows.
    """
    blocks_df = decode_blocks(inflate(archives_df)).filter(
        coalesce("member_no", lit(0)) == 0
    )
    fields = posexplode_outer(when(col("fault").isNull(), col("fields")))
    columns_df = (
        split_blocks(blocks_df)
        .select("url", "header", "is_record", fields.alias("index", "field"))
        .withColumn("value", coalesce(field_value(col("field")), lit("")))
        .groupBy("url", "index", get("header", "index").alias("column_name"))
        .agg(
            bit_or(when(col("is_record"), value_kind_bit(col("value")))).alias("kinds")
        )
    )
    is_malformed = bool_or(col("index").isNull()).over(Window.partitionBy("url"))
    return (
        columns_df.withColumn("faulty", is_malformed)
        .filter(~col("faulty"))
        .select(
            "url",
            (col("index") + 1).alias("pos"),
            "column_name",
            infer_sql_type(col("kinds")).alias("sql_type"),
        )
    )


def drift(columns_df: DataFrame) -> DataFrame:
    """Detect schema drift between consecutive releases in the output of `infer_types`."""
    release_columns_df = pin(
        columns_df.withColumn(RELEASE, extract_release_from_link(col("url")))
        .filter(col(RELEASE).rlike(r"\A[0-9]{6}\z"))
        .groupBy(RELEASE, "column_name")
        .agg(
            count_distinct("url").alias("archives"),
            concat_sorted_distinct("sql_type", ",").alias("sql_types"),
        )
    )
    calendar = ReleaseCalendar.of(release_columns_df)
    previous_columns_df = (
        calendar.attach(release_columns_df, "next_release")
        .select("next_release", "column_name", "archives", "sql_types")
        .toDF(RELEASE, "column_name", "prev_archives", "prev_types")
        .dropna(subset=RELEASE)
    )
    joined_df = release_columns_df.join(
        previous_columns_df, [RELEASE, "column_name"], "full"
    ).fillna(0)
    drift_type = (
        when(col(RELEASE).isin(*calendar.releases[:1]), "initial")
        .when(col("prev_archives") == 0, "added")
        .when(col("archives") == 0, "dropped")
        .when(col("sql_types") != col("prev_types"), "retyped")
        .otherwise("same")
    )
    return joined_df.select(
        col(RELEASE).alias("release"),
        "column_name",
        "archives",
        "prev_archives",
        coalesce("sql_types", lit("")).alias("sql_types"),
        drift_type.alias("drift"),
    )


def infer_sql_type(kind_mask: Column) -> Column:
    """Return the first SQL type that can store every value kind in `kind_mask`, or else text."""
    candidates = (
        when(kind_mask.bitwiseAND(~allowed_mask) == 0, name)
        for name, allowed_mask in _SQL_TYPES.items()
    )
    return coalesce(*candidates, lit(_TEXT_TYPE))


def resolve_common_type(types: Column) -> Column:
    """Return the common type for an array of distinct `types` inferred from different archives."""
    is_mixed_numeric = sort_array(types) == lit(["float8", "int8"])
    return (
        when(size(types) == 1, get(types, 0))
        .when(is_mixed_numeric, "float8")
        .otherwise(_TEXT_TYPE)
    )


def is_type_compatible(
    sql_type: Column, kind_mask: Column, max_length: Column
) -> Column:
    """Check whether `sql_type` can store the kinds in `kind_mask`, treating empty values as null."""
    type_checks = (
        when(sql_type == name, kind_mask.bitwiseAND(~(allowed_mask | _EMPTY)) == 0)
        for name, allowed_mask in _SQL_TYPES.items()
    )
    return coalesce(*type_checks, max_length <= _MAX_TEXT_LENGTH, lit(True))


def value_kind_bit(value: Column) -> Column:
    """Return the bit flag for a string value's kind. Aggregate a column's flags with bitwise OR."""
    return (
        when(value == "", _EMPTY)
        .when(is_integer(value), _INTEGER)
        .when(is_decimal(value), _DECIMAL)
        .when(value.rlike(r"(?i)\A(?:true|false)\z"), _BOOLEAN)
        .otherwise(_TEXT)
    )
