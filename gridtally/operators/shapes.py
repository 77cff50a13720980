"""Helpers for schema alignment, partitioning and reshaping."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    collect_set,
    inline,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from gridtally.functions.quoting import sql_name
from gridtally.session import settings_applied

# A row that takes five bytes on disk takes hundreds in a sort buffer or hash table. Spark sizes
# tasks by compressed bytes, so tasks that hold their rows in memory are sized by row count instead.
ROWS_PER_TASK = 500_000

_MIN_PARTITIONS = 8
_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"

# The default of `spark.shuffle.sort.bypassMergeThreshold`.
_BYPASS_MERGE_THRESHOLD = 200


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast `rows` to `schema`. Missing columns become null; unknown columns raise `ValueError`."""
    input_columns = set(rows.columns)
    if unknown_columns := sorted(input_columns - set(schema.names)):
        raise ValueError(f"the target has no column {', '.join(unknown_columns)}")
    missing_columns = {
        f.name: lit(None).cast(f.dataType)
        for f in schema
        if f.name not in input_columns
    }
    column_types = (
        (sql_name(field.name), field.dataType.simpleString()) for field in schema
    )
    return rows.withColumns(missing_columns).selectExpr(
        [f"CAST({c} AS {dtype}) {c}" for c, dtype in column_types]
    )


def repartition_by_range(
    rows: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition about `row_count` rows by `columns` ahead of a partitioned write.

    With the table's partition columns first, each task writes few files and a hot partition is
    split across many tasks. Small inputs still get several tasks, since their cost is dominated by
    opening one file per table partition.
    """
    return rows.repartitionByRange(_get_partition_count(row_count), *columns)


def repartition_by_hash(
    rows: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition about `row_count` rows by `columns` into partitions of bounded size.

    Grouping by those columns then needs no further shuffle, nor does joining to a DataFrame
    partitioned with the same `row_count`.
    """
    return rows.repartition(_get_partition_count(row_count), *columns)


def rebalance_unbuffered(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by `columns` when a task may emit any number of rows, e.g. from a large archive.

    The partition count is capped at the bypass merge threshold so that tasks write shuffle output
    straight to disk. Adaptive query execution still splits oversized partitions.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.hint(
        "rebalance", min(shuffle_partitions, _BYPASS_MERGE_THRESHOLD), *columns
    )


def bounded_input_splits(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Return a context manager that bounds input split size for tables of up to `row_count` rows.

    A task that feeds a shuffle of over 200 partitions buffers all its input, and a default-sized
    split may hold tens of millions of rows. A split is never smaller than a row group or, in a
    large file, than Spark's file open cost.
    """
    if fits_single_partition(row_count):
        return nullcontext()
    min_partitions = int(
        spark.conf.get(_MIN_PARTITION_NUM_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    return settings_applied(
        spark,
        {
            _MIN_PARTITION_NUM_KEY: str(
                max(min_partitions, _get_partition_count(row_count))
            )
        },
    )


def fits_single_partition(row_count: int) -> bool:
    """Return whether `row_count` rows fit in one task, in which case partitioning is irrelevant."""
    return row_count <= ROWS_PER_TASK


def unpivot_columns(
    rows: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    names: Iterable[str],
    values: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Unpivot to one row per name, with `id_columns`, `label_column` and the `values(name)` columns."""
    structs = [
        struct(
            lit(name).alias(label_column),
            *(v.alias(k) for k, v in values(name).items()),
        )
        for name in names
    ]
    return rows.select(*id_columns, inline(array(*structs)))


def concat_sorted_distinct(value: Column | str, separator: str) -> Column:
    """Aggregate a group's distinct non-null values into a delimited string, in code point order."""
    return array_join(sort_array(collect_set(value)), separator)


def _get_partition_count(row_count: int) -> int:
    return max(_MIN_PARTITIONS, math.ceil(row_count / ROWS_PER_TASK))
