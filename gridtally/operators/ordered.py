"""Skew-tolerant lookup of the previous non-null value within a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from gridtally.operators.joins import join_null_safe
from gridtally.sources.scratch import pin


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_column: str = "previous",
    *,
    slices: int | None = None,
) -> DataFrame:
    """Add the last non-null `value` from the key's preceding rows. `order` must have no ties.

    A window partitioned by key would sort a hot key in a single task. Instead, the data is
    range-partitioned by key and order, and the window runs within each partition. Rows with no
    preceding value there fall back to the key's last value from earlier partitions, which takes
    only one summary row per key and partition.
    """
    repartition_args = [*keys, *order] if slices is None else [slices, *keys, *order]
    partitioned_df = pin(
        df.repartitionByRange(*repartition_args).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = ["_slice", *keys]

    non_null_order = when(value.isNotNull(), struct(*order))
    last_values_df = partitioned_df.groupBy(*slice_keys).agg(
        max_by(value, non_null_order).alias("_end")
    )
    carryover_df = last_values_df.select(
        *slice_keys,
        _last_preceding_value(col("_end"), keys, ["_slice"]).alias("_carried"),
    )

    windowed_df = partitioned_df.withColumn(
        output_column, _last_preceding_value(value, slice_keys, order)
    )
    joined_df = join_null_safe(
        windowed_df, carryover_df.dropna(subset="_carried"), slice_keys, "left"
    )
    return joined_df.withColumn(
        output_column, coalesce(output_column, "_carried")
    ).drop("_slice", "_carried")


def _last_preceding_value(
    value: Column, keys: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(window)
