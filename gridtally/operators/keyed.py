"""Deduplication by key and row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from gridtally.operators.joins import MAX_HOT_KEYS
from gridtally.operators.shapes import repartition_by_hash
from gridtally.sources.scratch import pin

HOT_KEY_ROWS = 50_000

_SAMPLES_PER_HOT_KEY = 50
_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp_ntz"}


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by `order`.

    Spark also applies the rank filter before the shuffle, so a hot key shuffles one row per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row for each key by `order`, plus any `aggregates` over the key's rows.

    `order` must be non-null and unique within a key. This is a plain aggregation, so duplicates
    are combined map-side before the shuffle.
    """
    value_types = {name: dtype for name, dtype in rows.dtypes if name not in keys}
    grouped = rows.groupBy(*keys)
    if len(order) == 1 and _FIXED_WIDTH_TYPES.issuperset(value_types.values()):
        # Fixed-width buffers allow hash aggregation; a struct would force sort aggregation.
        return grouped.agg(
            *(max_by(name, order[0]).alias(name) for name in value_types), *aggregates
        )
    last_row = F.max(
        struct(*order, *(name for name in value_types if name not in order))
    )
    return (
        grouped.agg(last_row.alias("_last"), *aggregates)
        .select("*", "_last.*")
        .drop("_last")
    )


def deduplicate_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply `last_per_key` to keys with about `HOT_KEY_ROWS` rows or more, and add `copies`.

    Other rows pass through unshuffled with `copies` = 1, so the caller must still deduplicate.
    Sampling for hot keys therefore affects only the stage at which a duplicate is dropped.
    """
    key_hash = xxhash64(*keys)
    sample_df = rows.select(key_hash.alias("hash")).sample(
        _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, 0
    )
    hot_keys_df = (
        sample_df.groupBy("hash").count().filter(col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    hot_hashes = [
        row.hash for row in hot_keys_df.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]
    passthrough_df = rows.withColumn("copies", lit(1).cast("bigint"))
    if not hot_hashes:
        return passthrough_df
    deduped_df = last_per_key(
        rows.filter(key_hash.isin(hot_hashes)), keys, order, count("*").alias("copies")
    )
    return passthrough_df.filter(~key_hash.isin(hot_hashes)).unionByName(deduped_df)


def drop_repeats(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], together: Sequence[str]
) -> DataFrame:
    """Deduplicate mostly unique keys with `last_per_key`, in partitions of bounded size.

    Map-side aggregation of such keys saves nothing and holds a whole file split in memory, so only
    hot keys are pre-aggregated. The result is partitioned by `together`, a subset of `keys`.
    """
    pre_deduped_df = deduplicate_hot_keys(rows, keys, order).drop("copies")
    return last_per_key(
        repartition_by_hash(pre_deduped_df, together, rows.count()), keys, order
    )


def add_row_numbers(
    rows: DataFrame, column_name: str, first: int
) -> tuple[DataFrame, int]:
    """Return `rows` numbered consecutively from `first` in their current order, and the row count.

    Each partition numbers its own rows, so only one count per partition is exchanged. The rows are
    materialized first to keep the numbering stable across actions.
    """
    id_columns = {
        "_part": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    indexed_df = pin(rows.withColumns(id_columns))
    partition_stats = sorted(
        indexed_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in partition_stats), initial=first))
    offsets = {
        part_id: start - min_id
        for (part_id, min_id, _), start in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(part_id, 0)}L" for part_id in range(max(offsets, default=0) + 1)
    )
    row_number = col("_serial") + expr(f"array({offsets_sql})")[col("_part")]
    numbered_df = indexed_df.select(row_number.alias(column_name), *rows.columns)
    return numbered_df, starts[-1] - first
