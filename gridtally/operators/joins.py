"""Equi-joins that handle nullable keys and skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from gridtally.operators.shapes import fits_single_partition, repartition_by_hash
from gridtally.sources.scratch import pin

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 200_000
MAX_HOT_KEYS = 10_000

_ROW_OVERHEAD_BYTES = 32
_SAMPLES_PER_SALT = 200


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left join with null-safe key equality, keeping the left key columns."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_evenly(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, row_count: int
) -> DataFrame:
    """Join two unskewed DataFrames of up to `row_count` rows in partitions of bounded size.

    Large inputs get a sort-merge hint: Spark estimates size from compressed files and might
    otherwise broadcast a side with millions of rows.
    """
    left, right = (repartition_by_hash(df, on, row_count) for df in (left, right))
    return left.join(
        right if fits_single_partition(row_count) else right.hint("merge"),
        list(on),
        how,
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Join possibly skewed `rows` to a flat `lookup_df` with few rows per key.

    The lookup is materialized and broadcast if its estimated size fits `broadcast_bytes`.
    Otherwise both sides are shuffled into partitions of bounded size, with hot keys salted.
    `how` must be an inner or left join type.
    """
    lookup_df = _ensure_materialized(lookup_df)
    if is_broadcastable(lookup_df, broadcast_bytes):
        return rows.join(broadcast(lookup_df), list(on), how)
    return join_salted(
        rows, lookup_df, on, how, spread_by=spread_by, lookup_count=lookup_df.count()
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize the smaller side of an unskewed join and add a broadcast hint if it fits."""
    lookup_df = _ensure_materialized(lookup_df)
    return broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
    rows_per_salt: int | None = None,
    lookup_count: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of `rows` in proportion to its row count.

    Only the lookup rows of hot keys are replicated. Keys outside the `MAX_HOT_KEYS` most frequent
    are not salted, as each is a negligible share of the data. Salts are hashes of the `spread_by`
    columns (by default all columns without maps), so partitioning is deterministic on task retry.

    Key frequencies are estimated from a sample, since an exact count would hold all of a task's
    keys in memory. Sampling affects only partitioning, not the result. If `lookup_count` is given,
    partitions are sized by the row count of the larger side; otherwise Spark sizes them by bytes,
    which suits wide rows.
    """
    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    samples_per_salt = min(rows_per_salt, _SAMPLES_PER_SALT)
    sample_df = rows.select(*on).sample(samples_per_salt / rows_per_salt, 0)
    row_count = 0
    if lookup_count is not None:
        sample_df = pin(sample_df)
        row_count = max(
            lookup_count, sample_df.count() * rows_per_salt // samples_per_salt
        )
    salt_counts_df = sample_df.groupBy(*on).agg(
        ceil(count("*") / samples_per_salt).alias("_salts")
    )
    hot_keys_df = pin(
        salt_counts_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = join_null_safe(df, broadcast(hot_keys_df), on, "left")
        return joined_df.withColumn("_salt", salt).drop("_salts")

    spread_by = spread_by or [
        name for name, dtype in rows.dtypes if "map<" not in dtype
    ]
    salted_df = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    if fits_single_partition(row_count):
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")
    return join_evenly(salted_df, replicated_df, [*on, "_salt"], how, row_count).drop(
        "_salt"
    )


def is_broadcastable(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Estimate whether a materialized DataFrame fits `max_bytes` (default `BROADCAST_BYTES`)."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "struct", "map")):
            row_bytes += coalesce(octet_length(col(name).cast("string")), lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= (BROADCAST_BYTES if max_bytes is None else max_bytes)


def _ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it deterministically projects or filters checkpointed or local data."""
    plan = df._jdf.queryExecution().analyzed()
    is_deterministic = plan.deterministic()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_materialized = plan.nodeName() == "LocalRelation" or (
        plan.nodeName() == "LogicalRDD" and plan.rdd().isCheckpointed()
    )
    return df if is_deterministic and is_materialized else pin(df)
