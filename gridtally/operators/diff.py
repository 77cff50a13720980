"""Anti-joins for finding source rows missing from a target table. All comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    grouping,
    struct,
)

from gridtally.operators.joins import (
    is_broadcastable,
    join_evenly,
    join_lookup,
    join_null_safe,
)
from gridtally.sources.scratch import pin


def anti_join_by_key(
    source_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the source rows whose composite key `columns` has no match in the target."""
    return join_null_safe(
        source_df, target_df.select(*columns).distinct(), columns, "left_anti"
    )


def anti_join_balanced(
    source_df: DataFrame, target_df: DataFrame, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Like `anti_join_by_key`, with bounded task sizes for two tables of up to `row_count` rows."""
    join_key = struct(*columns).alias("_key")
    unmatched_df = join_evenly(
        source_df.select("*", join_key),
        target_df.select(join_key),
        ["_key"],
        "anti",
        row_count,
    )
    return unmatched_df.drop("_key")


def anti_join_per_column(
    source_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the source rows where no value in `columns` occurs in the corresponding target column.

    This is stricter than `anti_join_by_key`: a match in any single column excludes the row.
    """
    flag_cols = {column: f"_known_{column}" for column in columns}
    has_match = array_contains(array(*flag_cols.values()), True)
    return (
        flag_existing_values(source_df, target_df, flag_cols)
        .filter(~has_match)
        .select(*source_df.columns)
    )


def flag_existing_values(
    source_df: DataFrame, target_df: DataFrame, flag_cols: Mapping[str, str]
) -> DataFrame:
    """Add a flag per column indicating whether the row's value occurs in that column of `target_df`.

    The target is scanned once for all columns. A single column may have low cardinality, so the
    distinct values are broadcast if they fit; otherwise hot keys are salted.
    """
    grouped = target_df.groupingSets([[column] for column in flag_cols], *flag_cols)
    distinct_values_df = pin(
        grouped.agg(
            *((grouping(c) == 0).alias(flag_col) for c, flag_col in flag_cols.items())
        )
    )
    can_broadcast = is_broadcastable(distinct_values_df)
    for column, flag_col in flag_cols.items():
        # Wrap the value in a struct to make the join null-safe.
        join_key = struct(column).alias("_value")
        keyed_df = source_df.select("*", join_key)
        lookup_df = distinct_values_df.filter(col(flag_col)).select(join_key, flag_col)
        if can_broadcast:
            source_df = keyed_df.join(broadcast(lookup_df), "_value", "left").drop(
                "_value"
            )
        else:
            source_df = join_lookup(keyed_df, lookup_df, ["_value"], "left").drop(
                "_value"
            )
    return source_df.fillna(False, list(flag_cols.values()))
