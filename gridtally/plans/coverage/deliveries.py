"""Data quality checks on state deliveries."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    median,
    rint,
    translate,
    try_divide,
    when,
)

from gridtally.functions.measures import level, concat_matching_names
from gridtally.operators.calendar import ReleaseCalendar
from gridtally.operators.grid import parse_square_id
from gridtally.operators.joins import join_lookup
from gridtally.operators.shapes import unpivot_columns
from gridtally.operators.snapshots import get_cell_levels, pair_consecutive_releases
from gridtally.schemas import DELIVERY_KEY, MEASURES, RELEASE, STATE
from gridtally.sources.scratch import pin
from gridtally.sources.tables import Database, Table

_RATE_TOLERANCE = 1e-9


class DuplicateKeyError(ValueError):
    """Raised when a delivery contains the same cell more than once."""


def check_duplicate_keys(
    df: DataFrame, quarantine_table: Table, strict: bool = False
) -> DataFrame:
    """Report the duplicate cells in each delivery and whether their levels conflict.

    All but the last row of each duplicate key are appended to `quarantine_table`. With `strict`,
    any duplicate then raises `DuplicateKeyError`.
    """
    keys = [*DELIVERY_KEY, "id"]
    non_null_df = df.dropna(subset="id")
    duplicate_keys_df = (
        non_null_df.groupBy(*keys)
        .agg(count("*").alias("copies"), F.max("row_id").alias("kept_row_id"))
        .filter(col("copies") > 1)
    )
    duplicates_df = pin(join_lookup(non_null_df, duplicate_keys_df, keys))
    quarantine_table.append_missing(
        duplicates_df.filter(col("row_id") < col("kept_row_id")), ["row_id"]
    )
    if strict and (example := duplicates_df.select(*keys).first()):
        raise DuplicateKeyError(
            f"{example} is repeated; see {quarantine_table.identifier} for all"
        )
    variant_count = count_distinct(*map(level, MEASURES))
    return duplicates_df.groupBy(*keys).agg(
        F.max("copies").alias("copies"),
        count_distinct("loaded_at").alias("loads"),
        variant_count.alias("variants"),
        (variant_count > 1).alias("conflicting"),
        F.max("kept_row_id").alias("kept_row_id"),
    )


def profile(df: DataFrame) -> DataFrame:
    """Profile each measure per delivery: null and anomalous value counts, min, max and mean."""

    def build_aggregates(measure: str) -> dict[str, Column]:
        value = col(measure)
        finite_value = when(F.abs(value) < float("inf"), value)
        return {
            "row_count": count("*"),
            "nulls": count("*") - count(value),
            "non_finite": count(value) - count(finite_value),
            "negatives": count_if(finite_value < 0),
            "fractions": count_if(finite_value != rint(finite_value)),
            "min_value": F.min(finite_value),
            "max_value": F.max(finite_value),
            "mean_value": try_divide(F.sum(finite_value), count(finite_value)),
            "omitted": count(value) == 0,
        }

    aggs_by_measure = {measure: build_aggregates(measure) for measure in MEASURES}
    wide_df = df.groupBy(*DELIVERY_KEY).agg(
        *(
            v.alias(f"{m}_{name}")
            for m, aggs in aggs_by_measure.items()
            for name, v in aggs.items()
        )
    )

    def get_stat_columns(measure: str) -> dict[str, Column]:
        return {name: col(f"{measure}_{name}") for name in aggs_by_measure[measure]}

    return unpivot_columns(wide_df, DELIVERY_KEY, "measure", MEASURES, get_stat_columns)


def arrivals(df: DataFrame) -> DataFrame:
    """Return each delivery's row count, load count and first load time.

    A delivery is `late` if a later release from the same state was loaded before it.
    """
    loads_df = df.groupBy(*DELIVERY_KEY, "loaded_at").count()
    deliveries_df = loads_df.groupBy(*DELIVERY_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    later_releases_window = Window.partitionBy(STATE).orderBy(desc(RELEASE))
    first_loaded_at = col("first_loaded_at")
    return deliveries_df.withColumn(
        "late", first_loaded_at > F.min(first_loaded_at).over(later_releases_window)
    )


def gaps(df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Classify the delivery for each state and release as missing, late, reloaded or ok."""
    arrivals_df = pin(arrivals(df))
    all_states_df = (
        arrivals_df.select(STATE).union(states_df.select("kennung")).distinct()
    )
    status = (
        when(col("row_count") == 0, "missing")
        .when(col("late"), "late")
        .when(col("loads") > 1, "reloaded")
        .otherwise("ok")
    )
    return (
        ReleaseCalendar.of(arrivals_df)
        .for_each_release(all_states_df)
        .join(arrivals_df, list(DELIVERY_KEY), "left")
        .fillna(0, ["row_count", "loads"])
        .withColumn("verdict", status)
        .withColumnRenamed(STATE, "kennung")
        .drop("late")
    )


def find_border_conflicts(df: DataFrame) -> DataFrame:
    """Return the ids for which multiple states report different levels in the same release."""
    conflicting_measures = concat_matching_names(
        {name: F.min(name) != F.max(name) for name in MEASURES}
    )
    return (
        get_cell_levels(df, together=["id", RELEASE])
        .groupBy("id", RELEASE)
        .agg(
            count("*").alias("states"),
            F.min(STATE).alias("first_state"),
            F.max(STATE).alias("last_state"),
            conflicting_measures.alias("measures"),
        )
        .filter(col("measures") != "")
    )


def detect_change_rate_outliers(df: DataFrame, mad_threshold: float = 5.0) -> DataFrame:
    """Compare each delivery's share of changed cells with the other states in the same release.

    A delivery is `unusual` if its rate is more than `mad_threshold` median absolute deviations
    (MAD) from the median. These statistics are robust to a single faulty delivery.
    """
    release_window = Window.partitionBy(RELEASE)
    change_rate = col("change_rate")
    abs_deviation = F.abs(change_rate - col("median_rate"))
    return (
        pair_consecutive_releases(df)
        .groupBy(*DELIVERY_KEY)
        .agg(count("*").alias("compared"), count_if("changed").alias("changed"))
        .withColumn("change_rate", col("changed") / col("compared"))
        .withColumn("median_rate", median(change_rate).over(release_window))
        .withColumn("spread", median(abs_deviation).over(release_window))
        .withColumn(
            "unusual", abs_deviation - mad_threshold * col("spread") > _RATE_TOLERANCE
        )
    )


def detect_swapped_columns(df: DataFrame) -> DataFrame:
    """Find the measure pairs in each delivery that appear swapped since the previous release.

    Only cells whose two levels previously differed can reveal a swap. A pair is reported if most
    of those cells now have the two levels swapped. A delivery that corrects a swap is also reported.
    """
    measure_pairs = {f"{a},{b}": (a, b) for a, b in combinations(MEASURES, 2)}

    def build_swap_flags(pair: str) -> dict[str, Column]:
        (old_a, a), (old_b, b) = (
            (col("before")[name], col(name)) for name in measure_pairs[pair]
        )
        return {"telling": old_a != old_b, "traded": (a == old_b) & (b == old_a)}

    transitions_df = (
        pair_consecutive_releases(df)
        .groupBy(*DELIVERY_KEY, "before", *MEASURES)
        .count()
    )
    swapped_count = when(col("traded"), col("count"))
    return (
        unpivot_columns(
            transitions_df,
            [*DELIVERY_KEY, "count"],
            "measures",
            measure_pairs,
            build_swap_flags,
        )
        .filter("telling")
        .groupBy(*DELIVERY_KEY, "measures")
        .agg(
            F.sum("count").alias("telling_cells"),
            F.sum(swapped_count).alias("swapped_cells"),
        )
        .filter(2 * col("swapped_cells") > col("telling_cells"))
    )


def find_malformed_ids(df: DataFrame) -> DataFrame:
    """Return ids that are invalid only due to whitespace or case, with their normalized `grid_id`.

    Historisation compares ids exactly, so each of these appears as a new cell. Unless the delivery
    also contains the normalized id (`also_delivered`), the real cell appears to have been removed.
    """
    raw_id = col("id")
    grid_id = translate(btrim(raw_id, lit(" \t\r\n")), "Mne", "mNE")
    malformed_df = df.filter((raw_id != grid_id) & parse_square_id(grid_id).isNotNull())
    malformed_counts_df = pin(
        malformed_df.groupBy(*DELIVERY_KEY, "id", grid_id.alias("grid_id")).count()
    )
    join_keys = [*DELIVERY_KEY, "grid_id"]
    delivered_ids_df = df.select(*DELIVERY_KEY, raw_id.alias("grid_id"))
    matched_df = join_lookup(
        delivered_ids_df, malformed_counts_df.select(*join_keys), join_keys, "left_semi"
    ).distinct()
    flagged_df = malformed_counts_df.join(
        matched_df.withColumn("also_delivered", lit(True)), join_keys, "left"
    ).fillna(False)
    return flagged_df.withColumnRenamed("count", "row_count")


def count_state_tables(
    database: Database,
    include_pattern: str = "coverage_",
    exclude_pattern: str = "bridge",
) -> DataFrame:
    """Find a database's state tables by name and count their rows and distinct ids per release."""
    return (
        database.scan(include_pattern, exclude_pattern)
        .groupBy("source_table", RELEASE)
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("ids"),
            F.max("row_id").alias("max_row_id"),
        )
    )
