"""Coverage trends across releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from gridtally.functions.measures import is_served
from gridtally.functions.releases import is_valid_release, months_between_releases
from gridtally.operators.calendar import ReleaseCalendar
from gridtally.operators.shapes import unpivot_columns
from gridtally.operators.snapshots import (
    get_cell_levels,
    pair_consecutive_releases,
    old_and_new_level,
)
from gridtally.schemas import CELL_KEY, DELIVERY_KEY, MEASURES, RELEASE, STATE

FORECAST_MEASURES = ("lte", "nr", "nr_sa")


def compute_share_trend(df: DataFrame) -> DataFrame:
    """Compute each measure's share of served cells, per delivery and nationwide (null state)."""
    sum_exprs = (F.sum(name).alias(name) for name in ("cells", *MEASURES))
    grouped_counts = _count_served_cells(df, MEASURES).groupingSets(
        [[STATE, RELEASE], [RELEASE]], STATE, RELEASE
    )
    shares_df = _compute_shares(grouped_counts.agg(*sum_exprs), MEASURES)
    release_window = Window.partitionBy(STATE, "measure").orderBy(RELEASE)
    is_consecutive = lag(RELEASE).over(release_window) == col("prev_release")
    share_change = when(
        is_consecutive, col("share") - lag("share").over(release_window)
    )
    with_calendar_df = ReleaseCalendar.of(df).attach(shares_df, "prev_release")
    return with_calendar_df.select(
        *shares_df.columns, share_change.alias("share_change")
    )


def forecast_shares(
    df: DataFrame, measures: Sequence[str] = FORECAST_MEASURES, months_ahead: int = 3
) -> DataFrame:
    """Forecast shares `months_ahead` of the latest release by linear regression per state."""
    valid_df = df.filter(is_valid_release(col(RELEASE)))
    latest_release = lit(max(ReleaseCalendar.of(valid_df).releases, default=None)).cast(
        "string"
    )
    month_offset = months_between_releases(latest_release, col(RELEASE))
    intercept = regr_intercept(col("share"), month_offset)
    forecast = intercept + months_ahead * regr_slope(col("share"), month_offset)
    return (
        _compute_shares(_count_served_cells(valid_df, measures), measures)
        .groupBy(STATE, "measure")
        .agg(
            count("*").alias("points"),
            intercept.alias("fitted_share"),
            least(greatest(forecast, lit(0.0)), lit(1.0)).alias("forecast_share"),
        )
        .filter(col("points") >= 3)
    )


def count_level_transitions(df: DataFrame) -> DataFrame:
    """Count the cells in each transition from old to new level, per release and measure."""
    transitions_df = unpivot_columns(
        pair_consecutive_releases(df), [RELEASE], "measure", MEASURES, old_and_new_level
    )
    counts_df = transitions_df.groupBy(*transitions_df.columns).agg(
        count("*").alias("cells")
    )
    old_level_window = Window.partitionBy(RELEASE, "measure", "old_level")
    return counts_df.withColumn(
        "share", col("cells") / F.sum("cells").over(old_level_window)
    )


def find_unstable_cells(df: DataFrame, min_flips: int = 2) -> DataFrame:
    """Find the cells and measures whose service status flipped at least `min_flips` times."""

    def build_service_flags(measure: str) -> dict[str, Column]:
        return {"had": is_served(col("before")[measure]), "has": is_served(measure)}

    pairs_df = pair_consecutive_releases(df).withColumn(
        "pairs", count("*").over(Window.partitionBy(*CELL_KEY))
    )
    id_cols = [*CELL_KEY, RELEASE, "pairs"]
    return (
        unpivot_columns(
            pairs_df.filter("changed"),
            id_cols,
            "measure",
            MEASURES,
            build_service_flags,
        )
        .filter(col("had") != col("has"))
        .groupBy(*CELL_KEY, "measure")
        .agg(
            count("*").alias("flips"),
            count_if("had").alias("losses"),
            F.max("pairs").alias("pairs"),
            F.max(RELEASE).alias("last_flip"),
        )
        .filter(col("flips") >= min_flips)
    )


def count_rollout_cohorts(df: DataFrame) -> DataFrame:
    """Count each state's cells by their first release with 4G and their first release with 5G."""
    measures = ("lte", "nr")
    first_served_exprs = (
        F.min(when(is_served(m), col(RELEASE))).alias(f"first_{m}") for m in measures
    )
    return (
        get_cell_levels(df, measures)
        .groupBy(*CELL_KEY)
        .agg(*first_served_exprs)
        .groupBy(STATE, "first_lte", "first_nr")
        .agg(count("*").alias("cells"))
        .withColumn(
            "months_between", months_between_releases(col("first_lte"), col("first_nr"))
        )
    )


def _count_served_cells(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    served_counts = (count_if(is_served(name)).alias(name) for name in measures)
    return (
        get_cell_levels(df, measures)
        .groupBy(*DELIVERY_KEY)
        .agg(count("*").alias("cells"), *served_counts)
    )


def _compute_shares(counts_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    def build_share_columns(measure: str) -> dict[str, Column]:
        cell_count = col("cells")
        served_count = col(measure)
        return {
            "cells": cell_count,
            "served": served_count,
            "share": served_count / cell_count,
        }

    return unpivot_columns(
        counts_df, DELIVERY_KEY, "measure", measures, build_share_columns
    )
