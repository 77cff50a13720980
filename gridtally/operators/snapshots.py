"""Change detection between full snapshots of consecutive releases.

Rows are shuffled and sorted once, and that order is reused both to deduplicate and to find each
row's previous version. Hot keys are deduplicated first to keep window partitions small.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, when

from gridtally.functions.measures import level, level_columns
from gridtally.operators.calendar import ReleaseCalendar
from gridtally.operators.joins import join_lookup
from gridtally.operators.keyed import drop_repeats, deduplicate_hot_keys
from gridtally.operators.shapes import repartition_by_range
from gridtally.schemas import CELL_KEY, DELIVERY_KEY, MEASURES, RELEASE, STATE

# Status codes in `change_to`: changed in the latest release, and absent from the previous release.
CURRENT_CODE = "999999"
NEW_CODE = "888888"

HISTORY_LABEL_COLUMNS = (
    "change_to",
    "actual",
    "stale_actual",
    "valid_from",
    "valid_to",
)

_WORKING_COLUMNS = {
    "copies",
    "change_type",
    "changed",
    "before",
    "prev_release",
    "next_release",
}


@dataclass(frozen=True)
class HistoryConfig:
    """The key columns within a state, the columns to compare, and the deduplication order."""

    keys: tuple[str, ...] = ("id",)
    compared: tuple[str, ...] = MEASURES
    order: tuple[str, ...] = ("row_id",)


def get_cell_levels(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    *,
    together: Sequence[str] = CELL_KEY,
) -> DataFrame:
    """Return the `row_id` and levels of the last loaded row for each cell and release.

    The result is partitioned by `together` with bounded partition sizes, so grouping by those
    columns needs no further shuffle.
    """
    return drop_repeats(
        _select_levels(df, measures), [*CELL_KEY, RELEASE], ["row_id"], together
    )


def get_cell_time_series(df: DataFrame) -> DataFrame:
    """Return the rows of `get_cell_levels`, partitioned so that per-cell windows need no shuffle."""
    return _deduplicate_per_release(
        _select_levels(df, MEASURES), CELL_KEY, ["row_id"]
    ).drop("copies")


def filter_latest_deliveries(df: DataFrame) -> DataFrame:
    """Keep the rows of each state's own latest release."""
    latest_releases_df = (
        df.select(*DELIVERY_KEY)
        .distinct()
        .groupBy(STATE)
        .agg(F.max(RELEASE).alias(RELEASE))
    )
    return join_lookup(df, latest_releases_df, DELIVERY_KEY, "left_semi")


def with_previous_release(
    df: DataFrame,
    calendar: ReleaseCalendar,
    measures: Sequence[str] = MEASURES,
    keys: Sequence[str] = CELL_KEY,
) -> DataFrame:
    """Compare each row with the same key's row in the immediately preceding release.

    `df` must have one row per key and release. Adds `prev_release`, the previous levels as the
    struct `before`, and `changed`. The last two are null if the key was absent from that release;
    there is no fallback to older releases.
    """
    window = Window.partitionBy(*keys).orderBy(RELEASE)
    lag_columns = {
        f"_last_{name}": lag(name).over(window) for name in (RELEASE, *measures)
    }
    prev_levels = {name: level(f"_last_{name}") for name in measures}
    is_consecutive = col(f"_last_{RELEASE}") == col("prev_release")
    diff_columns = {
        "before": when(
            is_consecutive,
            struct(*(old.alias(name) for name, old in prev_levels.items())),
        ),
        "changed": when(
            is_consecutive,
            reduce(or_, (old != level(m) for m, old in prev_levels.items())),
        ),
    }
    return (
        calendar.attach(df.withColumns(lag_columns), "prev_release")
        .withColumns(diff_columns)
        .drop(*lag_columns)
    )


def pair_consecutive_releases(
    df: DataFrame, calendar: ReleaseCalendar | None = None
) -> DataFrame:
    """Return the cells present in two consecutive releases, with their levels in both."""
    compared_df = with_previous_release(
        get_cell_time_series(df), calendar or ReleaseCalendar.of(df)
    )
    return compared_df.filter(col("changed").isNotNull())


def old_and_new_level(measure: str) -> dict[str, Column]:
    """Return the previous and current level of `measure` for a `pair_consecutive_releases` row."""
    return {"old_level": col("before")[measure], "new_level": col(measure)}


def change_type() -> Column:
    """Classify a `with_previous_release` row as initial, new, changed or unchanged."""
    return (
        when(col("prev_release").isNull(), "initial")
        .when(col("changed").isNull(), "new")
        .when(col("changed"), "changed")
        .otherwise("unchanged")
    )


def classify_changes(
    df: DataFrame,
    calendar: ReleaseCalendar,
    config: HistoryConfig = HistoryConfig(),
    row_count: int | None = None,
) -> DataFrame:
    """Keep the last row for each key and delivery, and add `copies` and `change_type`.

    A row with a null key never matches another row. It gets a surrogate key, which also prevents
    null-key skew. If `row_count` is given, the data is range-partitioned by state and key, so the
    result can be written by delivery without another shuffle.
    """
    if conflicting_columns := sorted(_WORKING_COLUMNS.intersection(df.columns)):
        raise ValueError(
            f"historisation needs the column names {', '.join(conflicting_columns)} for itself"
        )
    has_null_key = reduce(or_, (col(key).isNull() for key in config.keys))
    surrogate_keys = {
        f"_alone_{name}": when(has_null_key, col(name))
        for name in (RELEASE, *config.order)
    }
    keys = [STATE, *config.keys, *surrogate_keys]
    deduped_df = _deduplicate_per_release(
        df.withColumns(surrogate_keys), keys, config.order, row_count
    )
    compared_df = with_previous_release(deduped_df, calendar, config.compared, keys)
    return compared_df.select(*df.columns, "copies", change_type().alias("change_type"))


def label(classified_df: DataFrame, calendar: ReleaseCalendar) -> DataFrame:
    """Derive the `HISTORY_LABEL_COLUMNS` from each row's change type and the calendar alone.

    `change_to` is a status, not an end date: for an unchanged row it holds the previous release.
    `actual` flags the latest release. `stale_actual` is for consumers used to incrementally
    updated tables, where the flag is never cleared on unchanged rows.
    """
    change_type_col = col("change_type")
    is_latest = col("next_release").isNull()
    status = (
        when(change_type_col == "new", NEW_CODE)
        .when(change_type_col == "unchanged", col("prev_release"))
        .when(is_latest, CURRENT_CODE)
        .otherwise(col(RELEASE))
    )
    status_columns = {
        "change_to": status,
        "actual": is_latest,
        "stale_actual": is_latest | (change_type_col == "unchanged"),
    }
    unlabeled_df = classified_df.drop(*HISTORY_LABEL_COLUMNS)
    dated_df = calendar.attach(
        unlabeled_df, "prev_release", "next_release", "valid_from", "valid_to"
    )
    return dated_df.withColumns(status_columns).select(
        *unlabeled_df.columns, *HISTORY_LABEL_COLUMNS
    )


def _select_levels(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return df.dropna(subset="id").select(
        *CELL_KEY, RELEASE, "row_id", *level_columns(measures)
    )


def _deduplicate_per_release(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Keep each key's last row per release with `copies`, partitioned by key and sorted by release."""
    pre_deduped_df = deduplicate_hot_keys(df, [*keys, RELEASE], order)
    partitioned_df = (
        repartition_by_range(pre_deduped_df, keys, row_count)
        if row_count
        else pre_deduped_df.repartition(*keys)
    )
    window = Window.partitionBy(*keys, RELEASE).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    window_columns = {
        "_next": lead("copies").over(window),
        "copies": F.sum("copies").over(running_window),
    }
    return (
        partitioned_df.withColumns(window_columns)
        .filter(col("_next").isNull())
        .drop("_next")
    )
