"""Views of cell changes between releases, computed directly from the coverage table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    get,
    inline,
    lag,
    last,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from gridtally.functions.measures import concat_matching_names
from gridtally.functions.timestamps import timestamp_ntz_literal
from gridtally.operators.calendar import ReleaseCalendar
from gridtally.operators.shapes import unpivot_columns
from gridtally.operators.snapshots import (
    pair_consecutive_releases,
    get_cell_time_series,
    classify_changes,
    old_and_new_level,
    with_previous_release,
)
from gridtally.schemas import CELL_KEY, DELIVERY_KEY, MEASURES, RELEASE, STATE
from gridtally.sources.scratch import pin

_CHANGE_TYPES = ("initial", "new", "changed", "unchanged")


def list_releases(df: DataFrame, size: int = 2, step: int = 1) -> DataFrame:
    """List each release with its previous and next release, validity period and state count.

    `pair` lists a sliding window of `size` releases that are processed together, starting with the
    current one. A window starts at every `step`-th release, and `pair` is null for the others.
    """
    state_counts_df = pin(
        df.groupBy(RELEASE).agg(count_distinct(STATE).alias("states"))
    )
    calendar = ReleaseCalendar.of(state_counts_df)
    pos = col("pos")
    window_releases = array_join(F.slice(calendar.codes(), pos, size), ",")
    return calendar.frame.join(state_counts_df, RELEASE).select(
        col(RELEASE).alias("release"),
        "pos",
        "prev_release",
        "next_release",
        when((pos - 1) % step == 0, window_releases).alias("pair"),
        (pos > len(calendar.releases) - 2).alias("in_last_two"),
        "valid_from",
        "valid_to",
        "states",
    )


def summarize_pending_loads(df: DataFrame, last_run: datetime) -> DataFrame:
    """Summarise each state's rows loaded since `last_run`.

    `must_run` is true if they include the latest release pending in any state. `open_releases`
    lists the releases that a run would affect: the pending ones and the current one.
    """
    is_pending = col("loaded_at") > timestamp_ntz_literal(last_run)
    counts_df = pin(df.groupBy(*DELIVERY_KEY, is_pending.alias("pending")).count())
    pending_release = when(col("pending"), col(RELEASE))
    latest_pending = lit(counts_df.agg(F.max(pending_release)).first()[0]).cast(
        "string"
    )
    current_release = F.max(when(~col("pending"), col(RELEASE)))
    open_releases = array_union(collect_set(pending_release), array(current_release))
    return counts_df.groupBy(STATE).agg(
        F.sum(when(col("pending"), col("count")).otherwise(0)).alias("pending_rows"),
        latest_pending.alias("newest_pending"),
        (count_if(pending_release == latest_pending) > 0).alias("must_run"),
        array_join(sort_array(open_releases), ",").alias("open_releases"),
    )


def compare_latest_two_releases(df: DataFrame) -> DataFrame:
    """Report level changes and their direction for cells in both of the latest two releases."""
    calendar = ReleaseCalendar.of(df)
    pairs_df = pair_consecutive_releases(
        df.filter(col(RELEASE).isin(*calendar.releases[-2:])), calendar
    )
    level_pairs = {name: (col("before")[name], col(name)) for name in MEASURES}
    changed_measures = concat_matching_names(
        {name: old != new for name, (old, new) in level_pairs.items()}
    )
    return pairs_df.select(
        *CELL_KEY,
        "prev_release",
        col(RELEASE).alias("release"),
        "changed",
        changed_measures.alias("changed_measures"),
        sum((new > old).cast("int") for old, new in level_pairs.values()).alias(
            "risen"
        ),
        sum((new < old).cast("int") for old, new in level_pairs.values()).alias(
            "fallen"
        ),
    )


def count_changes(df: DataFrame) -> DataFrame:
    """Count rows by change type for every state and release, including missing deliveries.

    Vanished cells do not need their own rows: their count is the previous release's cell count
    minus the changed and unchanged cells.
    """
    calendar = ReleaseCalendar.of(df)
    has_id = col("id").isNotNull()
    change_type = col("change_type")
    type_counts = (
        count_if(has_id & (change_type == name)).alias(f"n_{name}")
        for name in _CHANGE_TYPES
    )
    counts_df = pin(
        classify_changes(df, calendar)
        .groupBy(*DELIVERY_KEY)
        .agg(
            *type_counts,
            count_if(has_id).alias("cells"),
            count_if(~has_id).alias("n_null_id"),
            F.sum(col("copies") - 1).alias("n_superseded"),
        )
    )
    expected_df = calendar.for_each_release(counts_df.select(STATE).distinct())
    prev_cell_count = lag("cells", default=0).over(
        Window.partitionBy(STATE).orderBy(RELEASE)
    )
    vanished_count = prev_cell_count - col("n_changed") - col("n_unchanged")
    return (
        expected_df.join(counts_df, list(DELIVERY_KEY), "left")
        .fillna(0)
        .select(
            *DELIVERY_KEY,
            *(f"n_{name}" for name in _CHANGE_TYPES),
            vanished_count.alias("n_vanished"),
            "n_null_id",
            "n_superseded",
        )
    )


def find_presence_events(df: DataFrame) -> DataFrame:
    """Return one event for each release in which a cell appeared, returned or vanished."""
    seen_releases = col("seen")
    index = col("place")
    presence_df = (
        df.dropna(subset="id")
        .groupBy(*CELL_KEY)
        .agg(sort_array(collect_set(RELEASE)).alias("seen"))
        .select("*", posexplode(seen_releases).alias("place", RELEASE))
    )
    prev_seen = get(seen_releases, index - 1)
    next_seen = get(seen_releases, index + 1)
    release = col(RELEASE)
    next_release = col("next_release")

    def build_event(
        condition: Column, event_release: Column, event_type: Column, last_seen: Column
    ) -> Column:
        event = struct(
            event_release.alias(RELEASE),
            event_type.alias("event"),
            last_seen.alias("last_seen"),
        )
        return when(condition, event)

    start_type = when(prev_seen.isNull(), "appeared").otherwise("returned")
    start_event = build_event(
        ~prev_seen.eqNullSafe(col("prev_release")), release, start_type, prev_seen
    )
    end_event = build_event(
        ~next_seen.eqNullSafe(next_release), next_release, lit("vanished"), release
    )
    with_calendar_df = ReleaseCalendar.of(df).attach(
        presence_df, "prev_release", "next_release"
    )
    return with_calendar_df.select(
        *CELL_KEY, inline(array(start_event, end_event))
    ).dropna(subset="event")


def build_change_log(df: DataFrame) -> DataFrame:
    """Return a row per cell, release and measure whose level differs from the previous release."""
    changed_df = pair_consecutive_releases(df).filter("changed")
    id_cols = [*CELL_KEY, RELEASE, "prev_release"]
    transitions_df = unpivot_columns(
        changed_df, id_cols, "measure", MEASURES, old_and_new_level
    )
    return transitions_df.filter(col("old_level") != col("new_level"))


def collapse_versions(df: DataFrame) -> DataFrame:
    """Collapse each cell's consecutive releases with identical levels into one version row."""
    calendar = ReleaseCalendar.of(df)
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(RELEASE)
    is_version_start = coalesce("changed", lit(True))
    next_changed = lead("changed").over(cell_window)
    ended_by = when(next_changed, "changed").when(
        next_changed.isNull() & col("next_release").isNotNull(), "vanished"
    )
    compared_df = calendar.attach(
        with_previous_release(get_cell_time_series(df), calendar), "pos", "next_release"
    )
    running_window = cell_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    version_start = last(
        when(is_version_start, struct(RELEASE, "pos")), ignorenulls=True
    ).over(running_window)
    versioned_df = compared_df.withColumns(
        {
            "version_no": count_if(is_version_start).over(running_window).cast("int"),
            "start": version_start,
            "ended_by": ended_by,
        }
    )
    return versioned_df.filter(
        col("ended_by").isNotNull() | col("next_release").isNull()
    ).select(
        *CELL_KEY,
        "version_no",
        col("start")[RELEASE].alias("first_release"),
        col(RELEASE).alias("last_release"),
        (col("pos") - col("start.pos") + 1).alias("releases"),
        "ended_by",
        *MEASURES,
    )
