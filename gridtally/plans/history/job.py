"""Incremental historisation job that keeps the history table in sync with the coverage table.

A ledger records the inputs that each delivery's history was computed from. Each run compares it
with the current deliveries and rewrites only the partitions that differ. The same job therefore
handles the initial backfill, new releases, late or reloaded deliveries and newly compared columns.
The ledger is written last, so an interrupted run can safely be retried.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, lag, lit, struct, when, xxhash64

from gridtally.functions.timestamps import timestamp_ntz_literal
from gridtally.operators.bounded import create_local_df
from gridtally.operators.calendar import (
    ReleaseCalendar,
    Delivery,
    is_in_deliveries,
    filter_to_deliveries,
)
from gridtally.operators.joins import join_evenly, join_lookup
from gridtally.operators.shapes import repartition_by_range, bounded_input_splits
from gridtally.operators.snapshots import (
    HISTORY_LABEL_COLUMNS,
    HistoryConfig,
    classify_changes,
    label,
)
from gridtally.plans.catalog.metadata import Description, register_tables
from gridtally.schemas import DELIVERY_KEY, RELEASE, STATE
from gridtally.sources.scratch import pin
from gridtally.sources.tables import Database, Table

logger = logging.getLogger(__name__)

# Maximum deliveries per scan filter and partition overwrite. Larger runs use multiple batches.
DELIVERIES_PER_PASS = 10_000

# Inputs that determine a delivery's change types. Its labels also depend on the next release.
_CHANGE_DETECTION_COLUMNS = (
    "row_count",
    "version",
    "prev_release",
    "prev_version",
    "rule",
)
_LEDGER_DDL = (
    "partitioned bigint, change_from string, row_count bigint, version bigint, "
    "prev_release string, prev_version bigint, rule string, next_release string"
)
_COUNTS_DDL = (
    "partitioned bigint, change_from string, change_type string, row_count bigint"
)


@dataclass(frozen=True)
class HistoryStore:
    """Output tables of the historisation job."""

    history: Table
    ledger: Table
    counts: Table
    superseded: Table
    metadata: Table
    description: Description = Description()

    @classmethod
    def within(cls, database: Database, name: str = "coverage_history") -> HistoryStore:
        """Return a store for the history table `name` and its auxiliary tables in `database`."""
        return cls(
            history=database.table(name, partition_by=(RELEASE, STATE)),
            ledger=database.table(f"{name}_ledger"),
            counts=database.table(f"{name}_counts"),
            superseded=database.table(f"{name}_superseded"),
            metadata=database.table("dataset_metadata"),
        )


@dataclass(frozen=True)
class PendingWork:
    """The target state of the ledger, with the `action` required for each delivery, if any.

    Actions are 'compare' (recompute change types), 'relabel' (reuse the stored ones) and 'remove'.
    """

    calendar: ReleaseCalendar
    ledger: DataFrame

    @property
    def deliveries(self) -> DataFrame:
        """The ledger entries that require an action."""
        return self.ledger.filter(col("action").isNotNull())

    def table_rows(self) -> int:
        """Return the total row count across all deliveries, pending or not."""
        return self.ledger.agg(F.sum("row_count")).first()[0] or 0

    def __bool__(self) -> bool:
        return not self.deliveries.isEmpty()

    def passes(self) -> Iterator[Sequence[Row]]:
        """Yield the pending entries in bounded batches, or one empty batch if there are none."""
        batches = batched(self.deliveries.toLocalIterator(), DELIVERIES_PER_PASS)
        yield next(batches, ())
        yield from batches


def list_deliveries(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per delivery with its `row_count` and a content checksum, `version`.

    Values are hashed with their column name, so swapping a value with a null in another column
    changes the checksum. An all-null column does not affect it.
    """
    hashable_cols = sorted(name for name, dtype in rows.dtypes if "map<" not in dtype)
    hash_inputs = (
        expr
        for name in hashable_cols
        for expr in (when(rows[name].isNotNull(), name), rows[name])
    )
    version = bit_xor(xxhash64(*hash_inputs)).alias("version")
    return rows.groupBy(*DELIVERY_KEY).agg(
        F.count("*").alias("row_count"), version, *aggregates
    )


def find_pending(
    rows: DataFrame,
    store: HistoryStore,
    rule: HistoryConfig = HistoryConfig(),
    deliveries: DataFrame | None = None,
) -> PendingWork:
    """Compare the deliveries in `rows` with the stored ledger and return the pending work.

    `deliveries` is an optional manifest from the loader, equivalent to the output of
    `list_deliveries`. If provided, `rows` is not read here; otherwise it is scanned once.
    """
    manifest_df = pin(list_deliveries(rows) if deliveries is None else deliveries)
    calendar = ReleaseCalendar.of(manifest_df)

    def get_prev_release_value(col_name: str) -> Column:
        release_window = Window.partitionBy(STATE).orderBy(RELEASE)
        is_consecutive = lag(RELEASE).over(release_window) == col("prev_release")
        return when(is_consecutive, lag(col_name).over(release_window))

    target_df = calendar.attach(
        manifest_df, "prev_release", "next_release"
    ).withColumns(
        {
            "prev_version": get_prev_release_value("version"),
            "prev_row_count": get_prev_release_value("row_count"),
            "rule": lit(
                ";".join(map(",".join, (rule.keys, rule.compared, rule.order)))
            ),
        }
    )
    action = (
        when(col("row_count").isNull(), "remove")
        .when(
            ~struct(*_CHANGE_DETECTION_COLUMNS).eqNullSafe(col("old_basis")), "compare"
        )
        .when(~col("next_release").eqNullSafe(col("old_next_release")), "relabel")
    )
    joined_df = target_df.join(
        _read_stored_deliveries(store), list(DELIVERY_KEY), "full"
    )
    return PendingWork(
        calendar, pin(joined_df.select(*target_df.columns, action.alias("action")))
    )


def historize(
    rows: DataFrame,
    store: HistoryStore,
    run_at: datetime,
    rule: HistoryConfig = HistoryConfig(),
    deliveries: DataFrame | None = None,
) -> PendingWork:
    """Incrementally update the stored history from `rows` and return the work that was applied.

    Only the deliveries returned by `find_pending` are rewritten, and only those and their
    predecessors are compared. Nothing is written if the history is already up to date.
    """
    work = find_pending(rows, store, rule, deliveries)
    _apply_pending_work(work, rows, store, run_at, rule)
    return work


def repair_history(
    rows: DataFrame,
    store: HistoryStore,
    run_at: datetime,
    rule: HistoryConfig = HistoryConfig(),
    deliveries: DataFrame | None = None,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Run `historize` on an existing history and return the rows that it added or relabelled.

    `old_type` and `old_change_to` hold the previous labels and are null for added rows. The result
    is materialised eagerly, so selecting only the required `columns` reduces the cost.
    """
    work = find_pending(rows, store, rule, deliveries)
    join_keys = [*DELIVERY_KEY, *rule.order]
    rename_map = {"change_type": "old_type", "change_to": "old_change_to"}
    stored_df = filter_to_deliveries(store.history.read(), work.deliveries).select(
        *join_keys, *rename_map
    )
    stored_count = stored_df.count()
    with bounded_input_splits(rows.sparkSession, max(stored_count, work.table_rows())):
        before_df = pin(stored_df.withColumnsRenamed(rename_map))
        _apply_pending_work(work, rows, store, run_at, rule)
        after_df = filter_to_deliveries(store.history.read(), work.deliveries)
        joined_df = join_evenly(
            after_df, before_df, join_keys, "left", max(stored_count, after_df.count())
        )
        relabelled_df = joined_df.filter(
            array(*rename_map) != array(*rename_map.values())
        )
        return pin(relabelled_df.select(*columns))


def _read_stored_deliveries(store: HistoryStore) -> DataFrame:
    """Return the deliveries that have a history partition, left-joined to their ledger entries."""
    spark, ledger = store.history.spark, store.ledger
    partitions = (
        (int(state), release) for release, state in store.history.partitions()
    )
    partitions_df = create_local_df(
        spark, partitions, f"{STATE} bigint, {RELEASE} string"
    )
    ledger_df = (
        ledger.read() if ledger.exists() else create_local_df(spark, [], _LEDGER_DDL)
    )
    old_cols = struct(*_CHANGE_DETECTION_COLUMNS).alias("old_basis"), col(
        "next_release"
    ).alias("old_next_release")
    return partitions_df.join(
        ledger_df.select(*DELIVERY_KEY, *old_cols), list(DELIVERY_KEY), "left"
    )


def _apply_pending_work(
    work: PendingWork,
    rows: DataFrame,
    store: HistoryStore,
    run_at: datetime,
    rule: HistoryConfig,
) -> None:
    spark, history = rows.sparkSession, store.history
    if history.exists() and not work:
        logger.info("%s is up to date", history.identifier)
        return

    # Pending rows may be concentrated in a few files, so size input splits from the whole table.
    with bounded_input_splits(spark, work.table_rows()):
        for batch in work.passes():
            _rewrite_deliveries(batch, work.calendar, rows, store, run_at, rule)

    table_name_df = create_local_df(
        spark, [(history.database, history.name)], "schema string, name string"
    )
    register_tables(table_name_df, store.metadata, run_at, store.description)
    history.stamp(store.description.stamp(run_at))
    delivered_df = work.ledger.dropna(subset="row_count")
    store.ledger.replace(
        delivered_df.select(*DELIVERY_KEY, *_CHANGE_DETECTION_COLUMNS, "next_release")
    )


def _rewrite_deliveries(
    entries: Sequence[Row],
    calendar: ReleaseCalendar,
    rows: DataFrame,
    store: HistoryStore,
    run_at: datetime,
    rule: HistoryConfig,
) -> None:
    """Apply a batch of ledger actions in one write and quarantine the superseded rows."""
    to_compare, to_relabel, to_remove = (
        {
            (entry[STATE], entry[RELEASE]): entry
            for entry in entries
            if entry.action == action
        }
        for action in ("compare", "relabel", "remove")
    )
    history = store.history
    classified_df = _classify_deliveries(to_compare, calendar, rows, rule)
    if to_relabel:
        stored_df = _read_rows_to_relabel(to_relabel, history, rule)
        classified_df = classified_df.unionByName(stored_df, allowMissingColumns=True)
    labelled_df = label(classified_df, calendar)
    history.widen(labelled_df.schema)
    partitions_to_drop = [(release, state) for state, release in to_remove]
    written_df = history.replace_partitions(
        labelled_df, covering=partitions_to_drop, clustered=True
    )

    written_counts = _log_counts(written_df, store.counts, run_at)
    if deduplicated_deliveries := [
        d for d, entry in to_compare.items() if written_counts[d] < entry.row_count
    ]:
        is_affected = is_in_deliveries(deduplicated_deliveries)
        superseded_df = _superseded(
            rows.filter(is_affected), written_df.filter(is_affected), rule
        )
        store.superseded.widen(superseded_df.schema)
        store.superseded.append_missing(superseded_df, [*DELIVERY_KEY, *rule.order])


def _classify_deliveries(
    entries: dict[Delivery, Row],
    calendar: ReleaseCalendar,
    rows: DataFrame,
    rule: HistoryConfig,
) -> DataFrame:
    """Classify changes in the given deliveries, reading only them and their predecessors."""
    input_counts = {delivery: entry.row_count for delivery, entry in entries.items()}
    for entry in entries.values():
        if entry.prev_row_count:
            input_counts[entry[STATE], entry.prev_release] = entry.prev_row_count
    source_df = rows.filter(is_in_deliveries(input_counts)).drop(*HISTORY_LABEL_COLUMNS)
    return classify_changes(
        source_df, calendar, rule, sum(input_counts.values())
    ).filter(is_in_deliveries(entries))


def _read_rows_to_relabel(
    entries: dict[Delivery, Row], history: Table, rule: HistoryConfig
) -> DataFrame:
    """Read the deliveries' stored rows, evenly range-partitioned as the write sorts per task."""
    stored_df = history.read().filter(is_in_deliveries(entries))
    row_count = sum(entry.row_count for entry in entries.values())
    return repartition_by_range(stored_df, [RELEASE, STATE, *rule.order], row_count)


def _log_counts(
    written_df: DataFrame, counts_table: Table, run_at: datetime
) -> Counter[Delivery]:
    """Log a batch's row counts by delivery and change type, and return the totals per delivery."""
    counts = sorted(written_df.groupBy(*DELIVERY_KEY, "change_type").count().collect())
    totals = Counter()
    for state, release, change_type, count in counts:
        logger.info("state %s, release %s: %d %s", state, release, count, change_type)
        totals[state, release] += count
    counts_df = create_local_df(counts_table.spark, counts, _COUNTS_DDL).withColumn(
        "run_at", timestamp_ntz_literal(run_at)
    )
    counts_table.append_missing(counts_df, counts_df.columns)
    return totals


def _superseded(rows: DataFrame, history: DataFrame, rule: HistoryConfig) -> DataFrame:
    """Return the rows that deduplication dropped in favour of a later row with the same key."""
    join_keys = [*DELIVERY_KEY, *rule.keys]
    rename_map = {name: f"_kept_{name}" for name in rule.order}
    retained_df = (
        history.filter(col("copies") > 1)
        .select(*join_keys, *rename_map)
        .withColumnsRenamed(rename_map)
    )
    is_superseded = struct(*rename_map) != struct(*rename_map.values())
    return (
        join_lookup(rows, retained_df, join_keys, spread_by=rule.order)
        .filter(is_superseded)
        .select(*rows.columns)
    )
