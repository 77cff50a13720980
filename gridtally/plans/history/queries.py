"""History jobs and views over a directory of Parquet tables. Jobs write to a scratch database."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtally.functions.timestamps import timestamp_ntz_literal
from gridtally.operators.bounded import collect_bounded
from gridtally.operators.snapshots import HistoryConfig
from gridtally.plans.catalog.queries import RUN_AT
from gridtally.plans.history import changes, current
from gridtally.plans.history.job import HistoryStore, historize, repair_history
from gridtally.schemas import CELL_KEY, MEASURES, RELEASE
from gridtally.sources.datasets import read_dataset
from gridtally.sources.tables import Database

HISTORY_KEY_COLUMNS = ("row_id", *CELL_KEY, RELEASE)
HISTORY_LABEL_COLUMNS = ("change_type", "change_to", "actual", "valid_from", "valid_to")


def read_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw coverage table, which has a full snapshot of each state's cells per release."""
    return read_dataset(spark, data_dir, "coverage_rows")


def format_validity_dates(df: DataFrame) -> DataFrame:
    """Format validity dates as yyyy-MM-dd, since many clients cannot represent the year 9999."""
    return df.withColumns(
        {c: col(c).cast("string") for c in ("valid_from", "valid_to")}
    )


def historize_backfill(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Backfill all releases into an empty store and return each history row's keys and labels."""
    store = HistoryStore.within(Database.scratch(spark, "history"))
    historize(read_coverage(spark, data_dir), store, run_at)
    return format_validity_dates(
        store.history.read().select(*HISTORY_KEY_COLUMNS, *HISTORY_LABEL_COLUMNS)
    )


def historize_added_measure(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    measure: str = "nr_sa",
) -> DataFrame:
    """Historise without `measure`, add it to the comparison, and return the relabelled rows."""
    coverage_df = read_coverage(spark, data_dir)
    store = HistoryStore.within(Database.scratch(spark, "history"))
    initial_config = HistoryConfig(
        compared=tuple(name for name in MEASURES if name != measure)
    )
    historize(coverage_df, store, run_at - timedelta(days=1), initial_config)
    return repair_history(
        coverage_df,
        store,
        run_at,
        columns=(*HISTORY_KEY_COLUMNS, "old_change_to", "change_to"),
    )


def release_calendar(
    spark: SparkSession, data_dir: str, size: int = 2, step: int = 1
) -> DataFrame:
    """List releases with their position, adjacent releases, processing pairs and validity dates."""
    return format_validity_dates(
        changes.list_releases(read_coverage(spark, data_dir), size, step)
    )


def pending_release_gate(
    spark: SparkSession, data_dir: str, last_run: datetime = datetime(2024, 1, 15)
) -> DataFrame:
    """Report whether each state's loads since `last_run` require a historisation run."""
    return changes.summarize_pending_loads(read_coverage(spark, data_dir), last_run)


def compare_latest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest two releases cell by cell."""
    return changes.compare_latest_two_releases(read_coverage(spark, data_dir))


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit table of initial, new, changed, unchanged and vanished cell counts."""
    audit_table = Database.scratch(spark, "history").table("change_counts")
    audit_table.replace(changes.count_changes(read_coverage(spark, data_dir)))
    return audit_table.read()


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that appear, return or vanish. The history does not record these events."""
    return changes.find_presence_events(read_coverage(spark, data_dir))


def measure_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change log of old and new levels per cell and measure, partitioned by release."""
    log_table = Database.scratch(spark, "history").table(
        "measure_changes", partition_by=[RELEASE]
    )
    log_table.replace(changes.build_change_log(read_coverage(spark, data_dir)))
    return log_table.read().select(
        *CELL_KEY, RELEASE, "measure", "prev_release", "old_level", "new_level"
    )


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compact history (SCD Type 2): one row per cell and period of unchanged levels."""
    versions_table = Database.scratch(spark, "history").table("coverage_versions")
    versions_table.replace(changes.collapse_versions(read_coverage(spark, data_dir)))
    return versions_table.read()


def coverage_as_of(
    spark: SparkSession,
    data_dir: str,
    valid_on: date = date(2023, 2, 15),
    known_at: datetime = datetime(2023, 5, 15),
) -> DataFrame:
    """Return the coverage as of `valid_on`, using only the data loaded by `known_at`."""
    return current.get_snapshot_as_of(
        read_coverage(spark, data_dir), valid_on, known_at
    )


def current_coverage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each cell's latest levels by upserting the loads one year at a time."""
    coverage_df = read_coverage(spark, data_dir)
    database = Database.scratch(spark, "history")
    current_table = database.table("current_coverage")
    quarantine_table = database.table("rows_without_id")
    current_table.create(current.CURRENT_DDL)
    years = collect_bounded(
        coverage_df.select(F.year("loaded_at")).distinct(), date.max.year, "years"
    )
    for (year,) in sorted(years):
        start, end = (
            timestamp_ntz_literal(bound.replace(year=year))
            for bound in (datetime.min, datetime.max)
        )
        current.upsert_load(
            coverage_df.filter(col("loaded_at").between(start, end)),
            current_table,
            quarantine_table,
        )
    return current_table.read()
