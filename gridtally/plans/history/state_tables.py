"""In-place historization for databases with one coverage table per state."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, struct, xxhash64

from gridtally.functions.timestamps import timestamp_ntz_literal
from gridtally.operators.bounded import create_local_df
from gridtally.operators.calendar import ReleaseCalendar
from gridtally.operators.joins import join_evenly
from gridtally.operators.snapshots import (
    HISTORY_LABEL_COLUMNS,
    HistoryConfig,
    classify_changes,
    label,
)
from gridtally.plans.catalog.metadata import Description, register_tables
from gridtally.schemas import DELIVERY_KEY, RELEASE
from gridtally.sources.scratch import staging_area
from gridtally.sources.tables import Database, Table, scan_tables

logger = logging.getLogger(__name__)

SUPERSEDED = "history_superseded"
COUNTS = "history_counts"
METADATA = "dataset_metadata"

_DERIVED_COLUMNS = ("change_type", *HISTORY_LABEL_COLUMNS)


def historize_tables(
    database: Database,
    run_at: datetime,
    include: str = "coverage_",
    exclude: str | None = "bridge",
    config: HistoryConfig = HistoryConfig(),
    description: Description = Description(),
) -> list[Table]:
    """Populate the history columns of the tables that match `include` but not `exclude`.

    All tables are compared in a single job, using a shared calendar of their releases. Only tables
    whose labels would change are overwritten, each in one step after its superseded rows have been
    saved. An interrupted run is therefore safe to retry, and a run without new data is a no-op.

    Returns all matching tables, including the unchanged ones.
    """
    internal_tables = (SUPERSEDED, COUNTS, METADATA)
    spark = database.spark
    tables = [
        table
        for table in database.find(include, exclude)
        if table.name not in internal_tables
    ]
    if not tables:
        return []
    stored_df = scan_tables(tables)
    source_df = stored_df.drop(*_DERIVED_COLUMNS)
    calendar = ReleaseCalendar.of(stored_df)
    labeled_df = label(
        classify_changes(source_df, calendar, config, source_df.count()), calendar
    )
    with staging_area(spark) as staging:
        labeled_df.write.partitionBy("source_table").parquet(staging.folder)
        history_df = spark.read.schema(labeled_df.schema).parquet(staging.folder)
        old_digests = _compute_label_digests(
            stored_df.unionByName(history_df.limit(0), True), config
        )
        new_digests = _compute_label_digests(history_df, config)
        stale_tables = [
            table
            for table in tables
            if old_digests.get(table.name) != new_digests.get(table.name)
            or not set(_DERIVED_COLUMNS) <= set(table.read().columns)
        ]
        if stale_tables:
            is_stale = col("source_table").isin([table.name for table in stale_tables])
            _log_change_counts(
                database,
                source_df.filter(is_stale),
                history_df.filter(is_stale),
                run_at,
                config,
            )
            table_names_df = create_local_df(
                spark,
                ((t.database, t.name) for t in stale_tables),
                "s string, t string",
            )
            register_tables(
                table_names_df, database.table(METADATA), run_at, description
            )
        for table in stale_tables:
            _write_back(table, history_df.filter(col("source_table") == table.name))
            table.stamp(description.stamp(run_at))
    logger.info(
        "historised %d of %d tables in %s",
        len(stale_tables),
        len(tables),
        database.name,
    )
    return tables


def _compute_label_digests(df: DataFrame, config: HistoryConfig) -> dict[str, tuple]:
    digest = struct(
        count("*"), bit_xor(xxhash64(*config.order, *DELIVERY_KEY, *_DERIVED_COLUMNS))
    )
    return dict(df.groupBy("source_table").agg(digest).collect())


def _log_change_counts(
    database: Database,
    source_df: DataFrame,
    history_df: DataFrame,
    run_at: datetime,
    config: HistoryConfig,
) -> None:
    key_columns = ["source_table", *DELIVERY_KEY, *config.order]
    superseded_table = database.table(SUPERSEDED)
    superseded_table.widen(source_df.schema)
    superseded_df = join_evenly(
        source_df,
        history_df.select(*key_columns),
        key_columns,
        "left_anti",
        source_df.count(),
    )
    superseded_table.append_missing(superseded_df, key_columns)
    by_change_type = history_df.groupBy("source_table", RELEASE, "change_type")
    counts_df = by_change_type.agg(count("*").alias("row_count")).withColumn(
        "run_at", timestamp_ntz_literal(run_at)
    )
    database.table(COUNTS).append_missing(counts_df, counts_df.columns)


def _write_back(table: Table, history_df: DataFrame) -> None:
    columns = table.spark.catalog.listColumns(table.identifier)
    table = replace(table, partition_by=tuple(c.name for c in columns if c.isPartition))
    table.widen(history_df.select(*_DERIVED_COLUMNS).schema)
    table.replace(history_df.select(*table.read().columns))
