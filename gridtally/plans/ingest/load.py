"""Incrementally load new portal releases into the coverage table and advance the checkpoint.

The write order is data, then the loaded-links log, then the checkpoint. When a delivery receives
new records, its partition is overwritten with those records plus the rows of its logged links. As
a result, no link is loaded twice, a delisted map sheet keeps its rows, and a run that failed before
writing the log can be retried without creating duplicates. A run that finds its own log entry only
updates the checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
)

from gridtally.functions.csv_text import field_value
from gridtally.functions.releases import (
    file_name,
    is_valid_release,
    extract_release_from_link,
)
from gridtally.functions.timestamps import timestamp_ntz_literal
from gridtally.operators.calendar import filter_to_deliveries
from gridtally.operators.joins import join_lookup
from gridtally.operators.keyed import first_per_key
from gridtally.operators.shapes import repartition_by_range, bounded_input_splits
from gridtally.operators.snapshots import HistoryConfig
from gridtally.plans.history.job import (
    HistoryStore,
    PendingWork,
    historize,
    list_deliveries,
)
from gridtally.plans.ingest.portal import (
    LayoutChangedError,
    LinkPattern,
    join_states,
    match_links,
    parse_fetches,
)
from gridtally.schemas import DELIVERY_KEY, MEASURES, RELEASE, SCHEMAS, STATE
from gridtally.sources import archives
from gridtally.sources.landing import read_landed_files, repartition_by_url
from gridtally.sources.scratch import Staging, pin, staging_area
from gridtally.sources.tables import Database, Table
from gridtally.sources.web import Fetcher
from gridtally.sources.zips import inflate

logger = logging.getLogger(__name__)

_COVERAGE_DDL = SCHEMAS["coverage_rows"] + ", actual boolean, source_url string"
_LOAD_ORDER = (RELEASE, STATE, "url", *archives.RECORD_POSITION_COLUMNS)


@dataclass(frozen=True)
class IngestStore:
    """Tables read and written by the ingest job. `baseline` holds the initial checkpoint."""

    coverage: Table
    deliveries: Table
    checkpoint: Table
    baseline: Table
    loaded_links: Table
    failed_pages: Table
    quarantine: Table

    @classmethod
    def within(cls, database: Database, name: str = "coverage") -> IngestStore:
        """Return the store for coverage table `name` and its auxiliary tables in `database`."""
        return cls(
            coverage=database.table(name, partition_by=(RELEASE, STATE)),
            deliveries=database.table(f"{name}_deliveries"),
            checkpoint=database.table(f"{name}_bridge"),
            baseline=database.table(f"{name}_bridge_baseline"),
            loaded_links=database.table(f"{name}_loaded_links", partition_by=("run",)),
            failed_pages=database.table(f"{name}_failed_pages"),
            quarantine=database.table(f"{name}_rejected_links"),
        )

    def initialise(
        self, checkpoint_df: DataFrame, existing_df: DataFrame | None = None
    ) -> None:
        """Initialize the store with the per-state checkpoint and any previously loaded rows."""
        if self.checkpoint.exists():
            raise ValueError(f"{self.checkpoint.identifier} is set up already")
        self.coverage.create(_COVERAGE_DDL)
        initial_df = self.coverage.read() if existing_df is None else existing_df
        row_count = initial_df.count()
        with bounded_input_splits(initial_df.sparkSession, row_count):
            self.put_deliveries(
                repartition_by_range(initial_df, [RELEASE, STATE, "row_id"], row_count)
            )
        self.baseline.replace(checkpoint_df)
        self.checkpoint.replace(checkpoint_df)

    def put_deliveries(self, df: DataFrame) -> None:
        """Overwrite the delivery partitions in `df`, which must be clustered by release and state."""
        self.coverage.widen(df.schema)
        written_df = self.coverage.replace_partitions(df, clustered=True)
        deliveries_df = list_deliveries(
            written_df, F.max("row_id").alias("last_row_id")
        )
        self.deliveries.merge(pin(deliveries_df), DELIVERY_KEY)


def ingest(
    pages: DataFrame,
    fetcher: Fetcher,
    store: IngestStore,
    run_at: datetime,
    *,
    pattern: LinkPattern = LinkPattern(),
    separators: Sequence[str] = (",",),
    accept_new_columns: bool = False,
    require_links: bool = True,
) -> None:
    """Load new links from the fetched `pages` and checkpoint each state's latest loaded release.

    A link is new for a state unless it was already loaded or refers to the baseline release.
    `run_at` identifies the run: pass the same timestamp to resume an interrupted run. Each archive
    is read with the first of `separators` that passes validation. With `accept_new_columns`,
    unknown columns are added to the table schema instead of causing the archive to be quarantined.
    With `require_links`, the run fails if the portal lists no downloads.
    """

    def list_links() -> DataFrame:
        return _list_links(pages, store, pattern, require_links)

    _run(list_links, fetcher, store, run_at, separators, accept_new_columns)


def ingest_folder(
    folder: str,
    store: IngestStore,
    run_at: datetime,
    *,
    separators: Sequence[str] = (",",),
    accept_new_columns: bool = False,
) -> None:
    """Like `ingest`, but load the files under `folder` whose relative path is not yet loaded.

    Files are read in place and may be of any size. State and release come from the file name only.
    """
    files_df = read_landed_files(store.coverage.spark, folder)
    url = col("url")

    def list_files() -> DataFrame:
        matched_df = join_states(
            files_df.select("url"), file_name(url), store.checkpoint.read(), "inner"
        )
        release = extract_release_from_link(url)
        is_unmatched = col("kennung").isNull()
        rejection_reason = when(is_unmatched, "state").when(
            ~is_valid_release(release), "release"
        )
        return files_df.join(matched_df, "url", "left").select(
            "url", "kennung", release, rejection_reason
        )

    def read_in_place(urls_df: DataFrame) -> DataFrame:
        return repartition_by_url(files_df.join(urls_df, "url", "left_semi"))

    _run(list_files, read_in_place, store, run_at, separators, accept_new_columns)


def historize_loaded(
    store: IngestStore,
    history_store: HistoryStore,
    run_at: datetime,
    config: HistoryConfig = HistoryConfig(),
) -> PendingWork:
    """Historize the data ingested since the last history run."""
    return historize(
        store.coverage.read(), history_store, run_at, config, store.deliveries.read()
    )


def refresh(
    pages: DataFrame,
    fetcher: Fetcher,
    store: IngestStore,
    history_store: HistoryStore,
    run_at: datetime,
) -> PendingWork:
    """Run the monthly job: `ingest`, then `historize_loaded`. They share only persisted tables."""
    ingest(pages, fetcher, store, run_at)
    return historize_loaded(store, history_store, run_at)


def get_load_status(store: IngestStore, run_at: datetime | None = None) -> DataFrame:
    """Return each state's checkpoint, loaded link and record counts, and total stored rows.

    The link and record counts cover all runs, or only the run at `run_at` if given.
    """
    state = col(STATE).alias("kennung")
    log_df = store.loaded_links.read()
    by_link = (
        log_df.filter(col("run") == _format_run_name(run_at)) if run_at else log_df
    ).groupBy(state, "url")
    loaded_counts_df = (
        by_link.agg(max_by("records", "run").alias("records"))
        .groupBy("kennung")
        .agg(count("*").alias("links_loaded"), F.sum("records").alias("rows_loaded"))
    )
    stored_counts_df = (
        store.coverage.read().groupBy(state).agg(count("*").alias("total_rows"))
    )
    states_df = store.checkpoint.read().select("kennung", "last_upload")
    return (
        states_df.join(loaded_counts_df, "kennung", "left")
        .join(stored_counts_df, "kennung", "left")
        .fillna(0)
    )


def _format_run_name(run_at: datetime) -> str:
    return f"{run_at:%Y%m%dT%H%M%S}"


def _run(
    list_links: Callable[[], DataFrame],
    fetcher: Fetcher,
    store: IngestStore,
    run_at: datetime,
    separators: Sequence[str],
    accept_new_columns: bool,
) -> None:
    """Fetch and validate the links from `list_links` not yet loaded, and store valid archives."""
    run_name = _format_run_name(run_at)
    log_table = store.loaded_links
    logged_runs = log_table.partitions()
    if (run_name,) in logged_runs:
        logger.info("run %s has loaded its data already", run_name)
    else:
        links_df = list_links().toDF("url", *DELIVERY_KEY, "reason")
        links_df = pin(
            links_df.join(log_table.read(), ["url", STATE], "left_anti")
            if logged_runs
            else links_df
        )
        responses_df = fetcher(
            links_df.filter(col("reason").isNull()).select("url").distinct()
        )
        with staging_area(links_df.sparkSession) as staging:
            records_df, verdicts_df = _parse_archives(
                responses_df, staging, separators, accept_new_columns
            )
            valid_links_df = _quarantine_invalid_links(
                links_df, verdicts_df, store.quarantine, run_at
            )
            new_columns = (
                _find_new_columns(records_df, valid_links_df)
                if accept_new_columns
                else []
            )
            totals = (
                store.deliveries.read()
                .agg(F.max("last_row_id"), F.sum("row_count"))
                .first()
            )
            last_row_id, stored_count = (total or 0 for total in totals)
            new_count = valid_links_df.agg(F.sum("records")).first()[0] or 0
            valid_records_df = archives.select_archive_records(
                records_df, valid_links_df, "separator"
            )
            coverage_df = _to_coverage_rows(
                repartition_by_range(valid_records_df, _LOAD_ORDER, new_count),
                new_columns,
                last_row_id + 1,
                run_at,
            )
            if logged_runs:
                coverage_df = coverage_df.unionByName(
                    _read_previously_loaded_rows(store, valid_links_df),
                    allowMissingColumns=True,
                )
            read_count = max(records_df.count(), stored_count if logged_runs else 0)
            with bounded_input_splits(coverage_df.sparkSession, read_count):
                store.put_deliveries(coverage_df)
        log_table.replace_partitions(
            valid_links_df.drop("separator").withColumn("run", lit(run_name))
        )
    _advance_checkpoint(store.checkpoint, log_table.read())


def _list_links(
    pages: DataFrame, store: IngestStore, pattern: LinkPattern, require_links: bool
) -> DataFrame:
    """Return candidate links with state, release and a rejection reason if the name is invalid."""
    fetches_df = pin(parse_fetches(pages, pattern))
    is_ok = col("verdict") == "ok"
    store.failed_pages.append_missing(
        fetches_df.filter(~is_ok).drop("links", "offered"), ["fetch_id"]
    )
    if require_links and fetches_df.filter(is_ok).isEmpty():
        raise LayoutChangedError(
            f"no page lists a download; see {store.failed_pages.identifier}"
        )
    rejection_reason = when(col("stage_table").isNull(), "file_name").when(
        ~is_valid_release(col("release")), "release"
    )
    states_df = store.checkpoint.read()
    if store.baseline.exists():
        baseline_df = store.baseline.read().select("kennung", "last_upload")
        states_df = states_df.drop("last_upload").join(baseline_df, "kennung", "left")
    return (
        match_links(fetches_df, states_df)
        .filter("is_new")
        .select("link", "kennung", "release", rejection_reason)
    )


def _parse_archives(
    responses_df: DataFrame,
    staging: Staging,
    separators: Sequence[str],
    accept_new_columns: bool,
) -> tuple[DataFrame, DataFrame]:
    """Parse the archives with every separator and return the lines and one verdict per archive.

    The verdict is that of the first separator that passes validation, if there is one.
    """
    blocks_df, has_multiple_separators = inflate(responses_df), len(set(separators)) > 1
    blocks_df = staging.write(blocks_df) if has_multiple_separators else blocks_df

    def parse_with_separator(separator: str) -> DataFrame:
        lines_df = archives.parse_blocks(
            blocks_df, separator=separator, accept_new_columns=accept_new_columns
        )
        return lines_df.withColumn("separator", lit(separator))

    records_df = staging.write(
        reduce(DataFrame.union, map(parse_with_separator, set(separators)))
    )
    verdicts_df = archives.archive_verdicts(records_df, "separator")
    order_by = [
        col("verdict") != "ok",
        array_position(lit([*separators]), col("separator")),
    ]
    return records_df, (
        first_per_key(verdicts_df, ["url"], order_by)
        if has_multiple_separators
        else verdicts_df
    )


def _quarantine_invalid_links(
    links_df: DataFrame, verdicts_df: DataFrame, quarantine: Table, run_at: datetime
) -> DataFrame:
    """Append invalid links to the quarantine table and return the valid ones."""
    verdict = coalesce("reason", "verdict", lit("missing")).alias("verdict")
    joined_df = links_df.join(verdicts_df, "url", "left")
    results_df = pin(
        joined_df.select("url", *DELIVERY_KEY, verdict, "records", "separator")
    )
    rejected_df = results_df.filter(col("verdict") != "ok").drop("records", "separator")
    quarantine.append_missing(
        rejected_df.withColumn("run_at", timestamp_ntz_literal(run_at)),
        rejected_df.columns,
    )
    return results_df.filter(col("verdict") == "ok").drop("verdict")


def _read_previously_loaded_rows(
    store: IngestStore, valid_links_df: DataFrame
) -> DataFrame:
    """Read the rows that completed runs loaded into the deliveries now receiving new records."""
    non_empty_links_df = valid_links_df.filter(col("records") > 0)
    logged_links_df = store.loaded_links.read().selectExpr("url AS source_url", STATE)
    existing_df = filter_to_deliveries(store.coverage.read(), non_empty_links_df)
    return join_lookup(
        existing_df,
        logged_links_df,
        logged_links_df.columns,
        "left_semi",
        spread_by=["row_id"],
    )


def _find_new_columns(records_df: DataFrame, valid_links_df: DataFrame) -> list[str]:
    headers_df = records_df.dropna(subset="header").join(
        valid_links_df, ["url", "separator"], "left_semi"
    )
    unknown_columns = array_except("header", lit(list(archives.KNOWN_COLUMNS)))
    names_df = headers_df.select(explode(unknown_columns)).distinct()
    return sorted(name for (name,) in names_df.collect())


def _to_coverage_rows(
    records_df: DataFrame, new_columns: list[str], first_id: int, run_at: datetime
) -> DataFrame:
    """Convert range-partitioned records to coverage rows.

    Row IDs increase monotonically by archive, member and record position.
    """
    return records_df.sortWithinPartitions(*_LOAD_ORDER).select(
        (monotonically_increasing_id() + first_id).alias("row_id"),
        "id",
        *MEASURES,
        *DELIVERY_KEY,
        timestamp_ntz_literal(run_at).alias("loaded_at"),
        lit(True).alias("actual"),
        col("url").alias("source_url"),
        col("separator").alias("_separator"),
        *(field_value(col("raw_fields")[name]).alias(name) for name in new_columns),
    )


def _advance_checkpoint(checkpoint: Table, loaded_links_df: DataFrame) -> None:
    latest_releases_df = loaded_links_df.groupBy(col(STATE).alias("kennung")).agg(
        F.max(RELEASE).alias("newest")
    )
    states_df = checkpoint.read().join(latest_releases_df, "kennung", "left")
    updated_df = states_df.withColumn("last_upload", coalesce("newest", "last_upload"))
    checkpoint.replace(updated_df.drop("newest"))
