"""Ingest jobs and checks over a folder of Parquet tables.

HTTP responses are replayed from `release_archives`, and jobs run on copies of the tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    posexplode,
)

from gridtally.functions.measures import is_served
from gridtally.functions.timestamps import timestamp_ntz_literal
from gridtally.plans.catalog.queries import RUN_AT
from gridtally.plans.history.job import HistoryStore
from gridtally.plans.history.queries import (
    HISTORY_LABEL_COLUMNS,
    read_coverage,
    format_validity_dates,
)
from gridtally.plans.ingest import audits, column_types, load, portal
from gridtally.plans.ingest.portal import LinkPattern
from gridtally.plans.ingest.staging import staged_releases
from gridtally.plans.ingest.typed_staging import typed_tables
from gridtally.schemas import DELIVERY_KEY, MEASURES
from gridtally.sources import archives, landing
from gridtally.sources.datasets import read_dataset
from gridtally.sources.files import SharedFolder
from gridtally.sources.scratch import pin, make_scratch_path
from gridtally.sources.tables import Database
from gridtally.sources.web import Fetcher, make_replay_fetcher


def extract_download_links(
    spark: SparkSession, data_dir: str, pattern: LinkPattern = LinkPattern()
) -> DataFrame:
    """Extract the download links from each successful fetch, in document order."""
    exploded_links = posexplode(portal.download_links(pattern)).alias("pos", "found")
    links = _read_pages(spark, data_dir).select("fetch_id", "url", exploded_links)
    return links.select("fetch_id", "pos", "url", "found.href", "found.link")


def extract_page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the href of every anchor on arbitrary web pages, in document order."""
    hrefs = portal.extract_hrefs(col("html"), LinkPattern(css_class=None))
    exploded_hrefs = posexplode(hrefs).alias("pos", "href")
    return read_dataset(spark, data_dir, "pages").select("page_id", exploded_hrefs)


def portal_layout_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Which fetches failed or found no download link, and when their page last had one."""
    return portal.check_layout(
        portal.parse_fetches(_read_pages(spark, data_dir)), strict
    )


def portal_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added to or removed from each page between consecutive polls."""
    return portal.find_link_changes(portal.parse_fetches(_read_pages(spark, data_dir)))


def match_release_links(
    spark: SparkSession, data_dir: str, prefix: str = "stage"
) -> DataFrame:
    """Match download links to states and releases, flagging those new since the checkpoint."""
    fetches = portal.parse_fetches(_read_pages(spark, data_dir))
    return portal.match_links(fetches, _read_states(spark, data_dir), prefix)


def download_archives(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save every new archive once in a landing folder, and list what became of each link."""
    new_urls = (
        match_release_links(spark, data_dir)
        .filter("is_new")
        .select(col("link").alias("url"))
    )
    target = SharedFolder(folder or make_scratch_path(spark, "landing"))
    manifest = landing.download(
        new_urls, make_replay_fetcher(_read_archives(spark, data_dir)), target
    )
    return manifest.select(col("url").alias("link"), "outcome", "size_bytes", "sha256")


def unpack_archives(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extract each archive's data members, record unreadable archives, and list the members."""
    target = SharedFolder(folder or make_scratch_path(spark, "unpacked"))
    members = landing.unpack(_read_archives(spark, data_dir), target)
    is_unreadable = col("role") == "unreadable"
    error_table = Database.scratch(spark, "ingest").table("unreadable_archives")
    error_table.append(members.filter(is_unreadable).select("url"))
    return members.filter(~is_unreadable).drop("path")


def validate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive's first error or its record count, and quarantine invalid archives."""
    results = pin(
        archives.archive_verdicts(
            archives.read_records(_read_archives(spark, data_dir))
        )
    )
    quarantine = Database.scratch(spark, "ingest").table("faulty_archives")
    quarantine.append(results.filter(col("verdict") != "ok").drop("records"))
    return results


def infer_archive_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the staging table columns and SQL types for each archive."""
    return column_types.infer_types(_read_archives(spark, data_dir))


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report columns that are added, removed or change type between consecutive releases."""
    return column_types.drift(infer_archive_schemas(spark, data_dir))


def stage_release_tables(
    spark: SparkSession, data_dir: str, prefix: str = "stage"
) -> DataFrame:
    """Stage the archives by state and release, summarize each table, then drop the tables."""
    database = Database.scratch(spark, "ingest")
    with staged_releases(_read_archives(spark, data_dir), database, prefix) as staged:
        return staged.summary().select(
            "stage_table",
            "archives",
            "row_count",
            "null_ids",
            "column_names",
            "source_url",
        )


def stage_typed_tables(
    spark: SparkSession, data_dir: str, prefix: str = "stage"
) -> DataFrame:
    """Stage the archives with their inferred column types, and profile each stored column."""
    database = Database.scratch(spark, "ingest")
    with typed_tables(_read_archives(spark, data_dir), database, prefix) as staged:
        return staged.profile()


def release_ingest(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the ingest from portal pages to checkpoint update, and return the loaded rows."""
    store = create_working_store(Database.scratch(spark, "ingest"), data_dir)
    load.ingest(*read_portal(spark, data_dir), store, run_at)
    loaded = store.coverage.read().dropna(subset="source_url")
    return loaded.select(*DELIVERY_KEY, "source_url", "actual", "id", *MEASURES)


def release_ingest_separators(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    separators: Sequence[str] = ",;",
) -> DataFrame:
    """Run the ingest, also accepting semicolon-delimited archives, and return the loaded rows."""
    store = create_working_store(Database.scratch(spark, "ingest"), data_dir)
    load.ingest(*read_portal(spark, data_dir), store, run_at, separators=separators)
    loaded = store.coverage.read().dropna(subset="source_url")
    separator = col("_separator").alias("separator")
    return loaded.select(
        *DELIVERY_KEY, "source_url", "actual", "id", *MEASURES, separator
    )


def release_ingest_next_month(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = tuple(
        datetime(2024, month, 1) for month in (9, 10, 11)
    ),
) -> DataFrame:
    """Run monthly incremental ingests on one store and report each state's status after each run.

    Each run processes the pages fetched since the previous run. The last run also processes any
    pages fetched after its run time.
    """
    store = create_working_store(Database.scratch(spark, "ingest"), data_dir)
    (pages, fetcher), reports = read_portal(spark, data_dir), []
    after_run_flags = (
        (col("fetched_at") >= timestamp_ntz_literal(time)).cast("int")
        for time in run_times[:-1]
    )
    assigned_run_no = sum(after_run_flags, lit(1))
    for run_no, run_at in enumerate(run_times, 1):
        load.ingest(
            pages.filter(assigned_run_no == run_no),
            fetcher,
            store,
            run_at,
            require_links=False,
        )
        reports.append(
            pin(load.get_load_status(store, run_at).withColumn("run_no", lit(run_no)))
        )
    return reduce(DataFrame.union, reports).select(
        "run_no", "kennung", "links_loaded", "rows_loaded", "last_upload", "total_rows"
    )


def release_ingest_new_columns(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the ingest with schema evolution, and report new columns' completeness per delivery."""
    store = create_working_store(Database.scratch(spark, "ingest"), data_dir)
    load.ingest(*read_portal(spark, data_dir), store, run_at, accept_new_columns=True)
    coverage = store.coverage.read()
    standard_columns = {*archives.KNOWN_COLUMNS, *archives.RESERVED_COLUMNS}
    map_args = [
        arg
        for name in coverage.columns
        if name not in standard_columns
        for arg in (lit(name), name)
    ]
    new_values = explode(create_map(*map_args).cast("map<string,string>"))
    row_counts = store.deliveries.read().select(
        *DELIVERY_KEY, col("row_count").alias("delivery_rows")
    )
    return (
        coverage.select(*DELIVERY_KEY, new_values.alias("column_name", "value"))
        .dropna(subset="value")
        .groupBy(*DELIVERY_KEY, "column_name")
        .agg(
            count("*").alias("filled"), count_distinct("value").alias("distinct_values")
        )
        .join(row_counts, list(DELIVERY_KEY))
    )


def monthly_refresh(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the ingest, update the history, and count history rows by delivery and change type."""
    database = Database.scratch(spark, "refresh")
    store = create_working_store(database, data_dir)
    history_store = HistoryStore.within(database)
    load.refresh(*read_portal(spark, data_dir), store, history_store, run_at)
    grouped = history_store.history.read().groupBy(
        *DELIVERY_KEY, *HISTORY_LABEL_COLUMNS
    )
    counts = count("*").alias("row_count"), count_if(is_served("lte")).alias("lte_rows")
    return format_validity_dates(grouped.agg(*counts))


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each state's checkpoint against the coverage table and report pending loads."""
    states = _read_states(spark, data_dir)
    coverage = read_coverage(spark, data_dir)
    return audits.audit_checkpoint(
        states, coverage, match_release_links(spark, data_dir)
    )


def archive_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken links and orphaned archives to report to the publisher."""
    fetches = portal.parse_fetches(_read_pages(spark, data_dir))
    return audits.find_unmatched_links(fetches, _read_archives(spark, data_dir))


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells whose loaded rows differ from their delivery's currently published archives."""
    states = _read_states(spark, data_dir)
    coverage = read_coverage(spark, data_dir)
    return audits.reconcile(_read_archives(spark, data_dir), states, coverage)


def read_portal(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Fetcher]:
    """Return the fetched pages and a fetcher that replays the recorded archives."""
    return _read_pages(spark, data_dir), make_replay_fetcher(
        _read_archives(spark, data_dir)
    )


def create_working_store(database: Database, data_dir: str) -> load.IngestStore:
    """Create an ingest store initialized with copies of the checkpoint and coverage rows."""
    store = load.IngestStore.within(database)
    store.initialise(
        _read_states(database.spark, data_dir), read_coverage(database.spark, data_dir)
    )
    return store


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "portal_pages")


def _read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "state_bridge")


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "release_archives")
