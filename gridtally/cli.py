"""Run the jobs and reports from a shell or a scheduler."""

from __future__ import annotations

import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators.bounded import create_local_df
from gridtally.operators.snapshots import HistoryConfig
from gridtally.plans.coverage.map_layers import publish_layers
from gridtally.plans.history.job import HistoryStore
from gridtally.plans.history.queries import read_coverage
from gridtally.plans.history.state_tables import historize_tables
from gridtally.plans.ingest import load
from gridtally.plans.ingest.queries import read_portal
from gridtally.plans.queue import sync, upkeep
from gridtally.plans.uploads.queries import read_snapshots, read_uploads
from gridtally.plans.uploads.report import SOURCES, union_uploads
from gridtally.schemas import MEASURES
from gridtally.session import build_session
from gridtally.sources.datasets import read_dataset, read_dataset_stream
from gridtally.sources.files import SharedFolder
from gridtally.sources.jdbc import JdbcDatabase
from gridtally.sources.landing import read_landed_archives
from gridtally.sources.tables import Database
from gridtally.sources.web import HttpFetcher
from gridtally.streaming import releases, uploads
from gridtally.streaming.sinks import StreamTarget

QUERY_DOMAINS = (
    "uploads",
    "queue",
    "ingest",
    "history",
    "coverage",
    "catalog",
    "models",
)
STREAMS = ("queue", "hourly", "sessions", "snapshots", "links", "history", "losses")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridtally").setLevel(logging.INFO)
    # Job tables must persist across sessions, which Spark's in-memory catalog does not support.
    spark_conf = (
        {"spark.sql.catalogImplementation": "hive"} if "database" in options else {}
    )
    spark_conf.update(setting.split("=", 1) for setting in options.conf)
    options.run(
        build_session(f"gridtally {options.command}", options.master, spark_conf),
        options,
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, data_dir)` query functions in the `queries` modules, by name."""
    modules = [
        import_module(f"gridtally.plans.{domain}.queries") for domain in QUERY_DOMAINS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of tables without modifying them."""
    result_df = discover_queries()[options.name](spark, options.data)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=False)


def _sync_queue(spark: SparkSession, options: Namespace) -> None:
    """Append new uploads to the queue, creating the queue if it is missing."""
    sources = read_uploads(spark, options.data), read_snapshots(spark, options.data)
    tables = sync.queue_tables(Database.open(spark, options.database))
    if options.missed_days:
        run_times = [
            options.run_at - timedelta(days=days_ago)
            for days_ago in range(options.missed_days + 1)
        ]
        sync.catch_up_queue(*sources, *tables, run_times)
    else:
        sync.sync_queue(*sources, *tables, options.run_at, options.rule)


def _sync_databases(spark: SparkSession, options: Namespace) -> None:
    """Run the queue sync between two relational databases configured in a TOML file."""
    config = tomllib.loads(options.config.read_text())
    source, target = (
        JdbcDatabase(spark, **config[section]) for section in ("source", "target")
    )
    sync.sync_databases(
        uploads={
            name: source.table(**table_config)
            for name, table_config in config["uploads"].items()
        },
        snapshots=source.table(**config["snapshots"]),
        queue=target.table(**config["queue"]),
        quarantine=Database.open(spark, options.database).table(
            "upload_queue_set_aside"
        ),
        run_at=options.run_at,
        rule=options.rule,
    )


def _clean_queue(spark: SparkSession, options: Namespace) -> None:
    """Merge duplicate queue entries, flag those with deleted plans, and refresh case details."""
    database = Database.open(spark, options.database)
    queue, _ = sync.queue_tables(database)
    upkeep.compact(queue, database.table(f"{queue.name}_removed"))
    upkeep.mark_deleted(queue, read_uploads(spark, options.data))
    rejected_table = database.table(f"{queue.name}_refused_details")
    upkeep.refresh_details(queue, read_snapshots(spark, options.data), rejected_table)


def _init_coverage(spark: SparkSession, options: Namespace) -> None:
    """Initialize the coverage table and its checkpoint from state_bridge and coverage_rows."""
    store = load.IngestStore.within(Database.open(spark, options.database))
    coverage_df = None if options.empty else read_coverage(spark, options.data)
    store.initialise(read_dataset(spark, options.data, "state_bridge"), coverage_df)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load the portal's new releases into the coverage table."""
    store = load.IngestStore.within(Database.open(spark, options.database))
    read_options = {
        "separators": options.separators,
        "accept_new_columns": options.accept_new_columns,
    }
    if options.folder:
        load.ingest_folder(options.folder, store, options.run_at, **read_options)
        return
    if options.portal:
        fetcher = HttpFetcher(landing=options.landing)
        pages_df = fetcher.pages(
            create_local_df(spark, zip(options.portal), "url string"), options.run_at
        )
    else:
        pages_df, fetcher = read_portal(spark, options.data)
    load.ingest(pages_df, fetcher, store, options.run_at, **read_options)


def _historize(spark: SparkSession, options: Namespace) -> None:
    """Update the history from the coverage table."""
    database = Database.open(spark, options.database)
    stores = load.IngestStore.within(database), HistoryStore.within(database)
    load.historize_loaded(
        *stores, options.run_at, HistoryConfig(compared=tuple(options.compare))
    )


def _historize_tables(spark: SparkSession, options: Namespace) -> None:
    """Populate the history of every state table whose name matches a pattern."""
    database = Database.open(spark, options.database)
    history_config = HistoryConfig(compared=tuple(options.compare))
    historize_tables(
        database, options.run_at, options.like, options.unlike, history_config
    )


def _publish_maps(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the map layers with the latest release in the coverage table."""
    database = Database.open(spark, options.database)
    publish_layers(load.IngestStore.within(database).coverage.read(), database)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Run the monthly job: ingest new releases, then update the history."""
    _ingest(spark, options)
    _historize(spark, options)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as files land in the input tables' folders."""
    database = Database.open(spark, options.database)
    data_dir = options.data
    target = StreamTarget(database, options.checkpoint, options.interval)

    def read_stream(name: str) -> DataFrame:
        return read_dataset_stream(spark, f"{data_dir}/{name}.parquet", name)

    def read_upload_streams(*sources: str) -> DataFrame:
        return union_uploads(
            {source: read_stream(f"{source}_uploads") for source in sources}
        )

    match options.job:
        case "queue":
            stream_df = read_upload_streams(*SOURCES)
            snapshots_df = read_snapshots(spark, data_dir)
            query = uploads.stream_uploads_to_queue(
                stream_df, snapshots_df, target, options.run_at, options.rule
            )
        case "hourly":
            query = uploads.count_hourly(
                read_upload_streams("np", "mitt", "vn"), target
            )
        case "sessions":
            query = uploads.track_sessions(read_upload_streams("np"), target)
        case "snapshots":
            query = uploads.track_latest_snapshots(
                read_stream("project_snapshots"), target
            )
        case "links":
            query = releases.watch_links(read_stream("portal_pages"), target)
        case "history":
            states_df = read_dataset(spark, data_dir, "state_bridge")
            if options.zips:
                stream_df = read_landed_archives(spark.readStream, options.zips)
            else:
                stream_df = read_stream("release_archives")
            query = releases.historize_archive_stream(stream_df, states_df, target)
        case "losses":
            query = releases.alert_on_losses(read_stream("coverage_rows"), target)
    query.awaitTermination()


def _build_parser() -> ArgumentParser:
    session, data, job, diff, portal, history = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    session.add_argument("--master", help="Spark master, unless spark-submit sets it")
    session.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    data.add_argument("--data", required=True, help="folder that holds <table>.parquet")
    job.add_argument(
        "--database", required=True, help="catalog database of the job's tables"
    )
    job.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="time of the run (default: now); repeat it to finish a run that stopped",
    )
    diff.add_argument(
        "--by-key",
        dest="rule",
        action="store_const",
        const=sync.BY_KEY,
        default=sync.PER_COLUMN,
        help="queue an upload unless one entry has its project, version and time together",
    )
    source_group = portal.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--portal", nargs="+", metavar="URL", help="download pages to request"
    )
    source_group.add_argument(
        "--data", help="folder of recorded portal_pages and release_archives"
    )
    source_group.add_argument(
        "--folder", help="shared folder of landed ZIP files to load instead"
    )
    portal.add_argument(
        "--separators", default=",", help="CSV separators to try, such as ',;'"
    )
    portal.add_argument(
        "--landing", type=SharedFolder, help="shared folder to download into"
    )
    portal.add_argument(
        "--accept-new-columns", action="store_true", help="widen the table"
    )
    history.add_argument("--compare", nargs="+", default=MEASURES, metavar="COLUMN")

    parser = ArgumentParser(prog="gridtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[session, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    query_parser = add_command("query", _run_query, data)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--out", help="new folder for the result (default: print the first rows)"
    )

    sync_queue_parser = add_command("sync-queue", _sync_queue, data, diff, job)
    sync_queue_parser.add_argument(
        "--missed-days", type=int, help="daily syncs by key to make up for"
    )
    sync_databases_parser = add_command("sync-databases", _sync_databases, diff, job)
    sync_databases_parser.add_argument("--config", type=Path, required=True)
    add_command("tidy-queue", _clean_queue, data, job)

    init_coverage_parser = add_command("init-coverage", _init_coverage, data, job)
    init_coverage_parser.add_argument(
        "--empty", action="store_true", help="start without earlier rows"
    )
    add_command("ingest", _ingest, portal, job)
    add_command("historize", _historize, history, job)
    add_command("refresh", _refresh, portal, history, job)
    historize_tables_parser = add_command(
        "historize-tables", _historize_tables, history, job
    )
    historize_tables_parser.add_argument(
        "--like", default="coverage_", help="pattern that a name must match"
    )
    historize_tables_parser.add_argument(
        "--unlike", default="bridge", help="pattern that it must not match"
    )
    add_command("publish-maps", _publish_maps, job)

    stream_parser = add_command("stream", _run_stream, data, diff, job)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the job's progress"
    )
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes' (default: stop when caught up)"
    )
    stream_parser.add_argument(
        "--zips", help="for history: follow the ZIP files in this folder"
    )
    return parser
