"""Queue jobs and reports over a folder of Parquet tables. Jobs run on a copy of the queue."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.operators.bloom import build_bloom_filter, probe_bloom_filter
from gridtally.plans.queue import reports, upkeep
from gridtally.plans.uploads.queries import RUN_AT, read_snapshots, read_uploads
from gridtally.plans.uploads.report import REPORT_COLUMNS, build_report
from gridtally.sources.datasets import read_dataset
from gridtally.sources.tables import Database, Table


def read_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the upload queue as written by previous runs."""
    return read_dataset(spark, data_dir, "upload_queue")


def queue_diff_report(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Preview a sync, classifying uploads as queued, new, or missed by the per-column check."""
    upload_report = build_report(*_read_sources(spark, data_dir), run_at)
    return reports.preview_sync(upload_report, read_queue(spark, data_dir))


def queue_backlog(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Summarize entry counts and ages by funding phase and processing stage."""
    return reports.summarize_backlog(read_queue(spark, data_dir), run_at)


def queue_stage_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose publish, check or import stages were skipped or ran out of order."""
    return reports.find_stage_violations(read_queue(spark, data_dir))


def approx_import_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentile and maximum upload-to-import latency per funding phase, in seconds."""
    return reports.compute_import_latency(read_queue(spark, data_dir))


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_uploads(spark, data_dir), read_snapshots(spark, data_dir)
