"""Upload and project reports over a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans.uploads import activity, projects, report
from gridtally.sources.datasets import read_dataset
from gridtally.sources.scratch import pin
from gridtally.sources.tables import Database

# Default run timestamp, fixed so that results are reproducible.
RUN_AT = datetime(2025, 10, 9, 12)


def read_uploads(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = report.SOURCES
) -> DataFrame:
    """Read and union the upload tables of `sources`."""
    return report.union_uploads(
        {s: read_dataset(spark, data_dir, f"{s}_uploads") for s in sources}
    )


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the projects' case file snapshots."""
    return read_dataset(spark, data_dir, "project_snapshots")


def upload_summary(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the latest upload time and layer count per source, project and version."""
    return report.summarize_uploads(
        report.filter_reportable(read_uploads(spark, data_dir), run_at)
    )


def upload_report(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Return the last month's uploads with project details, funding phase and technology tags.

    Groups with a non-integer project ID are written to a quarantine table.
    """
    summary = upload_summary(spark, data_dir, run_at)
    enriched = pin(report.add_report_columns(summary, read_snapshots(spark, data_dir)))
    quarantine = Database.scratch(spark, "upload_report").table("upload_quarantine")
    quarantine.append(enriched.filter(report.has_invalid_project_id()))
    return enriched.filter(~report.has_invalid_project_id()).select(
        *report.REPORT_COLUMNS
    )


def upload_quality_audit(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Count the upload rows reported with project details, and the remaining rows by reason."""
    uploads = read_uploads(spark, data_dir)
    snapshots = read_snapshots(spark, data_dir)
    return report.count_rows_by_outcome(uploads, snapshots, run_at)


def latest_project_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest case file snapshot for each project."""
    return projects.latest_snapshots(read_snapshots(spark, data_dir))


def snapshot_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of each project's status, technology, call and applicant."""
    return projects.find_field_changes(read_snapshots(spark, data_dir))


def technology_mix_by_call(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count projects per state and funding call by technology."""
    states = read_dataset(spark, data_dir, "state_bridge")
    return projects.compute_technology_mix(read_snapshots(spark, data_dir), states)


def project_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group projects into families linked by a shared file number or applicant key."""
    return projects.group_project_families(read_snapshots(spark, data_dir))


def project_phase_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each project entered each funding phase."""
    return activity.compute_phase_progress(read_uploads(spark, data_dir))


def plan_layer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layers that each network plan version added or dropped."""
    return activity.find_layer_changes(read_uploads(spark, data_dir, ["np"]))


def approx_active_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct projects that uploaded per day and over a trailing 30-day window."""
    return activity.estimate_active_projects(read_uploads(spark, data_dir))


def approx_heavy_uploaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects that account for about 0.5% or more of an upload table's rows."""
    return activity.find_heavy_hitters(read_uploads(spark, data_dir))
