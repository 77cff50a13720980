"""The upload report: recently uploaded plan versions, enriched with project details."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from gridtally.functions.projects import (
    TAG_KEYWORDS,
    normalize_funding_call,
    project_number,
    derive_technology_tag,
    version_phase,
)
from gridtally.functions.timestamps import (
    format_uploaded,
    timestamp_ntz_literal,
    month_before,
)
from gridtally.plans.uploads.projects import latest_snapshots

# Network plans, addresses, requests for funds and proofs of use, in order of precedence.
SOURCES = ("np", "ads", "mitt", "vn")

# Network plan versions that are never reported.
EXCLUDED_PLAN_VERSIONS = ("531", "631", "931")

UPLOAD_GROUP_KEY = ("source", "fid", "vs")

# Output columns of the report. These are also the queue columns that a sync populates.
REPORT_COLUMNS = (
    "fod_id",
    "vs",
    "antragsteller",
    "regionalschluessel",
    "eakte",
    "foerdergegenstand",
    "status",
    "eingereicht",
    "vdsl",
    "fttc",
    "ftth",
    "fttb",
    "phase",
    "call",
    "lyrcount",
    "uploaded",
)


def union_uploads(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming upload tables, keyed by source, into a common schema.

    The output columns are source, fid, vs, layer, time and feature_id. `fid` is the project ID as
    a string. Address uploads have no layers and count as one unnamed layer.
    """

    def normalize_schema(source: str, df: DataFrame) -> DataFrame:
        if source == "ads":
            project_id = col("fod_id").cast("string")
            null_feature_id = lit(None).cast("bigint")
            columns = [project_id, "np_version", lit(""), "created_at", null_feature_id]
        else:
            properties = [
                col("properties")[key] for key in ("fod_id", "version", "layer")
            ]
            columns = [*properties, "timestamp", "feature_id"]
        flattened = df.select(lit(source), *columns)
        return flattened.toDF(*UPLOAD_GROUP_KEY, "layer", "time", "feature_id")

    return reduce(
        DataFrame.unionByName, (normalize_schema(*item) for item in tables.items())
    )


def is_recent(run_at: datetime) -> Column:
    """Return whether an upload is at most one calendar month old. Always true for addresses."""
    return (col("source") == "ads") | (
        col("time") >= month_before(timestamp_ntz_literal(run_at))
    )


def has_reportable_version() -> Column:
    """Return false for network plans with an excluded or null version, and true otherwise."""
    is_excluded = col("vs").isNull() | col("vs").isin(*EXCLUDED_PLAN_VERSIONS)
    return (col("source") != "np") | ~is_excluded


def has_invalid_project_id() -> Column:
    """Return whether the project ID is non-null but not a valid integer."""
    return col("fid").isNotNull() & project_number(col("fid")).isNull()


def filter_reportable(uploads: DataFrame, run_at: datetime) -> DataFrame:
    """Keep the uploads reportable at `run_at`. The time predicate is pushed down to each scan."""
    return uploads.filter(is_recent(run_at) & has_reportable_version())


def summarize_uploads(
    uploads: DataFrame, by: Sequence[str] = UPLOAD_GROUP_KEY
) -> DataFrame:
    """Compute the latest upload time and distinct layer count per source, project and version."""
    return uploads.groupBy(*by).agg(
        F.max("time").alias("last_upload"),
        count_distinct("layer").cast("int").alias("lyrcount"),
    )


def add_report_columns(summary: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the report columns to a summary, dropping groups without an upload time.

    The join key is the project ID string, so '007' is reported as project 7 without details.
    Groups with an invalid project ID are kept for the caller to filter out or quarantine.
    """
    details = latest_snapshots(snapshots).withColumn(
        "fid", col("fod_id").cast("string")
    )
    project_id = project_number(col("fid"))
    derived_columns = {
        "fod_id": project_id,
        "regionalschluessel": col("rs_antragsteller"),
        **{
            tag: derive_technology_tag(col("technology"), tag, project_id)
            for tag in TAG_KEYWORDS
        },
        "phase": version_phase(col("vs")),
        "call": normalize_funding_call(col("call")),
        "uploaded": format_uploaded(col("last_upload")),
    }
    passthrough_columns = [
        name for name in summary.columns if name not in REPORT_COLUMNS
    ]
    enriched = summary.dropna(subset="last_upload").join(details, "fid", "left")
    return enriched.withColumns(derived_columns).select(
        *REPORT_COLUMNS, *passthrough_columns
    )


def build_report(
    uploads: DataFrame, snapshots: DataFrame, run_at: datetime
) -> DataFrame:
    """Build the 16-column report for a run at `run_at`: one row per source, project and version."""
    enriched = add_report_columns(
        summarize_uploads(filter_reportable(uploads, run_at)), snapshots
    )
    return enriched.filter(~has_invalid_project_id()).select(*REPORT_COLUMNS)


def count_rows_by_outcome(
    uploads: DataFrame, snapshots: DataFrame, run_at: datetime
) -> DataFrame:
    """Count upload rows and projects per source and report outcome."""
    exclusion_reason = (
        when(col("time").isNull(), "undated")
        .when(~is_recent(run_at), "too_old")
        .when(~has_reportable_version(), "excluded_version")
    )
    project_counts = uploads.groupBy(
        "source", "fid", exclusion_reason.alias("left_out")
    ).count()
    known_projects = snapshots.select(
        col("fod_id").cast("string").alias("fid")
    ).distinct()
    outcome = (
        when(col("fid").isNull(), "no_project")
        .when(has_invalid_project_id(), "bad_project")
        .when(col("known"), "ok")
        .otherwise("no_snapshot")
    )
    return (
        project_counts.join(
            known_projects.withColumn("known", lit(True)), "fid", "left"
        )
        .groupBy("source", coalesce("left_out", outcome).alias("outcome"))
        .agg(F.sum("count").alias("row_count"), count("fid").alias("projects"))
    )
