"""Maintenance jobs for existing queue entries. Each updates the queue table in a single write."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gridtally.functions.measures import concat_matching_names
from gridtally.functions.projects import NULL_TOKEN, UNKNOWN_UPLOAD, project_number
from gridtally.operators.joins import join_lookup
from gridtally.plans.queue.sync import ENTRY_KEY, exceeds_text_limit
from gridtally.plans.uploads.projects import latest_snapshots
from gridtally.schemas import QUEUE_COLUMNS
from gridtally.sources.scratch import pin
from gridtally.sources.tables import Table

# Queue columns synced from the case file, mapped to their source columns in the snapshots.
CASE_DETAILS = {
    "antragsteller": "antragsteller",
    "eakte": "eakte",
    "status": "status",
    "regionalschluessel": "rs_antragsteller",
}


def mark_deleted(queue: Table, uploads: DataFrame) -> DataFrame:
    """Set `uploaded` to 'unbekannt' on entries whose plan no longer has a timestamped upload.

    Returns the updated entries as stored, with the previous value in `old_uploaded`.
    """
    version = coalesce("vs", lit(NULL_TOKEN)).alias("version")
    uploaded = uploads.dropna(subset="time").select("fid", "vs").distinct()
    plans = uploaded.select(project_number(col("fid")).alias("fod_id"), version)
    unmarked = queue.read().filter(
        col("fod_id").isNotNull() & ~col("uploaded").eqNullSafe(UNKNOWN_UPLOAD)
    )
    deleted = join_lookup(
        unmarked.select("*", version), plans, ["fod_id", "version"], "left_anti"
    )
    assignments = {"old_uploaded": col("uploaded"), "uploaded": lit(UNKNOWN_UPLOAD)}
    return _update_entries(queue, pin(deleted.withColumns(assignments)), "old_uploaded")


def refresh_details(queue: Table, snapshots: DataFrame, quarantine: Table) -> DataFrame:
    """Update entries that are not yet imported with their project's latest case details.

    If any value exceeds the queue's length limit, that entry's whole update goes to `quarantine`.
    Returns the updated entries as stored, with `changed_columns`.
    """
    new_values = {name: col(f"new_{name}") for name in CASE_DETAILS}
    details = latest_snapshots(snapshots).select(
        "fod_id",
        *(col(source).alias(f"new_{name}") for name, source in CASE_DETAILS.items()),
    )
    changed = concat_matching_names(
        {name: ~new.eqNullSafe(col(name)) for name, new in new_values.items()}
    )
    pending = queue.read().filter(col("imported_at").isNull())
    updates = pin(
        join_lookup(pending, details, ["fod_id"])
        .withColumns({"changed_columns": changed, **new_values})
        .filter(col("changed_columns") != "")
    )
    is_too_long = exceeds_text_limit(list(CASE_DETAILS))
    rejected = updates.filter(is_too_long).select("gid", "fod_id", *CASE_DETAILS)
    quarantine.append_missing(rejected, rejected.columns)
    return _update_entries(queue, updates.filter(~is_too_long), "changed_columns")


def compact(queue: Table, removed: Table) -> DataFrame:
    """Replace `NULL_TOKEN` with null and deduplicate the queue to one entry per upload.

    Prefers an imported entry, then the oldest. Entries with an unknown upload time are never
    deduplicated. Duplicates are appended to `removed` before the queue is overwritten. Returns
    the queue as stored, with each entry's row count before deduplication in `copies`.
    """
    stored = queue.read()
    cleaned = stored.replace(NULL_TOKEN, None)
    is_undated = coalesce("uploaded", lit(UNKNOWN_UPLOAD)) == UNKNOWN_UPLOAD
    first_imported_gid = F.min(when(col("imported_at").isNotNull(), col("gid")))
    retained = pin(
        cleaned.groupBy(*ENTRY_KEY, when(is_undated, col("gid")).alias("alone"))
        .agg(
            coalesce(first_imported_gid, F.min("gid")).alias("gid"),
            count("*").alias("copies"),
        )
        .select("gid", "copies")
    )
    string_columns = (
        name for name, dtype in QUEUE_COLUMNS.items() if dtype == "string"
    )
    has_null_token = reduce(or_, (col(name) == NULL_TOKEN for name in string_columns))
    if not (
        retained.filter(col("copies") > 1).isEmpty()
        and stored.filter(has_null_token).isEmpty()
    ):
        removed.append_missing(stored.join(retained, "gid", "left_anti"), ["gid"])
        queue.replace(cleaned.join(retained, "gid", "left_semi"))
    return queue.read().join(retained, "gid")


def _update_entries(queue: Table, entries: DataFrame, audit_column: str) -> DataFrame:
    if not entries.isEmpty():
        queue.merge(entries.select(*QUEUE_COLUMNS), ["gid"])
    return queue.read().join(entries.select("gid", audit_column), "gid")
