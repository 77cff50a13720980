"""Streaming jobs over case files and over upload streams with the `union_uploads` schema."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    make_dt_interval,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gridtally.functions.timestamps import floor_to_interval
from gridtally.operators.joins import join_null_safe
from gridtally.plans.queue import sync
from gridtally.plans.uploads import report
from gridtally.plans.uploads.projects import latest_snapshots
from gridtally.schemas import SCHEMAS
from gridtally.sources.scratch import pin
from gridtally.streaming.sinks import StreamTarget

_HOURLY_DDL = (
    "source string, hour_start timestamp_ntz, row_count bigint, features bigint, projects bigint, "
    "last_upload timestamp_ntz"
)
_SESSION_DDL = (
    "fid string, vs string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "row_count bigint, lyrcount int"
)
_PLAN_KEY = ("fid", "vs")


def stream_uploads_to_queue(
    uploads: DataFrame,
    snapshots: DataFrame,
    target: StreamTarget,
    run_at: datetime,
    rule: sync.SyncRule = sync.BY_KEY,
) -> StreamingQuery:
    """Sync the `upload_queue` table after each batch, based on all uploads seen so far.

    Only groups present in the batch are summarised again, since no others can have become new.
    The one-month lookback is always relative to `run_at`.
    """
    queue, quarantine = sync.queue_tables(target.database)
    project_details_df = pin(latest_snapshots(snapshots))

    def aggregate_by_layer(df: DataFrame) -> DataFrame:
        return df.groupBy(*report.UPLOAD_GROUP_KEY, "layer").agg(
            F.max("time").alias("time")
        )

    state = target.folded_state(
        f"{rule.job}_state", report.UPLOAD_GROUP_KEY, aggregate_by_layer
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_df = report.summarize_uploads(state.update(batch_df, batch_id))
        sync.enqueue(
            report.add_report_columns(summary_df, project_details_df),
            queue,
            quarantine,
            run_at,
            rule,
        )

    return target.start(
        rule.job, report.filter_reportable(uploads, run_at), process_batch
    )


def count_hourly(uploads: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain `hourly_uploads`: row, distinct feature and project counts per source and hour."""
    keys = ("hour_start", "source")
    sink = target.keyed_table("hourly_uploads", _HOURLY_DDL, keys)
    aggregate_by_feature = partial(_merge_spans, by=[*keys, "feature_id", "fid"])
    state = target.folded_state("hourly_uploads_state", keys, aggregate_by_feature)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials_df = state.update(_to_time_spans(batch_df), batch_id)
        hourly_df = partials_df.groupBy(*keys).agg(
            F.sum("rows").alias("row_count"),
            count_distinct("feature_id").alias("features"),
            count_distinct("fid").alias("projects"),
            F.max("last").alias("last_upload"),
        )
        sink.upsert(hourly_df, batch_id)

    bucketed_df = uploads.dropna(subset="time").withColumn(
        "hour_start", floor_to_interval(col("time"), 60)
    )
    return target.start("hourly_uploads", bucketed_df, process_batch)


def track_sessions(
    uploads: DataFrame, target: StreamTarget, gap_minutes: int = 30
) -> StreamingQuery:
    """Maintain `upload_sessions`: each plan's uploads, sessionised on gaps over `gap_minutes`.

    Rows in the same time slot of `gap_minutes` always share a session, so they are pre-aggregated
    by slot. Only the slots are sorted, regardless of how many rows a plan has.
    """
    sink = target.keyed_table("upload_sessions", _SESSION_DDL, _PLAN_KEY)
    aggregate_by_layer = partial(_merge_spans, by=[*_PLAN_KEY, "slot", "layer"])
    state = target.folded_state("upload_sessions_state", _PLAN_KEY, aggregate_by_layer)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucketed_df = batch_df.withColumn(
            "slot", floor_to_interval(col("time"), gap_minutes)
        )
        partials_df = state.update(_to_time_spans(bucketed_df), batch_id)
        sink.upsert(_merge_slots_into_sessions(partials_df, gap_minutes), batch_id)

    return target.start(
        "upload_sessions", uploads.dropna(subset=["fid", "time"]), process_batch
    )


def track_latest_snapshots(
    snapshots: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Maintain `latest_snapshots`: the latest snapshot and the snapshot count for each project."""
    schema_ddl = SCHEMAS["project_snapshots"] + ", snapshots bigint"
    sink = target.keyed_table("latest_snapshots", schema_ddl, ["fod_id"])
    latest_df = latest_snapshots(snapshots, count("*").alias("snapshots"))
    return target.start("latest_snapshots", latest_df, sink.upsert, "update")


def _to_time_spans(uploads: DataFrame) -> DataFrame:
    """Convert each upload to a single-row time span with `first` and `last` set to its time."""
    return uploads.withColumns(
        {"first": col("time"), "last": col("time"), "rows": lit(1)}
    )


def _merge_spans(spans: DataFrame, by: list[str]) -> DataFrame:
    return spans.groupBy(*by).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("rows").alias("rows"),
    )


def _merge_slots_into_sessions(
    layer_spans_df: DataFrame, gap_minutes: int
) -> DataFrame:
    """Build sessions from rows pre-aggregated by plan, slot and layer."""
    slot_window = Window.partitionBy(*_PLAN_KEY).orderBy("slot")
    gap = col("first") - lag("last").over(slot_window)
    is_new_session = coalesce(gap > make_dt_interval(mins=lit(gap_minutes)), lit(True))
    session_start = (
        F.max(when(is_new_session, col("first")))
        .over(slot_window)
        .alias("session_start")
    )
    slots_df = _merge_spans(layer_spans_df, [*_PLAN_KEY, "slot"]).select(
        *_PLAN_KEY, "slot", session_start
    )
    return (
        join_null_safe(layer_spans_df, slots_df, [*_PLAN_KEY, "slot"], "inner")
        .groupBy(*_PLAN_KEY, "session_start")
        .agg(
            F.max("last").alias("session_end"),
            F.sum("rows").alias("row_count"),
            count_distinct("layer").alias("lyrcount"),
        )
    )
