"""Read-only reports on the queue."""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    percentile_approx,
    when,
)

from gridtally.functions.projects import null_token_to_null
from gridtally.functions.timestamps import (
    timestamp_ntz_literal,
    parse_uploaded,
    seconds_between,
)
from gridtally.operators.diff import flag_existing_values
from gridtally.operators.joins import join_null_safe
from gridtally.operators.shapes import unpivot_columns
from gridtally.plans.queue.sync import ENTRY_KEY
from gridtally.sources.scratch import pin

# Order matters: an entry's stage is the first one whose column is non-null.
STAGES = {
    "failed": "import_error",
    "imported": "imported_at",
    "checked": "server3_pruef_prod",
    "published": "geonode",
}

_KNOWN_FLAGS = {
    "fod_id": "project_known",
    "vs": "version_known",
    "uploaded": "time_known",
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SECONDS_PER_DAY = 86_400


def preview_sync(upload_report: DataFrame, queue: DataFrame) -> DataFrame:
    """Classify each reported upload as queued, new or missed.

    An upload is missed if its full key is not in the queue but at least one key column's value is,
    so the per-column check does not treat it as new.
    """
    upload_counts = upload_report.groupBy(*ENTRY_KEY).agg(
        count("*").alias("report_rows")
    )
    queue_counts = pin(queue.groupBy(*ENTRY_KEY).agg(count("*").alias("queue_rows")))
    joined = join_null_safe(upload_counts, queue_counts, ENTRY_KEY, "left").fillna(
        {"queue_rows": 0}
    )
    sync_status = (
        when(col("queue_rows") > 0, "queued")
        .when(greatest(*_KNOWN_FLAGS.values()), "missed")
        .otherwise("new")
    )
    return flag_existing_values(joined, queue_counts, _KNOWN_FLAGS).withColumn(
        "verdict", sync_status
    )


def summarize_backlog(queue: DataFrame, run_at: datetime) -> DataFrame:
    """Count entries by phase and processing stage, with their mean age as of `run_at`."""
    stage_exprs = (
        when(col(column).isNotNull(), stage) for stage, column in STAGES.items()
    )
    entries = queue.select(
        null_token_to_null(col("phase")).alias("phase"),
        coalesce(*stage_exprs, lit("waiting")).alias("stage"),
        "fod_id",
        parse_uploaded(col("uploaded")).alias("time"),
    )
    age_seconds = seconds_between(col("time"), timestamp_ntz_literal(run_at))
    return entries.groupBy("phase", "stage").agg(
        count("*").alias("entries"),
        count_distinct("fod_id").alias("projects"),
        count_if(col("time").isNull()).alias("undated"),
        F.min("time").alias("oldest_upload"),
        (avg(age_seconds) / _SECONDS_PER_DAY).alias("mean_age_days"),
    )


def find_stage_violations(queue: DataFrame) -> DataFrame:
    """Find entries that skipped a stage or reached one earlier than the stage preceding it."""
    stage_times = {
        stage: col(STAGES[stage]) for stage in ("published", "checked", "imported")
    }
    stage_times = {"uploaded": parse_uploaded(col("uploaded")), **stage_times}
    prev_stages = {stage: prev_stage for prev_stage, stage in pairwise(stage_times)}

    def build_violation_columns(stage: str) -> dict[str, Column]:
        prev_stage = prev_stages[stage]
        reached_at = stage_times[stage]
        # The upload time is overwritten when its plan is deleted from the source, so it may be null.
        is_skipped = (
            reached_at.isNotNull()
            & stage_times[prev_stage].isNull()
            & lit(prev_stage != "uploaded")
        )
        violation = when(is_skipped, "skipped").when(
            reached_at < stage_times[prev_stage], "out_of_order"
        )
        return {
            "prev_stage": lit(prev_stage),
            "fault": violation,
            "reached_at": reached_at,
        }

    transitions = unpivot_columns(
        queue, ["gid", "fod_id"], "stage", prev_stages, build_violation_columns
    )
    return transitions.dropna(subset="fault")


def compute_import_latency(queue: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute upload-to-import latency per phase, in seconds.

    Quantiles are approximate, with a relative rank error of 1/`accuracy`.
    """
    uploaded_at = parse_uploaded(col("uploaded"))
    imported_at = col("imported_at")
    latencies = queue.filter(imported_at >= uploaded_at).select(
        null_token_to_null(col("phase")).alias("phase"),
        seconds_between(uploaded_at, imported_at).alias("wait"),
    )
    quantiles = percentile_approx("wait", list(_QUANTILES.values()), accuracy)
    return latencies.groupBy("phase").agg(
        count("*").alias("entries"),
        F.max("wait").alias("max_wait"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
