"""Phase progress, version changes and activity metrics derived from the upload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    sequence,
    when,
    xxhash64,
)

from gridtally.functions.projects import project_number, version_phase
from gridtally.operators.joins import join_lookup
from gridtally.operators.ordered import with_previous_value
from gridtally.operators.shapes import concat_sorted_distinct
from gridtally.sources.scratch import pin

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_PRECISION = 14

# With this many counters, a frequent-items estimate is off by at most 0.035% of all rows.
_MAX_TRACKED_PROJECTS = 10_000


def compute_phase_progress(uploads: DataFrame) -> DataFrame:
    """When each project first and last uploaded in each phase, and the days between phases."""
    by_version = uploads.dropna(subset="time").groupBy("fid", "vs")
    time_ranges = by_version.agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    phases = (
        time_ranges.groupBy(
            project_number(col("fid")).alias("fod_id"),
            version_phase(col("vs")).alias("phase"),
        )
        .agg(
            F.min("first").alias("first_upload"),
            F.max("last").alias("last_upload"),
            count_distinct("vs").alias("versions"),
        )
        .dropna(subset=["fod_id", "phase"])
    )
    phase_window = Window.partitionBy("fod_id").orderBy("phase")
    start_date = col("first_upload").cast("date")
    return phases.withColumns(
        {
            "prev_phase": lag("phase").over(phase_window),
            "days_after_prev": datediff(start_date, lag(start_date).over(phase_window)),
        }
    )


def find_layer_changes(uploads: DataFrame) -> DataFrame:
    """Find the layers each version added or dropped relative to the project's previous version.

    Layers are compared as rows; only the differences are aggregated into lists.
    """
    layers = pin(
        uploads.dropna(subset=["fid", "vs", "time"])
        .groupBy("fid", "vs", "layer")
        .agg(F.min("time").alias("since"))
    )
    version_stats = layers.groupBy("fid", "vs").agg(
        F.min("since").alias("since"), count("layer").alias("layers")
    )
    versions = pin(
        with_previous_value(
            version_stats, ["fid"], ["since", "vs"], col("vs"), "prev_vs"
        )
    )

    # Weight the newer version's layers +1 and the older version's -1, so unchanged layers sum to 0.
    weights = explode(create_map("vs", lit(1), "prev_vs", lit(-1))).alias(
        "vs", "weight"
    )
    version_weights = versions.dropna(subset="prev_vs").select(
        "fid", col("vs").alias("newer"), weights
    )
    net_weight = col("balance")
    differences = (
        join_lookup(layers.dropna(subset="layer"), version_weights, ["fid", "vs"])
        .groupBy("fid", col("newer").alias("vs"), "layer")
        .agg(F.sum("weight").alias("balance"))
        .filter(net_weight != 0)
        .groupBy("fid", "vs")
        .agg(
            concat_sorted_distinct(when(net_weight > 0, col("layer")), "|").alias(
                "added"
            ),
            concat_sorted_distinct(when(net_weight < 0, col("layer")), "|").alias(
                "dropped"
            ),
        )
    )
    empty_diff = when(col("prev_vs").isNotNull(), "")
    diff_columns = [
        coalesce(name, empty_diff).alias(name) for name in ("added", "dropped")
    ]
    joined = versions.join(differences, ["fid", "vs"], "left")
    return joined.select("fid", "vs", "prev_vs", "layers", *diff_columns)


def estimate_active_projects(uploads: DataFrame, days: int = 30) -> DataFrame:
    """Estimate the distinct projects that uploaded per day and over a trailing window of `days`.

    Uploads are scanned once into daily HyperLogLog sketches, which are merged for each window.
    """
    daily_sketches = (
        uploads.dropna(subset=["fid", "time"])
        .groupBy(col("time").cast("date").alias("day"))
        .agg(
            count("*").alias("rows"),
            # Hash first, because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("fid"), _HLL_PRECISION).alias("sketch"),
        )
    )
    is_same_day = col("age") == 0
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("day", col("age")).alias("upload_day"))
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("row_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "projects_day"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"projects_{days}d"),
        )
        .dropna(subset="row_count")
    )


def find_heavy_hitters(uploads: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find projects estimated to account for at least `min_share` of a source's rows, in one pass.

    Each task keeps a fixed-size frequent-items sketch, regardless of the number of projects.
    """
    top_k = call_function(
        "approx_top_k", col("fid"), lit(int(2 / min_share)), lit(_MAX_TRACKED_PROJECTS)
    )
    return (
        uploads.dropna(subset="fid")
        .groupBy("source")
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select("source", inline("top").alias("fid", "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= min_share * col("total_rows"))
    )
