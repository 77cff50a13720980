"""5G rollout models: next-release prediction and trajectory clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    coalesce,
    col,
    lead,
    lit,
    signum,
    when,
    xxhash64,
)

from gridtally.functions.measures import is_served
from gridtally.operators import grid
from gridtally.operators.calendar import ReleaseCalendar
from gridtally.operators.snapshots import get_cell_levels
from gridtally.plans.models.classifier import clamp, predict
from gridtally.plans.models.clustering import k_means
from gridtally.schemas import CELL_KEY, DELIVERY_KEY, RELEASE
from gridtally.sources.scratch import pin

MAX_NETWORKS = 3

_NEIGHBORHOOD_SIZE = 3


def predict_5g_rollout(coverage: DataFrame) -> DataFrame:
    """Score cells without 5G in the second-latest release, and report whether they `gained` it.

    The model trains on all earlier transitions between releases. Features use only the same or
    earlier releases, so the latest release supplies only the label.
    """
    calendar = ReleaseCalendar.of(coverage)
    has_5g = is_served("nr")
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(RELEASE)
    in_next_release = lead(RELEASE).over(cell_window) == col("next_release")
    tile = grid.tile_origin(grid.parse_square_id(col("id")), _NEIGHBORHOOD_SIZE)
    tile_window = Window.partitionBy(*DELIVERY_KEY, coalesce(tile, xxhash64("id")))
    cells = calendar.attach(
        get_cell_levels(coverage, ("gsm_out", "lte", "nr")), "pos", "next_release"
    )
    scored_pos = len(calendar.releases) - 1
    examples = pin(
        cells.withColumns(
            {
                "gained": when(in_next_release, lead(has_5g).over(cell_window)),
                "had_5g": bool_or(has_5g).over(cell_window),
                "time_with_4g": avg(is_served("lte").cast("int")).over(cell_window),
            }
        )
        .withColumn("nearby_5g", avg(has_5g.cast("int")).over(tile_window))
        .filter(~has_5g & (col("pos") <= scored_pos) & lit(scored_pos >= 2))
        .drop(RELEASE, "next_release", "row_id", "nr")
    )
    features = {
        **{name: clamp(col(name), 0, MAX_NETWORKS) for name in ("gsm_out", "lte")},
        **{
            name: col(name).cast("double")
            for name in ("had_5g", "time_with_4g", "nearby_5g")
        },
        "any_nearby_5g": signum("nearby_5g"),
    }
    is_train = col("pos") < scored_pos
    scored = predict(
        examples.filter(is_train),
        examples.filter(~is_train),
        "gained",
        features,
        "probability",
    )
    return scored.select(*CELL_KEY, "probability", "gained")


def cluster_rollout_trajectories(coverage: DataFrame, clusters: int = 6) -> DataFrame:
    """Cluster cells by trajectory: the number of 5G networks in each release, or 0 if absent."""
    network_count = clamp(col("nr"), 0, MAX_NETWORKS).cast("int")
    counts_per_release = (
        F.max(when(col(RELEASE) == release, network_count).otherwise(0))
        for release in ReleaseCalendar.of(coverage).releases
    )
    trajectory = array(*counts_per_release).cast("array<int>").alias("path")
    clustered = k_means(
        get_cell_levels(coverage, ["nr"]).groupBy(*CELL_KEY).agg(trajectory),
        "path",
        clusters,
    )
    path_sum = aggregate("path", lit(0), lambda acc, x: acc + x)
    return clustered.select(
        *CELL_KEY, "cluster_id", path_sum.alias("path_sum"), "distance"
    )
