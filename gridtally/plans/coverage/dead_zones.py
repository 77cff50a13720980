"""Analyses of dead zones: areas with neither 4G nor 5G coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, max_by, try_divide

from gridtally.functions.measures import has_broadband
from gridtally.functions.projects import extract_state_key
from gridtally.operators import grid
from gridtally.operators.calendar import ReleaseCalendar
from gridtally.operators.snapshots import get_cell_levels, filter_latest_deliveries
from gridtally.plans.uploads.projects import latest_snapshots
from gridtally.schemas import DELIVERY_KEY, RELEASE, STATE
from gridtally.sources.scratch import pin


def get_latest_grid_squares(df: DataFrame) -> DataFrame:
    """Return the latest release's grid squares, flagged `served` if any state reports broadband."""
    latest_df = df.filter(col(RELEASE).isin(*ReleaseCalendar.of(df).releases[-1:]))
    return (
        get_cell_levels(latest_df, ("lte", "nr"))
        .groupBy(grid.parse_square_id(col("id")).alias("square"))
        .agg(bool_or(has_broadband()).alias("served"))
        .dropna(subset="square")
    )


def label_dead_zones(df: DataFrame) -> DataFrame:
    """Label each unserved square with its dead zone: the smallest id in its connected component."""
    unserved_df = get_latest_grid_squares(df).filter(~col("served"))
    return grid.label_regions(unserved_df).select(
        grid.format_square_id(col("square")).alias("id"),
        grid.format_square_id(col("smallest")).alias("zone_id"),
        col("size").alias("zone_cells"),
    )


def compute_distance_to_service(df: DataFrame) -> DataFrame:
    """Compute the number of grid hops from each unserved square to its nearest served square."""
    squares_df = pin(get_latest_grid_squares(df))
    distances_df = grid.compute_hop_distances(
        squares_df.filter(~col("served")), squares_df.filter("served")
    )
    return distances_df.select(
        grid.format_square_id(col("square")).alias("id"),
        "hops",
        grid.format_square_id(col("origin")).alias("nearest_id"),
    )


def compare_dead_cells_with_funding(
    df: DataFrame, snapshots_df: DataFrame, states_df: DataFrame
) -> DataFrame:
    """Compare each state's funded project count with the dead cell count of its latest delivery."""
    # Rows with a null id are not counted as cells, but they still show that a release was delivered.
    grouped_by_cell = filter_latest_deliveries(df).groupBy(*DELIVERY_KEY, "id")
    coverage_df = (
        grouped_by_cell.agg(max_by(has_broadband(), "row_id").alias("served"))
        .groupBy(col(STATE).alias("kennung"), col(RELEASE).alias("release"))
        .agg(
            count("id").alias("cells"),
            count_if(col("id").isNotNull() & ~col("served")).alias("dead_cells"),
        )
    )
    funding_df = (
        latest_snapshots(snapshots_df)
        .groupBy(extract_state_key(col("rs_antragsteller")).alias("kennung"))
        .agg(count("*").alias("projects"))
    )
    return (
        states_df.select("kennung", "bundesland")
        .join(coverage_df, "kennung", "left")
        .join(funding_df, "kennung", "left")
        .fillna(0, ["cells", "dead_cells", "projects"])
        .withColumn("projects_per_dead_cell", try_divide("projects", "dead_cells"))
    )
