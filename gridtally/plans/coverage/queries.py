"""Coverage analyses and delivery quality checks over a directory of Parquet tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans.coverage import dead_zones, deliveries, map_layers, overlap, trends
from gridtally.plans.history.queries import read_coverage
from gridtally.plans.uploads.queries import read_snapshots
from gridtally.sources.datasets import read_dataset
from gridtally.sources.tables import Database


def coverage_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of cells served per technology and release, by state and nationwide."""
    return trends.compute_share_trend(read_coverage(spark, data_dir))


def forecast_coverage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's 4G and 5G coverage share one quarter ahead."""
    return trends.forecast_shares(read_coverage(spark, data_dir))


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions in level (number of serving networks) between consecutive releases."""
    return trends.count_level_transitions(read_coverage(spark, data_dir))


def unstable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that repeatedly gain and lose service, a sign of unreliable reporting."""
    return trends.find_unstable_cells(read_coverage(spark, data_dir))


def rollout_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells by their first 4G and first 5G release, with the months between the two."""
    return trends.count_rollout_cohorts(read_coverage(spark, data_dir))


def approx_release_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sketch per release and use them to estimate the pairwise cell overlap."""
    sketch_table = Database.scratch(spark, "coverage").table("release_sketches")
    sketch_table.replace(overlap.build_release_sketches(read_coverage(spark, data_dir)))
    return overlap.estimate_overlaps(sketch_table.read())


def duplicate_cell_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report duplicate cell keys and write the superseded rows to a quarantine table."""
    quarantine_table = Database.scratch(spark, "coverage").table("superseded_rows")
    return deliveries.check_duplicate_keys(
        read_coverage(spark, data_dir), quarantine_table, strict
    )


def delivery_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each delivery for omitted columns and anomalous values that could pass as changes."""
    return deliveries.profile(read_coverage(spark, data_dir))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries that are missing, arrived late or were loaded more than once."""
    states_df = read_dataset(spark, data_dir, "state_bridge")
    return deliveries.gaps(read_coverage(spark, data_dir), states_df)


def border_cell_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find border cells for which states report conflicting levels."""
    return deliveries.find_border_conflicts(read_coverage(spark, data_dir))


def unusual_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries whose change rate is an outlier compared with the other states."""
    return deliveries.detect_change_rate_outliers(read_coverage(spark, data_dir))


def swapped_measure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries in which two measure columns appear to be swapped."""
    return deliveries.detect_swapped_columns(read_coverage(spark, data_dir))


def misspelled_cell_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cell ids with extra whitespace or wrong case, which historisation treats as new."""
    return deliveries.find_malformed_ids(read_coverage(spark, data_dir))


def dead_zone_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the connected components of cells without 4G or 5G in the latest release."""
    return dead_zones.label_dead_zones(read_coverage(spark, data_dir))


def distance_to_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each grid square without 4G or 5G to the nearest served one."""
    return dead_zones.compute_distance_to_service(read_coverage(spark, data_dir))


def funding_versus_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's ratio of funded projects to cells without mobile broadband."""
    coverage_df = read_coverage(spark, data_dir)
    states_df = read_dataset(spark, data_dir, "state_bridge")
    return dead_zones.compare_dead_cells_with_funding(
        coverage_df, read_snapshots(spark, data_dir), states_df
    )


def coverage_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest coverage as 100 m, 1 km and 10 km polygon layers and return their union."""
    coverage_df = read_coverage(spark, data_dir)
    database = Database.scratch(spark, "maps")
    return reduce(
        DataFrame.union,
        (t.read() for t in map_layers.publish_layers(coverage_df, database)),
    )
