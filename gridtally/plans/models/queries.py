"""Machine learning jobs over a folder of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally.plans.history.queries import read_coverage
from gridtally.plans.models import funding, rollout
from gridtally.plans.queue.queries import read_queue
from gridtally.plans.uploads.queries import read_snapshots

# Entries uploaded before this time have had a month to be imported or to fail.
TRAIN_BEFORE = datetime(2025, 9, 10)


def predict_import_error(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the import failure risk of recent and pending queue entries."""
    return funding.predict_import_risk(read_queue(spark, data_dir), train_before)


def impute_project_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute whether projects with no recorded technology build fibre to the home."""
    return funding.impute_ftth(read_snapshots(spark, data_dir))


def predict_5g_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a cell gains 5G in the next release, with the actual outcome."""
    return rollout.predict_5g_rollout(read_coverage(spark, data_dir))


def cluster_rollout_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cells into six clusters by their 5G rollout trajectory."""
    return rollout.cluster_rollout_trajectories(read_coverage(spark, data_dir))
