"""Test the ML jobs for held-out accuracy, label leakage and clustering quality."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridtally.plans.history.queries import read_coverage
from gridtally.plans.history.sql import CELLS
from gridtally.plans.models import funding, queries, rollout
from gridtally.plans.models.clustering import k_means
from gridtally.plans.queue.queries import read_queue
from gridtally.plans.queue.sql import TIMED_ENTRIES
from gridtally.plans.uploads.queries import read_snapshots
from gridtally.plans.uploads.sql import LATEST_PROJECT_SNAPSHOT
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_param,
    mark_query,
    run_sql,
    to_tuples,
)

SCORED_ENTRIES = f"""
SELECT gid, CASE WHEN import_error IS NOT NULL THEN true WHEN imported_at IS NOT NULL THEN false END
       AS failed
FROM ({TIMED_ENTRIES}) WHERE failed IS NULL OR upload_time IS NULL OR upload_time >= '2025-09-10'
"""
SCORED_PROJECTS = f"""
SELECT fod_id, contains(lower(technology), 'ftth') AS is_ftth FROM ({LATEST_PROJECT_SNAPSHOT})
"""
SCORED_CELLS = f"""
SELECT a.partitioned, a.id, b.nr > 0.5 AS gained FROM ({CELLS}) a
LEFT JOIN ({CELLS}) b ON b.partitioned = a.partitioned AND b.id = a.id AND b.pos = a.pos + 1
WHERE a.nr < 0.5 AND a.pos = (SELECT count(DISTINCT change_from) - 1 FROM coverage_rows)
"""


def area_under_curve(labelled_scores):
    positive_scores, negative_scores = (
        np.array([score for label, score in labelled_scores if label is target_label])
        for target_label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def scores(df, *columns):
    return {row[:-1]: row[-1] for row in to_tuples(df.select(*columns))}


@pytest.mark.parametrize(
    ("statement", "label", "score", "least_area"),
    [
        query_param(
            queries.predict_import_error, SCORED_ENTRIES, "failed", "risk", 0.62
        ),
        query_param(
            queries.impute_project_technology,
            SCORED_PROJECTS,
            "is_ftth",
            "probability",
            0.72,
        ),
        query_param(
            queries.predict_5g_arrival, SCORED_CELLS, "gained", "probability", 0.8
        ),
    ],
)
def test_held_out_auc_meets_threshold(
    result, data_dir, medium_dir, statement, label, score, least_area
):
    assert_matches_sql(result.drop(score, "filled_ftth"), data_dir, statement)
    labelled_scores = to_tuples(result.select(label, score))
    assert all(0 <= value <= 1 for _, value in labelled_scores)
    if data_dir == medium_dir:
        assert area_under_curve(labelled_scores) >= least_area


def test_scored_entries_do_not_leak_into_training(spark, small_dir):
    queue_df = read_queue(spark, small_dir)
    baseline_df = queries.predict_import_error(spark, small_dir)
    baseline_risks = scores(baseline_df, "gid", "risk")
    is_scored_success = col("gid").isin(
        [gid for gid, failed, _ in to_tuples(baseline_df) if failed is False]
    )
    perturbed_df = queue_df.withColumn(
        "import_error", when(is_scored_success, "x").otherwise(col("import_error"))
    )
    predictions_df = funding.predict_import_risk(perturbed_df, queries.TRAIN_BEFORE)
    assert scores(predictions_df, "gid", "risk") == pytest.approx(baseline_risks)


def test_project_label_does_not_leak_into_own_prediction(spark, small_dir):
    snapshots_df = read_snapshots(spark, small_dir)
    is_target_project = col("fod_id") == snapshots_df.agg(F.max("fod_id")).first()[0]

    def predict_with_technology(technology):
        technology_col = when(is_target_project, technology).otherwise(
            col("technology")
        )
        imputed_df = funding.impute_ftth(
            snapshots_df.withColumn("technology", technology_col), folds=2
        )
        return imputed_df.where(is_target_project).first().probability

    assert predict_with_technology("FTTH") == pytest.approx(
        predict_with_technology("VDSL")
    )


def test_latest_release_does_not_leak_into_model(spark, small_dir):
    coverage_df = read_coverage(spark, small_dir)
    is_latest = col("change_from") == coverage_df.agg(F.max("change_from")).first()[0]
    perturbed_df = coverage_df.withColumns(
        {m: when(is_latest, 3.0).otherwise(col(m)) for m in ("lte", "nr")}
    )
    baseline_scores, perturbed_scores = (
        scores(rollout.predict_5g_rollout(df), "partitioned", "id", "probability")
        for df in (coverage_df, perturbed_df)
    )
    assert perturbed_scores == pytest.approx(baseline_scores)


@mark_query(queries.cluster_rollout_paths)
def test_clusters_are_compact_with_correct_centroid_distances(
    result, data_dir, medium_dir
):
    key_columns = ["partitioned", "id"]
    levels = run_sql(
        data_dir, f"SELECT partitioned, id, pos, nr FROM ({CELLS})"
    ).to_pandas()
    paths = (
        levels.pivot(index=key_columns, columns="pos", values="nr").fillna(0).clip(0, 3)
    )
    result = result.toArrow().to_pandas().set_index(key_columns)
    assert len(result) == len(paths)
    result = result.loc[paths.index]

    centroids = paths.groupby(result.cluster_id).transform("mean")
    assert np.allclose(result.distance, ((paths - centroids) ** 2).sum(axis=1))
    assert (result.path_sum == paths.sum(axis=1)).all()
    assert set(result.cluster_id) == set(range(6))
    clustered_paths = pd.concat([paths, result.cluster_id], axis=1)
    assert len(clustered_paths.drop_duplicates()) == len(paths.drop_duplicates())
    if data_dir == medium_dir:
        assert result.distance.sum() <= 0.2 * ((paths - paths.mean()) ** 2).sum().sum()


def test_clusters_do_not_depend_on_partitioning(spark):
    vectors_df = spark.range(400).selectExpr(
        "id", "array(int(id % 7), int(id % 11)) AS v"
    )
    single_partition_df, multi_partition_df = (
        k_means(vectors_df.repartition(n), "v", 3) for n in (1, 5)
    )
    assert_same_rows(single_partition_df.drop("v"), multi_partition_df.drop("v"))


def test_each_distinct_vector_gets_own_cluster_when_fewer_than_k(spark):
    clustered_df = k_means(spark.range(9).selectExpr("array(int(id % 2)) AS v"), "v", 6)
    assert_same_rows(
        clustered_df.select("cluster_id", "distance").distinct(), [(0, 0.0), (1, 0.0)]
    )
