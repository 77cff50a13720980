"""Deterministic k-means for integer vectors.

MLlib's result depends on how its input is partitioned, and it may leave clusters empty. This
implementation uses greedy initialization and integer sums, so the same rows give the same clusters.
Each iteration is one aggregation over the distinct vectors, weighted by frequency.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    posexplode,
)

from gridtally.sources.scratch import pin

# Number of candidates evaluated per seed. Each is scored by its distance to all points.
NUM_SEED_CANDIDATES = 32


def k_means(df: DataFrame, vector_col: str, k: int) -> DataFrame:
    """Add `cluster_id` and the squared `distance` from `vector_col` to its cluster's centroid.

    Produces `k` non-empty clusters, or one per distinct vector if there are fewer than `k`.
    """
    df = pin(df)
    points = pin(
        df.groupBy(col(vector_col).alias("point")).agg(count("*").alias("weight"))
    )
    most_frequent = points.orderBy(desc("weight"), "point").first()
    if most_frequent is None:
        return df.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})

    k = min(k, points.count())
    centroids = np.array([most_frequent.point], float)
    # Each iteration lowers the total distance, so the loop terminates. Empty clusters are reseeded.
    while True:
        while len(centroids) < k:
            centroids = np.vstack([centroids, _select_next_seed(points, centroids)])
        new_centroids = _compute_centroids(points, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids

    assigned = df.withColumn("cluster_id", _nearest_centroid(vector_col, centroids))
    return assigned.withColumn(
        "distance", _squared_distances(vector_col, centroids)[col("cluster_id")]
    )


def _squared_distances(vector_col: str, centroids: np.ndarray) -> Column:
    """Return the squared distance to each centroid, using plain arithmetic for Spark codegen."""
    distance_exprs = (
        " + ".join(
            f"pow(`{vector_col}`[{i}] - {value!r}D, 2)"
            for i, value in enumerate(centroid)
        )
        for centroid in centroids.tolist()
    )
    return array(*map(expr, distance_exprs))


def _nearest_centroid(vector_col: str, centroids: np.ndarray) -> Column:
    distances = _squared_distances(vector_col, centroids)
    return array_position(distances, array_min(distances)).cast("int") - 1


def _compute_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    weight = col("weight")
    weighted_means = [
        F.sum(col("point")[i] * weight) / F.sum(weight)
        for i in range(centroids.shape[1])
    ]
    clusters = (
        points.groupBy(_nearest_centroid("point", centroids))
        .agg(array(*weighted_means))
        .collect()
    )
    return np.array([centroid for _, centroid in sorted(clusters)])


def _select_next_seed(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the candidate seed that most reduces the total squared distance.

    Candidates are the points with the largest weighted squared distance to their nearest centroid.
    """
    weight = col("weight")
    min_distance = col("gap")
    with_distance = points.withColumn(
        "gap", array_min(_squared_distances("point", centroids))
    )
    farthest = with_distance.orderBy((weight * min_distance).desc(), "point").take(
        NUM_SEED_CANDIDATES
    )
    candidates = np.array([row.point for row in farthest if row.gap > 0], float)
    pairs = with_distance.select(
        "*",
        posexplode(_squared_distances("point", candidates)).alias("rival", "distance"),
    )
    cost = F.sum(weight * least(min_distance, "distance").cast("decimal(20,6)"))
    return candidates[
        min(pairs.groupBy("rival").agg(cost).collect(), key=lambda row: row[::-1]).rival
    ]
