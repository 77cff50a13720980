"""Near-duplicate detection for embeddings using p-stable LSH and exact cosine verification.

Unit vectors with cosine similarity c have Euclidean distance sqrt(2 - 2c). Each hash table
quantizes several Gaussian projections into cells, and vectors in the same cell of every projection
share a bucket (Datar, Immorlica, Indyk and Mirrokni, "Locality-Sensitive Hashing Scheme Based on
p-Stable Distributions", 2004).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    forall,
    posexplode,
    when,
    xxhash64,
)

from gridtally.llm.buckets import (
    TILE_ROWS,
    Pairs,
    link_within_buckets,
    with_component_id,
)
from gridtally.operators.joins import join_lookup
from gridtally.sources.scratch import pin

_COMPONENTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class PStableLSH:
    """LSH scheme for finding vector pairs with a cosine similarity of at least `min_cosine`.

    Uses `tables` hash tables with `projections` projections each. `cell_width` is expressed as a
    multiple of the maximum distance between such a pair.
    """

    min_cosine: float = 0.98
    tables: int = 32
    projections: int = 14
    cell_width: float = 7.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not -1 <= self.min_cosine < 1:
            raise ValueError("min_cosine must be at least -1 and below 1")

    @property
    def recall(self) -> float:
        """Probability of finding a pair at exactly `min_cosine`; higher for more similar pairs."""
        w = self.cell_width
        collision_prob = (
            math.erf(w / 2**0.5) + (2 / math.pi) ** 0.5 * math.expm1(-w * w / 2) / w
        )
        return 1 - (1 - collision_prob**self.projections) ** self.tables

    def keys(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket key per table. Vectors of different dimensions share none."""
        dims = vectors.value_lengths().to_numpy()
        keys = np.empty((len(vectors), self.tables), np.int64)
        width = self.cell_width * math.sqrt(2 - 2 * self.min_cosine)
        num_hashes = self.tables * self.projections
        for dim in np.unique(dims):
            rng = np.random.default_rng([self.seed, dim])
            unit_vectors = _l2_normalize(vectors.filter(dims == dim))
            projected = unit_vectors @ rng.standard_normal((dim, num_hashes))
            cells = np.floor(projected / width + rng.random(num_hashes)).astype(
                np.int64
            )
            multipliers, offsets = rng.integers(-(2**63), 2**63, (2, num_hashes))
            cell_hashes = (cells * multipliers + offsets).reshape(
                len(unit_vectors), self.tables, -1
            )
            keys[dims == dim] = cell_hashes.sum(axis=2)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * self.tables, keys.ravel()
        )

    def verify(
        self, batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> Pairs:
        """Return the pairs that meet `min_cosine`, each only in the first table it collides in."""
        keys = batch["keys"].flatten().to_numpy().reshape(len(batch), self.tables)
        table_ids = batch["table"].to_numpy()
        for prior_table in range(table_ids.max()):
            is_new = (table_ids[left] <= prior_table) | (
                keys[left, prior_table] != keys[right, prior_table]
            )
            left, right = left[is_new], right[is_new]
        is_similar = (
            _cosine_similarities(batch["embedding"], left, right) >= self.min_cosine
        )
        return left[is_similar], right[is_similar]


def cluster_embeddings(
    embeddings: DataFrame, lsh: PStableLSH = PStableLSH(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster (`vec_id`, `embedding`, `label`) rows into connected components of similar vectors.

    Only vectors with the same label and dimension are compared. Returns, per input row: `vec_id`,
    `n_links` (the number of directly linked rows), `component_id` (the smallest id in its
    component) and `kept` (whether `vec_id` equals `component_id`). Identical vectors are
    deduplicated before hashing and comparison.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Duplicate rows are linked to each other. Other columns are
    ignored, and empty input gives an empty result.
    """
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )
    vectors_df = embeddings.select(
        "vec_id", "label", when(is_valid, col("embedding")).alias("embedding")
    )
    distinct_df = pin(
        vectors_df.dropna(subset="embedding")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        .withColumn(
            "keys", arrow_udf(lambda v: lsh.keys(v), "array<bigint>")("embedding")
        )
    )
    exploded_df = distinct_df.select("*", posexplode("keys").alias("table", "key"))
    bucketed_df = exploded_df.withColumn(
        "bucket", xxhash64("label", "table", "key")
    ).drop("label", "key")
    links_df = link_within_buckets(bucketed_df, lsh.verify, tile_rows)

    duplicates_df = distinct_df.filter(col("copies") > 1).drop("keys")
    nodes_df = join_lookup(
        vectors_df, duplicates_df, ["label", "embedding"], "left", spread_by=["vec_id"]
    )
    nodes_df = nodes_df.select(
        "vec_id", coalesce("node", "vec_id").alias("node"), "copies"
    )
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    link_counts_df = pin(
        join_lookup(nodes_df, degrees_df, ["node"], "left").fillna(
            {"links": 0, "copies": 1}
        )
    )
    return with_component_id(link_counts_df, links_df, "vec_id").select(
        "vec_id",
        (col("links") + col("copies") - 1).alias("n_links"),
        "component_id",
        col("vec_id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Rescale first so that squaring very large or small values cannot overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_similarities(
    vectors: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    dims = vectors.value_lengths().to_numpy()
    cosines = np.empty(len(left))
    for dim in np.unique(dims):
        dim_mask = dims == dim
        unit_vectors = _l2_normalize(vectors.filter(dim_mask))
        unit_index = dim_mask.cumsum() - 1
        pair_indices = np.flatnonzero(dim_mask[left])
        for chunk in np.array_split(
            pair_indices, len(pair_indices) * int(dim) // _COMPONENTS_PER_BATCH + 1
        ):
            cosines[chunk] = np.vecdot(
                unit_vectors[unit_index[left[chunk]]],
                unit_vectors[unit_index[right[chunk]]],
            )
    return cosines
