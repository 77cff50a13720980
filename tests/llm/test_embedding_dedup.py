from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridtally.llm.embedding_dedup import PStableLSH, cluster_embeddings
from gridtally.operators import joins
from gridtally.operators.bounded import create_local_df
from tests.llm.samples import connected_components
from tests.support import assert_same_rows

EMBEDDING_SCHEMA = (
    "vec_id bigint, embedding array<double>, label int, node string, bucket string"
)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly this cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    noise -= np.vecdot(noise, vectors)[:, None] * vectors
    return cosine * vectors + (1 - cosine**2) ** 0.5 * normalize_vectors(noise)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_clusters_match_brute_force_with_skewed_bucket(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((60, 24)))
    near_duplicates = make_vectors_at_cosine(rng, base_vectors[:20], 0.985)
    dense_cluster = make_vectors_at_cosine(rng, base_vectors[[40] * 70], 0.991)
    transitive = make_vectors_at_cosine(rng, near_duplicates, 0.985)
    below_threshold = make_vectors_at_cosine(rng, base_vectors[20:40], 0.9799)
    vectors = np.vstack(
        [
            base_vectors,
            near_duplicates,
            transitive,
            below_threshold,
            dense_cluster,
            base_vectors[:5],
            7 * base_vectors[3:8],
        ]
    )
    labels = [int(index % 9 == 0) for index in range(len(vectors))]
    ids = rng.permutation(len(vectors)).tolist()

    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    pairs = [
        (ids[a], ids[b])
        for a, b in combinations(range(len(ids)), 2)
        if labels[a] == labels[b] and cosines[a, b] >= 0.98
    ]
    degrees = Counter(node for pair in pairs for node in pair)
    expected = [
        (i, degrees[i], cluster_id, i == cluster_id)
        for i, cluster_id in connected_components(ids, pairs).items()
    ]
    embeddings_df = create_local_df(
        spark, zip(ids, vectors.tolist(), labels), EMBEDDING_SCHEMA
    )
    assert_same_rows(cluster_embeddings(embeddings_df, tile_rows=16), expected)


def test_recall_at_threshold_matches_expected_recall():
    rng, lsh = np.random.default_rng(2), PStableLSH()
    vectors = normalize_vectors(rng.standard_normal((3000, 64)))
    base_keys, neighbor_keys = (
        np.array(lsh.keys(pa.array(list(side))).to_pylist())
        for side in (vectors, make_vectors_at_cosine(rng, vectors, 0.98))
    )
    assert (base_keys == neighbor_keys).any(axis=1).mean() == pytest.approx(
        lsh.recall, abs=0.004
    )
    assert lsh.recall > 0.99
    assert (base_keys == np.roll(neighbor_keys, 1, axis=0)).any(axis=1).mean() < 0.005


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    rows += [(22, [1.0, 1.0, 0.0], 1), (23, [1.0, 1.0], 2)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (31, [1e300, 1e300], 1),
        (30, [1e-300, 1e-300], 1),
        *[(40, [-1.0, 0.0], 1)] * 2,
    ]
    expected += [(31, 1, 30, False), (30, 1, 30, True), *[(40, 1, 40, True)] * 2]
    assert_same_rows(
        cluster_embeddings(create_local_df(spark, rows, EMBEDDING_SCHEMA)), expected
    )


def test_handles_empty_input(spark):
    assert cluster_embeddings(create_local_df(spark, [], EMBEDDING_SCHEMA)).isEmpty()
