import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from gridtally.llm import golay
from gridtally.llm.queries import simhash_near_duplicates
from gridtally.llm.simhash import (
    compute_bucket_keys,
    cluster_fingerprints,
    cluster_by_simhash,
)
from gridtally.operators.bounded import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS, documents, connected_components
from tests.support import assert_same_rows, read_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_fingerprints_brute_force(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return connected_components(fingerprints, edges)


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


def test_golay_code_is_perfect():
    codewords = golay.find_nearby_codewords(np.arange(1 << 11))
    assert np.bincount((codewords != golay.NO_KEY).sum(axis=1)).tolist() == [
        0,
        277,
        0,
        0,
        0,
        0,
        1771,
    ]


@pytest.mark.parametrize(
    "base",
    [0, -1, *to_signed_int64(random.Random(n).getrandbits(64) for n in range(6))],
)
def test_fingerprints_within_hamming_distance_three_share_bucket_key(base):
    bit_positions = (
        bits for weight in range(4) for bits in combinations(range(64), weight)
    )
    neighbors = (
        to_signed_int64(sum(1 << bit for bit in bits) for bits in bit_positions) ^ base
    )
    base_keys = np.concatenate(
        [keys for keys, _ in compute_bucket_keys(np.array([base]))]
    )
    matched_rows = np.concatenate(
        [
            rows[np.isin(keys, base_keys)]
            for keys, rows in compute_bucket_keys(neighbors)
        ]
    )
    assert len(np.unique(matched_rows)) == len(neighbors) == 43_745


@pytest.mark.parametrize("distance", [3, 1])
def test_clusters_match_brute_force_with_chains_and_skewed_bucket(spark, distance):
    rng = random.Random(5)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [rng.getrandbits(64) for _ in range(30)]
    values += [flip_random_bits(values[0], rng.randint(0, 5)) for _ in range(150)]
    for _ in range(150):
        values.append(flip_random_bits(values[-1], rng.choice([1, 2, 3, 3, 4])))
    rng.shuffle(values)
    fingerprints_df = create_local_df(
        spark, enumerate(to_signed_int64(values)), "doc_id bigint, fingerprint bigint"
    )
    clusters_df = cluster_fingerprints(fingerprints_df, distance, tile_rows=16).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        clusters_df,
        group_fingerprints_brute_force(dict(enumerate(values)), distance).items(),
    )


def test_sample_document_clusters_match_brute_force(spark, small_dir):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_rows(small_dir, "documents")
    }
    expected = [
        (i, f"{fingerprints[i]:016x}", component_id, i == component_id)
        for i, component_id in group_fingerprints_brute_force(fingerprints).items()
    ]
    assert_same_rows(simhash_near_duplicates(spark, small_dir), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "two  WORDS", "four words that tie"]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = [
        (i, to_signed_int64([fingerprints[i]])[0], component_id)
        for i, component_id in group_fingerprints_brute_force(fingerprints).items()
    ]
    docs_df = documents(spark, [*texts, "x", "x"], ids=[*fingerprints, 3, None])
    assert_same_rows(
        cluster_by_simhash(docs_df), [*expected, expected[3], (None, *expected[3][1:])]
    )
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
