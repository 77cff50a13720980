"""Near-duplicate text detection with SimHash, using Golay-code fuzzy hashing to generate candidates.

A fingerprint is split into two 23-bit segments, which support fuzzy matching, and two 9-bit
segments. For any placement of three differing bits, at least one of the hash tables below has no
errors in its exact segments and at most one in each fuzzy segment. This guarantees that every
matching pair is found, with bucket keys of at least 30 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, to_binary
from xxhash import xxh64_intdigest

from gridtally.llm import golay
from gridtally.llm.buckets import (
    TILE_ROWS,
    Pairs,
    link_within_buckets,
    with_component_id,
)
from gridtally.llm.texts import SMALL_BATCH_CONF
from gridtally.session import settings_applied
from gridtally.sources.scratch import pin

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEED = 42

# (bit offset, width) of each segment.
SEGMENTS = {"a": (41, 23), "b": (18, 23), "c": (9, 9), "d": (0, 9)}
# (fuzzy segments, exact segments) of each hash table.
HASH_TABLES = (
    # No bit errors in c or d: either a or b has at most one.
    ("a", "cd"),
    ("b", "cd"),
    # One error in c or d, so the other matches exactly: a and b have one each, or one has none.
    ("ab", "c"),
    ("ab", "d"),
    ("", "ac"),
    ("", "ad"),
    ("", "bc"),
    ("", "bd"),
    # Two or more errors in c and d: a and b have at most one in total.
    ("a", "b"),
    ("b", "a"),
)

_VOTES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a bigint.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, so a tie gives 0. A text shorter than a shingle is
    treated as a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(to_binary(text, lit("utf-8")))


def cluster_by_simhash(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Cluster (`doc_id`, `text`) rows, returning `doc_id`, `fingerprint` and `component_id` per row.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and
    the component id is the smallest `doc_id` in the connected component. Null and empty texts form
    one cluster. Duplicate rows are preserved. A row with a null id is clustered, but does not
    determine the component id. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints_df = docs_df.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    with settings_applied(docs_df.sparkSession, SMALL_BATCH_CONF):
        fingerprints_df = pin(fingerprints_df)
    return cluster_fingerprints(fingerprints_df, max_distance)


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster materialized (`doc_id`, `fingerprint`) rows as in `cluster_by_simhash`.

    Fingerprints are deduplicated before bucketing.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"the tables cover distances from 0 to {MAX_HAMMING_DISTANCE}")

    def verify_candidates(
        batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> Pairs:
        fingerprints = batch["node"].to_numpy().view(np.uint64)
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        return left[is_match], right[is_match]

    nodes_df = fingerprints_df.select("doc_id", col("fingerprint").alias("node"))
    # Each fingerprint expands to dozens of keys, so small partitions must not be coalesced.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct_df = (
        nodes_df.select("node").dropna().distinct().repartition(num_partitions, "node")
    )
    buckets_df = distinct_df.mapInArrow(
        _generate_bucket_entries, "bucket bigint, node bigint"
    )
    edges_df = link_within_buckets(
        buckets_df.withColumn("copies", lit(1)), verify_candidates, tile_rows
    )
    return with_component_id(nodes_df, edges_df, "doc_id").withColumnRenamed(
        "node", "fingerprint"
    )


def compute_bucket_keys(
    fingerprints: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each hash table, yield the bucket keys of all fingerprints and each key's row index."""
    segments = {
        name: fingerprints >> offset & (1 << width) - 1
        for name, (offset, width) in SEGMENTS.items()
    }
    fuzzy_keys = {name: golay.compute_fuzzy_keys(segments[name]) for name in "ab"}
    for table_idx, (fuzzy_segments, exact_segments) in enumerate(HASH_TABLES):
        keys = np.zeros_like(fingerprints)
        row_indices = np.arange(len(fingerprints))
        for name in exact_segments:
            keys = keys << SEGMENTS[name][1] | segments[name]
        for name in fuzzy_segments:
            candidates = fuzzy_keys[name][row_indices]
            key_idx, candidate_idx = np.nonzero(candidates != golay.NO_KEY)
            keys = (
                keys[key_idx] << golay.INDEX_BITS | candidates[key_idx, candidate_idx]
            )
            row_indices = row_indices[key_idx]
        yield keys * len(HASH_TABLES) + table_idx, row_indices


def _generate_bucket_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["node"].to_numpy()
        for keys, row_indices in compute_bucket_keys(fingerprints):
            yield pa.record_batch({"bucket": keys, "node": fingerprints[row_indices]})


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
