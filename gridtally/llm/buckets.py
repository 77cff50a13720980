"""Cluster near duplicates from hash buckets.

Candidate pairs are generated only inside tasks, in batches of bounded size. Each task emits one row
per linked member, so the output scales with the number of members rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from gridtally.llm.texts import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
)
from gridtally.operators.components import connected_components, compute_component_roots
from gridtally.operators.joins import join_lookup
from gridtally.sources.scratch import pin, releasing_shuffles

TILE_ROWS = 1024
PAIRS_PER_BATCH = 1 << 19

Pairs = tuple[np.ndarray, np.ndarray]
Verifier = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Pairs]


def link_within_buckets(
    members_df: DataFrame, verify: Verifier, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Compare all pairs of members within each bucket and aggregate the verified links.

    `members_df` has the bigint columns `bucket`, `node` and `copies`, plus any columns `verify`
    needs. `verify(batch, left, right)` takes candidate pairs of row indices and returns the matches.
    Buckets larger than `tile_rows` are split into parts, and each pair of parts forms a tile, so
    a skewed bucket is distributed across many tasks without missing any pair.

    Returns one row per tile and linked member: `node`, a `root` it is connected to, and `links`, the
    sum of `copies` over its neighbours in that tile.
    """
    with releasing_shuffles(members_df.sparkSession):
        bucket_sizes_df = members_df.groupBy("bucket").count().filter(col("count") > 1)
        part_counts_df = bucket_sizes_df.select(
            "bucket", ceil(col("count") / tile_rows).alias("parts")
        )
        joined_df = join_lookup(
            members_df, part_counts_df, ["bucket"], spread_by=["node"]
        )
        replicated_df = joined_df.withColumn(
            "other", explode(sequence(lit(0), col("parts") - 1))
        )
        part = pmod(F.hash("node"), "parts")
        other_part = col("other")
        tiled_df = replicated_df.select(
            xxhash64(
                "bucket", least(part, other_part), greatest(part, other_part)
            ).alias("tile"),
            signum(part - other_part).cast("tinyint").alias("side"),
            *members_df.drop("bucket").columns,
        )
        sorted_df = tiled_df.repartition("tile").sortWithinPartitions("tile", "side")
        links_df = sorted_df.mapInArrow(
            lambda batches: (
                _link_verified_pairs(batch, verify)
                for batch in _iter_complete_tiles(batches)
            ),
            "node bigint, root bigint, links bigint",
        )
        return pin(links_df)


def with_component_id(df: DataFrame, links_df: DataFrame, id_col: str) -> DataFrame:
    """Add `component_id`, the minimum `id_col` in each connected component of `links_df`.

    Rows with the same `node` belong to the same component.
    """
    labels_df = connected_components(
        links_df.select(col("node").alias("a"), col("root").alias("b"))
    )
    labelled_df = join_lookup(df, labels_df, ["node"], "left")
    labelled_df = labelled_df.withColumn("component", coalesce("component", "node"))
    components_df = labelled_df.groupBy("component").agg(
        F.min(id_col).alias("first"), count("*").alias("n")
    )
    joined_df = join_lookup(
        labelled_df, components_df.filter(col("n") > 1).drop("n"), ["component"], "left"
    )
    return joined_df.select(
        *df.columns, coalesce("first", id_col).alias("component_id")
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        last_tile_start = int(find_run_offsets(combined["tile"].to_numpy())[-2])
        buffered = [combined[last_tile_start:]]
        if last_tile_start:
            yield combined[:last_tile_start]
    yield from buffered


def _generate_candidate_pairs(batch: pa.RecordBatch) -> Iterator[Pairs]:
    """Pair each row with later rows in single-part tiles; otherwise cross join sides -1 and 1."""
    tile_offsets = find_run_offsets(batch["tile"].to_numpy())
    side = batch["side"].to_numpy()
    tile_idx = offsets_to_row_indices(tile_offsets)
    tile_ends = tile_offsets[1:][tile_idx]
    right_counts = np.add.reduceat(side > 0, tile_offsets[:-1], dtype=np.int64)[
        tile_idx
    ]
    pair_counts = np.select(
        [side == 0, side < 0], [tile_ends - np.arange(len(side)) - 1, right_counts], 0
    )
    for start, stop in pairwise(
        find_run_offsets(lengths_to_offsets(pair_counts)[:-1] // PAIRS_PER_BATCH)
    ):
        pair_offsets = lengths_to_offsets(pair_counts[start:stop])
        left = offsets_to_row_indices(pair_offsets)
        yield start + left, np.arange(len(left)) + (
            tile_ends[start:stop] - pair_offsets[1:]
        )[left]


def _link_verified_pairs(batch: pa.RecordBatch, verify: Verifier) -> pa.RecordBatch:
    nodes = batch["node"].to_numpy()
    copy_counts = batch["copies"].to_numpy()
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for candidates in _generate_candidate_pairs(batch):
        left, right = verify(batch, *candidates)
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = compute_component_roots(len(nodes), roots[left], roots[right])[roots]
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
