"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its local edges, and the contracted
graph is passed to the next iteration. Nodes are ranked with a new hash seed each time, so an
iteration removes a constant fraction of them regardless of the graph's shape, and the edge count
never grows. Paths of any length take a logarithmic number of iterations
(Łącki, Mirrokni and Włodarczyk, "Connected
Components at Scale via Local Contractions", 2018).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gridtally.operators.joins import join_lookup
from gridtally.sources.scratch import pin

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, *, chunk_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Find the connected components of an undirected graph with bigint edge columns `a` and `b`.

    Returns (node, component) for each node with an edge to another node. The label is an arbitrary
    node of the component. Each task holds about `chunk_edges` edges in memory at a time.
    """
    parent_dfs: list[DataFrame] = []
    while not parent_dfs or not edges.isEmpty():
        contracted_df = pin(_contract_edges(edges, len(parent_dfs), chunk_edges))
        parent_dfs.append(contracted_df.select("node", "parent"))
        edges = contracted_df.select(
            col("parent").alias("a"), explode("rivals").alias("b")
        ).distinct()

    labels_df = parent_dfs.pop().toDF("node", "component")
    for contracted_df in reversed(parent_dfs):
        resolved_df = join_lookup(
            contracted_df, labels_df.toDF("parent", "component"), ["parent"], "left"
        )
        labels_df = resolved_df.select(
            "node", coalesce("component", "parent").alias("component")
        )
    return labels_df


def label_members(
    members_df: DataFrame,
    edges: DataFrame,
    node_col: str,
    id_col: str,
    *,
    chunk_edges: int = EDGES_PER_CHUNK,
) -> DataFrame:
    """Add each member's component-level minimum `id_col` (`smallest`) and member count (`size`).

    `node_col` holds the member's node in the graph; several members may share a node.
    """
    labels_df = connected_components(edges, chunk_edges=chunk_edges).toDF(
        node_col, "_component"
    )
    joined_df = join_lookup(members_df, labels_df, [node_col], "left")
    labelled_df = joined_df.withColumn("_component", coalesce("_component", node_col))
    component_stats_df = labelled_df.groupBy("_component").agg(
        F.min(id_col).alias("smallest"), count("*").alias("size")
    )
    return join_lookup(labelled_df, component_stats_df, ["_component"]).drop(
        "_component"
    )


def compute_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to `num_nodes` - 1 to the smallest node in their component, given edges (left, right)."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_edges(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Run one contraction, returning each node's `parent` and its roots in other chunks (`rivals`)."""

    def with_rank(node_col: str) -> Column:
        return struct(
            xxhash64(node_col, lit(seed)).alias("rank"), col(node_col).alias("node")
        )

    high = greatest(with_rank("a"), with_rank("b"))
    low = least(with_rank("a"), with_rank("b"))
    oriented_df = edges.filter(col("a") != col("b")).select(
        high["rank"].alias("high_rank"),
        low["rank"].alias("low_rank"),
        high["node"].alias("high"),
        low["node"].alias("low"),
    )
    # Range partitioning co-locates a node's edges but still splits a high-degree node across tasks.
    sorted_df = oriented_df.orderBy("high_rank", "low_rank")
    local_roots_df = sorted_df.mapInArrow(
        lambda batches: map(_merge_chunk, _iter_chunks(batches, chunk_edges)),
        "node bigint, root bigint",
    )
    roots = col("roots.node")
    return (
        local_roots_df.groupBy("node")
        .agg(sort_array(collect_set(with_rank("root"))).alias("roots"))
        .select(
            "node",
            roots[0].alias("parent"),
            F.slice(roots, 2, size(roots)).alias("rivals"),
        )
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows > chunk_size:
            yield buffer.slice(0, chunk_size)
            buffer = buffer.slice(chunk_size)
    if buffer is not None:
        yield buffer


def _merge_chunk(edges: pa.Table) -> pa.RecordBatch:
    high_rank, low_rank, high, low = (column.to_numpy() for column in edges.columns)
    nodes, first_idx, endpoint_idx = np.unique(
        np.append(high, low), return_index=True, return_inverse=True
    )
    rank_order = np.argsort(np.append(high_rank, low_rank)[first_idx], kind="stable")
    left, right = np.split(np.argsort(rank_order)[endpoint_idx], 2)
    nodes = nodes[rank_order]
    roots = nodes[compute_component_roots(len(nodes), left, right)]
    return pa.record_batch({"node": nodes, "root": roots})
