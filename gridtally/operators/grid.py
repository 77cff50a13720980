"""Connected regions and shortest-path distances on a grid of squares.

The grid is partitioned into fixed-size tiles. Each tile is processed within one task and only
results at tile boundaries are exchanged, so regions can have any size or shape.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    substring,
    when,
)

from gridtally.operators.components import label_members, compute_component_roots
from gridtally.operators.joins import broadcast_if_small
from gridtally.sources.scratch import pin

# Distances need one iteration per tile boundary on a route, so they use larger tiles than regions.
REGION_TILE_SIZE = 64
DISTANCE_TILE_SIZE = 128
_PASSES_PER_FOLD = 8

# A square is encoded as north * 2^17 + east. Five-digit coordinates leave a gap between rows, so
# neighbour offsets never wrap around, and encoded values sort in the same order as their ids.
_EAST_BITS = 17
_NORTHWARD, _EASTWARD = 1 << _EAST_BITS, 1
_NEIGHBOUR_OFFSETS = (_NORTHWARD, _EASTWARD, -_NORTHWARD, -_EASTWARD)

# A route is encoded as hops * 2^34 + origin, so the minimum is the shortest route, with ties
# broken by the smallest origin.
_SQUARE_BITS = 2 * _EAST_BITS
_HOP_INCREMENT = 1 << _SQUARE_BITS
_NO_ROUTE = 1 << 62


def parse_square_id(cell_id: Column) -> Column:
    """Parse an id of the form 100mN<north>E<east> into an encoded square, or null if malformed."""
    north, east = (substring(cell_id, start, 5).try_cast("bigint") for start in (6, 12))
    return when(cell_id.rlike(r"\A100mN[0-9]{5}E[0-9]{5}\z"), north * _NORTHWARD + east)


def format_square_id(square: Column) -> Column:
    """Format an encoded square as its string id."""
    return when(
        square.isNotNull(), format_string("100mN%05dE%05d", *square_coordinates(square))
    )


def tile_origin(square: Column, tile_side: int) -> Column:
    """Return the south-west corner of the `tile_side` by `tile_side` tile containing a square."""
    north, east = square_coordinates(square)
    return square - pmod(north, tile_side) * _NORTHWARD - east % tile_side


def adjacent_squares(square: Column) -> Column:
    """Return an array of the four squares that share an edge with a square."""
    return array(*(square + offset for offset in _NEIGHBOUR_OFFSETS))


def label_regions(
    squares_df: DataFrame, tile_side: int = REGION_TILE_SIZE
) -> DataFrame:
    """Group distinct squares into connected regions.

    Returns each `square` with the `smallest` square and the `size` of its region.
    """
    square = col("square")
    neighbour = col("beside")
    tiled_df = squares_df.select("square", tile_origin(square, tile_side).alias("tile"))
    local_components_df = pin(
        tiled_df.groupBy("tile").applyInArrow(
            _label_tile_components, "square bigint, patch bigint"
        )
    )
    boundary_edges_df = (
        _explode_cross_tile_neighbours(local_components_df, tile_side)
        .groupBy(least(square, neighbour), greatest(square, neighbour))
        .agg(F.min("patch").alias("a"), F.max("patch").alias("b"))
    )
    return label_members(
        local_components_df, boundary_edges_df.select("a", "b"), "patch", "square"
    ).drop("patch")


def compute_hop_distances(
    squares_df: DataFrame, origins_df: DataFrame, tile_side: int = DISTANCE_TILE_SIZE
) -> DataFrame:
    """Compute each square's nearest `origin` and the distance to it in `hops`.

    The squares in `squares_df` must be distinct, and routes may only pass through them. Ties are
    broken by the smallest origin; both columns are null if no origin is reachable.

    Each iteration propagates the frontier's routes within their tiles, then across tile boundaries.
    Only tiles that receive a better route are active in the next iteration, and the loop ends when
    there are none. Inactive tiles are filtered out before the shuffle, so each iteration shuffles
    only the squares of its active tiles.
    """
    square, route = col("square"), col("route")
    tile = tile_origin(square, tile_side).alias("tile")
    initial_routes_df = squares_df.select("square", lit(_NO_ROUTE).alias("route"))
    frontier_df = pin(
        squares_df.select("square", explode(adjacent_squares(square)).alias("origin"))
        .join(origins_df.select(square.alias("origin")), "origin")
        .select("square", (col("origin") + _HOP_INCREMENT).alias("route"))
    )

    def get_shortest_routes(routes_df: DataFrame) -> DataFrame:
        return routes_df.groupBy("square").agg(F.min("route").alias("route"))

    route_dfs = []
    while not frontier_df.isEmpty():
        tiled_frontier_df = frontier_df.select("*", tile)
        active_tiles_df = broadcast_if_small(
            tiled_frontier_df.select("tile").distinct()
        )
        active_squares_df = (
            initial_routes_df.select("*", tile)
            .join(active_tiles_df, "tile", "left_semi")
            .unionByName(tiled_frontier_df)
        )
        propagated_df = active_squares_df.groupBy("tile").applyInArrow(
            _propagate_routes, "square bigint, route bigint"
        )
        if len(route_dfs) == _PASSES_PER_FOLD:
            route_dfs = [pin(get_shortest_routes(reduce(DataFrame.union, route_dfs)))]
        route_dfs.append(pin(propagated_df))

        routes_by_neighbour = _explode_cross_tile_neighbours(
            route_dfs[-1], tile_side
        ).groupBy(col("beside").alias("square"))
        candidates_df = broadcast_if_small(
            routes_by_neighbour.agg((F.min("route") + _HOP_INCREMENT).alias("offer"))
        )
        known_routes_df = reduce(DataFrame.union, route_dfs, initial_routes_df).join(
            candidates_df, "square"
        )
        comparison_df = known_routes_df.groupBy("square", "offer").agg(
            F.min("route").alias("route")
        )
        frontier_df = pin(
            comparison_df.filter(col("offer") < route).selectExpr(
                "square", "offer AS route"
            )
        )

    shortest_routes_df = get_shortest_routes(
        reduce(DataFrame.union, route_dfs, initial_routes_df)
    )
    valid_route = when(route < _NO_ROUTE, route)
    hops = shiftright(valid_route, _SQUARE_BITS).cast("int")
    return shortest_routes_df.select(
        "square", hops.alias("hops"), (valid_route % _HOP_INCREMENT).alias("origin")
    )


def square_coordinates(square: Column) -> tuple[Column, Column]:
    """Decode a square into its (north, east) grid coordinates."""
    return shiftright(square, _EAST_BITS), square.bitwiseAND(_NORTHWARD - 1)


def _explode_cross_tile_neighbours(squares_df: DataFrame, tile_side: int) -> DataFrame:
    """Emit each row once per adjacent position (`beside`) that is in a different tile."""
    neighbours_df = squares_df.withColumn(
        "beside", explode(adjacent_squares(col("square")))
    )
    return neighbours_df.filter(
        tile_origin(col("beside"), tile_side) != tile_origin(col("square"), tile_side)
    )


def _find_neighbour_indices(
    squares: np.ndarray, src_idx: np.ndarray, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `src_idx` that have a neighbour at `offset` in sorted `squares`, and its index."""
    neighbours = squares[src_idx] + offset
    dst_idx = np.searchsorted(squares, neighbours).clip(max=len(squares) - 1)
    has_neighbour = squares[dst_idx] == neighbours
    return src_idx[has_neighbour], dst_idx[has_neighbour]


def _label_tile_components(tile: pa.Table) -> pa.Table:
    squares = np.sort(tile["square"].to_numpy())
    all_indices = np.arange(len(squares))
    left, right = np.hstack(
        [
            _find_neighbour_indices(squares, all_indices, offset)
            for offset in (_NORTHWARD, _EASTWARD)
        ]
    )
    labels = squares[compute_component_roots(len(squares), left, right)]
    return pa.table({"square": squares, "patch": labels})


def _propagate_routes(tile: pa.Table) -> pa.Table:
    squares, square_idx = np.unique(tile["square"].to_numpy(), return_inverse=True)
    routes = np.full(len(squares), _NO_ROUTE)
    np.minimum.at(routes, square_idx, tile["route"].to_numpy())
    frontier = np.flatnonzero(routes < _NO_ROUTE)
    while len(frontier):
        src_idx, dst_idx = np.hstack(
            [
                _find_neighbour_indices(squares, frontier, offset)
                for offset in _NEIGHBOUR_OFFSETS
            ]
        )
        candidates = routes[src_idx] + _HOP_INCREMENT
        is_better = candidates < routes[dst_idx]
        np.minimum.at(routes, dst_idx[is_better], candidates[is_better])
        frontier = np.unique(dst_idx[is_better])
    is_reached = routes < _NO_ROUTE
    return pa.table({"square": squares[is_reached], "route": routes[is_reached]})
