"""Test the generic operators against plain Python, using sizes that force the distributed paths."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from gridtally.operators import grid, joins
from gridtally.operators.bounded import collect_bounded, create_local_df
from gridtally.operators.components import label_members
from gridtally.operators.diff import anti_join_by_key, anti_join_per_column
from gridtally.operators.joins import join_lookup, join_salted
from gridtally.operators.keyed import add_row_numbers
from gridtally.operators.ordered import with_previous_value
from tests.support import assert_same_rows, to_tuples

MAZE = """
    S.......#.
    #######.#.
    .......#..
    .#######.#
    ..........
    #########.
    ..#S..S#..
"""


def test_anti_join_per_column_and_by_key(spark):
    rows = [(1, "a"), (1, "b"), (2, "c"), (3, "z"), (None, None), (None, "z")]
    source = create_local_df(spark, rows, "k int, v string")
    target = create_local_df(
        spark, [(1, "a"), (1, "a"), (9, "c"), (None, None)], source.schema
    )
    assert_same_rows(anti_join_per_column(source, target, ["k", "v"]), [(3, "z")])
    expected_by_key = [(1, "b"), (2, "c"), (3, "z"), (None, "z")]
    assert_same_rows(anti_join_by_key(source, target, ["k", "v"]), expected_by_key)


def test_anti_join_per_column_salts_hot_values_and_nulls(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    rows = list(enumerate(["known", "unknown", None] * 40))
    source = create_local_df(spark, rows, "k int, v string")
    target = create_local_df(spark, [(1, "known"), (None, None)], source.schema)
    unmatched_df = anti_join_per_column(source, target, ["k", "v"])
    unmatched_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert_same_rows(unmatched_df, rows[4::3])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_joins_match_plain_join(spark, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    df = spark.range(300).select(key.alias("key"), "id")
    lookup = create_local_df(
        spark, [(0, "a"), (0, "b"), (4, "c"), (None, "d")], "key long, v string"
    )
    expected = to_tuples(df.join(lookup, "key", how))
    assert_same_rows(join_lookup(df, lookup, ["key"], how), expected)
    assert_same_rows(join_lookup(df, lookup, ["key"], how, broadcast_bytes=0), expected)
    assert_same_rows(join_salted(df, lookup, ["key"], how, rows_per_salt=10), expected)


def test_previous_value_is_carried_across_slices(spark):
    keys = ["hot"] * 200 + [None] * 40 + list("abcdefgh")
    rows = [(key, n, n if n % 70 == 3 else None) for n, key in enumerate(keys)]
    last_by_key, expected = {}, []
    for key, n, value in rows:
        expected.append((key, n, value, last_by_key.get(key)))
        last_by_key[key] = last_by_key.get(key) if value is None else value
    df = create_local_df(spark, rows, "key string, n int, value int")
    assert_same_rows(
        with_previous_value(df, ["key"], ["n"], col("value"), slices=20), expected
    )


def test_row_numbers_are_consecutive_and_preserve_order(spark):
    df = spark.range(0, 100, numPartitions=7).filter("id < 20 OR id >= 70")
    numbered_df, count = add_row_numbers(df, "n", 5)
    assert count == 50
    assert_same_rows(numbered_df, enumerate([*range(20), *range(70, 100)], 5))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_bounded(spark.range(3), 2, "rows")


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    nodes = random.Random(1).sample(range(-500, 500), 260)
    chain = nodes[:150]
    star = nodes[150:250]
    isolated = nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], n) for n in star),
        (isolated[0], isolated[0]),
    ] * 2
    nodes_df = create_local_df(spark, zip(nodes), "node long")
    edges_df = create_local_df(spark, edges, "a long, b long")
    groups = [chain, star, *([node] for node in isolated)]
    expected = [(node, min(group), len(group)) for group in groups for node in group]
    assert_same_rows(
        label_members(nodes_df, edges_df, "node", "node", chunk_edges=20), expected
    )


@pytest.fixture
def maze(spark):
    """Return DataFrames of the dead (.) and served (S) squares, and hop distances from each."""
    symbols = {
        (north << 17) + east: symbol
        for north, line in enumerate(MAZE.split())
        for east, symbol in enumerate(line)
    }
    dead, served = ([s for s in symbols if symbols[s] == symbol] for symbol in ".S")

    def bfs(start):
        hops, queue = {start: 0}, [start]
        for square in queue:
            for neighbor in (
                square + 1,
                square - 1,
                square + (1 << 17),
                square - (1 << 17),
            ):
                if neighbor in dead and neighbor not in hops:
                    hops[neighbor] = hops[square] + 1
                    queue.append(neighbor)
        return hops

    dfs = [
        create_local_df(spark, zip(squares), "square long")
        for squares in (dead, served)
    ]
    return *dfs, {s: bfs(s) for s in dead}, {s: bfs(s) for s in served}


def test_labels_regions_across_tiles(maze):
    dead_df, _, hops_from_dead, _ = maze
    expected = [
        (square, min(region), len(region)) for square, region in hops_from_dead.items()
    ]
    assert len(Counter(region_id for _, region_id, _ in expected)) == 4
    assert_same_rows(grid.label_regions(dead_df, tile_side=3), expected)


def test_computes_hop_distances_across_tiles(maze):
    dead_df, served_df, hops_from_dead, hops_from_served = maze

    def find_nearest_served(square):
        routes = [
            (hops[square], origin)
            for origin, hops in hops_from_served.items()
            if square in hops
        ]
        return min(routes, default=(None, None))

    expected = [(square, *find_nearest_served(square)) for square in hops_from_dead]
    assert_same_rows(
        grid.compute_hop_distances(dead_df, served_df, tile_side=3), expected
    )
