"""Tests for views and repairs on small tables, with hand-computed expected rows."""

from datetime import date, datetime

import pytest

from gridtally.operators import joins
from gridtally.plans.coverage.map_layers import publish_layers
from gridtally.plans.history import changes, current
from gridtally.plans.history.job import HistoryStore, historize
from gridtally.plans.history.state_tables import SUPERSEDED, historize_tables
from gridtally.sources.tables import Table, scan_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    frame,
    inject_failure_before,
    to_tuples,
)
from tests.test_history_job import RUN_AT, get_delivery_actions, list_stored_files

JAN, APR, JUL = "202401", "202404", "202407"
# Columns: row ID, state, cell ID, release, lte, load month.
ROWS = [
    (1, 1, "A", JAN, 1.0, 2),
    (2, 1, "B", JAN, 0.0, 2),
    (3, 1, "A", APR, 3.0, 5),
    (4, 1, "A", APR, 1.4, 6),
    (5, 1, None, APR, 1.0, 5),
    (6, 1, "A", JUL, 2.0, 8),
    (7, 1, "B", JUL, 0.0, 8),
    (8, 2, "A", JAN, 2.0, 7),
]


def coverage(spark, records=ROWS):
    columns = ("row_id", "partitioned", "id", "change_from", "lte")
    rows = (
        dict(zip(columns, record), loaded_at=datetime(2024, record[5], 1))
        for record in records
    )
    return frame(spark, "coverage_rows", rows)


def test_change_counts(spark):
    # Counts per state and release: initial, new, changed, unchanged, vanished, null ID, superseded.
    expected = [
        (1, JAN, 2, 0, 0, 0, 0, 0, 0),
        (1, APR, 0, 0, 0, 1, 1, 1, 1),
        (1, JUL, 0, 1, 1, 0, 0, 0, 0),
        (2, JAN, 1, 0, 0, 0, 0, 0, 0),
        (2, APR, 0, 0, 0, 0, 1, 0, 0),
        (2, JUL, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(changes.count_changes(coverage(spark)), expected)


def test_pending_loads_flag_only_states_with_latest_pending_release(spark):
    expected = [(1, 2, JUL, True, f"{APR},{JUL}"), (2, 1, JUL, False, JAN)]
    assert_same_rows(
        changes.summarize_pending_loads(coverage(spark), datetime(2024, 6, 15)),
        expected,
    )


def test_list_releases_with_custom_window_size_and_step(spark):
    windows_df = changes.list_releases(coverage(spark), size=3, step=2).select(
        "release", "pair"
    )
    assert_same_rows(windows_df, [(JAN, f"{JAN},{APR},{JUL}"), (APR, None), (JUL, JUL)])


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
@pytest.mark.parametrize(
    ("valid", "known", "row_ids"), [(5, 5, [3]), (5, 7, [4, 8]), (9, 3, [1, 2])]
)
def test_snapshot_as_of_valid_and_load_time(
    spark, monkeypatch, broadcast_bytes, valid, known, row_ids
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    snapshot_df = current.get_snapshot_as_of(
        coverage(spark), date(2024, valid, 15), datetime(2024, known, 15)
    )
    assert_same_rows(snapshot_df.select("row_id"), zip(row_ids))


def test_finds_vanished_and_returned_cells(spark):
    expected = [
        (1, "B", APR, "vanished", JAN),
        (1, "B", JUL, "returned", JAN),
        (2, "A", APR, "vanished", JAN),
    ]
    assert_same_rows(changes.find_presence_events(coverage(spark)), expected)


def test_collapses_consecutive_unchanged_releases_into_versions(spark):
    versions_df = changes.collapse_versions(coverage(spark))
    expected = [
        (1, "A", 1, JAN, APR, 2, "changed"),
        (1, "A", 2, JUL, JUL, 1, None),
        (1, "B", 1, JAN, JAN, 1, "vanished"),
        (1, "B", 2, JUL, JUL, 1, None),
        (2, "A", 1, JAN, JAN, 1, "vanished"),
    ]
    assert_same_rows(versions_df.select(versions_df.columns[:7]), expected)


def test_value_corrected_in_place_is_historized_again(spark, database):
    store = HistoryStore.within(database)
    corrected_rows = [(1, 1, "A", JAN, 3.0, 2), *ROWS[1:]]
    historize(coverage(spark), store, RUN_AT)
    work_plan = historize(coverage(spark, corrected_rows), store, RUN_AT)
    assert get_delivery_actions(work_plan) == {(1, JAN): "compare", (1, APR): "compare"}
    stored_df = (
        store.history.read().filter("row_id IN (1, 4)").select("lte", "change_type")
    )
    assert_same_rows(stored_df, [(3.0, "initial"), (1.4, "changed")])
    assert not historize(coverage(spark, corrected_rows), store, RUN_AT)


def test_in_place_state_table_historization_resumes_after_failure(
    spark, database, monkeypatch
):
    for state in (1, 2):
        database.table(f"coverage_{state}").replace(
            coverage(spark).filter(f"partitioned = {state}")
        )
    database.table("coverage_bridge").replace(spark.range(1))
    inject_failure_before(monkeypatch, Table, "replace", "coverage_2")
    with pytest.raises(Stopped):
        historize_tables(database, RUN_AT)
    stored_df = scan_tables(historize_tables(database, RUN_AT)).select(
        "row_id", "change_to"
    )
    expected_change_to = {
        1: JAN,
        2: JAN,
        4: JAN,
        5: "888888",
        6: "999999",
        7: "888888",
        8: JAN,
    }
    assert_same_rows(stored_df, expected_change_to.items())
    assert to_tuples(database.table(SUPERSEDED).read().select("row_id")) == [(3,)]

    files_before = list_stored_files(database)
    historize_tables(database, datetime(2025, 1, 1))
    assert list_stored_files(database) == files_before


def test_map_layers_deduplicate_border_cells(spark, database):
    west_cell = "100mN00001E00009"
    east_cell = "100mN00001E00010"
    cells = [
        (1, west_cell, 0.0),
        (2, west_cell, 0.6),
        (1, east_cell, 1.0),
        (1, east_cell, 0.5),
        (1, "nowhere", 1.0),
    ]
    records = [
        (row_id, state, cell_id, JUL, lte, 8)
        for row_id, (state, cell_id, lte) in enumerate(cells, 10)
    ]
    layer_100m, layer_1km, layer_10km = publish_layers(
        coverage(spark, [ROWS[0], *records]), database
    )
    columns = ("east_m", "north_m", "cells", "served_lte")
    assert_same_rows(
        layer_100m.read().select(*columns), [(900, 100, 1, 1), (1000, 100, 1, 0)]
    )
    assert_same_rows(layer_1km.read().select(*columns), [(0, 0, 1, 1), (1000, 0, 1, 0)])
    polygon_wkt = "POLYGON((0 0,10000 0,10000 10000,0 10000,0 0))"
    assert to_tuples(layer_10km.read()) == [(10_000, 0, 0, 2, 0, 1, 0, polygon_wkt)]
    assert to_tuples(database.table("map_unplaced").read().select("id")) == [
        ("nowhere",)
    ]
