"""Test the history job on a worked example and check that incremental runs match a backfill."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridtally.operators.snapshots import HistoryConfig
from gridtally.plans.history import job
from gridtally.plans.history.current import upsert_load
from gridtally.plans.history.job import (
    HistoryStore,
    find_pending,
    historize,
    list_deliveries,
    repair_history,
)
from gridtally.plans.history.queries import (
    HISTORY_LABEL_COLUMNS,
    HISTORY_KEY_COLUMNS,
    read_coverage,
    format_validity_dates,
)
from gridtally.plans.history.sql import CURRENT_COVERAGE_UPSERT, HISTORIZE_BACKFILL
from gridtally.sources.tables import Table
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    frame,
    read_rows,
    inject_failure_before,
    write_tables,
)

RUN_AT = datetime(2024, 11, 1)

# State, id, release and lte, then the expected change_type, change_to, actual and stale_actual.
EXAMPLE_ROWS = [
    (10, "A", "202310", 1.0, "initial", "202310", False, False),
    (10, "A", "202401", 1.0, "unchanged", "202310", False, True),
    (10, "A", "202404", 0.6, "unchanged", "202401", True, True),
    (10, "B", "202310", 0.0, "initial", "202310", False, False),
    (10, "B", "202401", 1.0, "changed", "202401", False, False),
    (10, "B", "202404", 1.0, "unchanged", "202401", True, True),
    (10, "C", "202310", None, "initial", "202310", False, False),
    (10, "C", "202401", 0.0, "unchanged", "202310", False, True),
    (10, "C", "202404", 1.0, "changed", "999999", True, True),
    (10, "D", "202310", 1.0, "initial", "202310", False, False),
    (10, "D", "202404", 1.0, "new", "888888", True, True),
    (10, "E", "202401", 1.0, "new", "888888", False, False),
    (11, "A", "202310", 0.0, "initial", "202310", False, False),
    (11, "A", "202404", 0.0, "new", "888888", True, True),
]
INPUT_COLUMNS = ("partitioned", "id", "change_from", "lte")
OUTPUT_COLUMNS = (*INPUT_COLUMNS, "change_type", "change_to", "actual", "stale_actual")


def coverage(spark, records):
    rows = (
        {"row_id": row_id, **dict(zip(INPUT_COLUMNS, record))}
        for row_id, record in enumerate(records)
    )
    return frame(spark, "coverage_rows", rows)


def list_stored_files(database):
    location = database.spark.catalog.getDatabase(database.name).locationUri
    return set(Path(location.removeprefix("file:")).rglob("*"))


def get_delivery_actions(pending):
    return {
        (row.partitioned, row.change_from): row.action
        for row in pending.deliveries.collect()
    }


@pytest.fixture
def store(database):
    return HistoryStore.within(database)


def test_backfill_matches_worked_example(spark, database, store):
    coverage_df = coverage(spark, [(10, "B", "202404", 3.0), *EXAMPLE_ROWS])
    historize(coverage_df, store, RUN_AT)

    history_df = store.history.read()
    assert_same_rows(history_df.select(*OUTPUT_COLUMNS), EXAMPLE_ROWS)
    expected_validity = [
        (date(2023, 10, 1), date(2023, 12, 31)),
        (date(2024, 1, 1), date(2024, 3, 31)),
        (date(2024, 4, 1), date(9999, 4, 30)),
    ]
    assert_same_rows(
        history_df.select("valid_from", "valid_to").distinct(), expected_validity
    )
    assert_same_rows(store.superseded.read().select("row_id", "lte"), [(0, 3.0)])
    assert_same_rows(
        store.counts.read().agg(F.sum("row_count")), [(len(EXAMPLE_ROWS),)]
    )
    assert_same_rows(
        store.metadata.read().select("tabellen_name"), [("coverage_history",)]
    )
    assert store.history.comment().endswith(
        "2024-11-01 00:00:00 from https://funkraster.example"
    )

    files_before = list_stored_files(database)
    assert not historize(coverage_df, store, RUN_AT + timedelta(days=30))
    assert list_stored_files(database) == files_before


def test_new_release_rewrites_only_latest_two_releases(
    spark, database, store, monkeypatch
):
    coverage_df = coverage(spark, EXAMPLE_ROWS)
    historize(coverage_df.filter("change_from < '202404'"), store, RUN_AT)
    oldest_files = store.history.read().filter("change_from = '202310'").inputFiles()

    # Exclude the oldest release from the input to prove that the run does not need it.
    recent_df = coverage_df.filter("change_from > '202310'")
    next_run_at = RUN_AT + timedelta(days=30)
    inject_failure_before(monkeypatch, Table, "replace", store.ledger.name)
    with pytest.raises(Stopped):
        historize(
            recent_df, store, next_run_at, deliveries=list_deliveries(coverage_df)
        )
    processed = historize(
        recent_df, store, next_run_at, deliveries=list_deliveries(coverage_df)
    )

    compare_actions = dict.fromkeys([(10, "202404"), (11, "202404")], "compare")
    assert get_delivery_actions(processed) == {
        **compare_actions,
        (10, "202401"): "relabel",
    }
    assert (
        store.history.read().filter("change_from = '202310'").inputFiles()
        == oldest_files
    )
    assert_same_rows(store.history.read().select(*OUTPUT_COLUMNS), EXAMPLE_ROWS)
    assert store.metadata.read().count() == 2
    assert store.counts.read().count() == store.counts.read().distinct().count()


def test_deliveries_are_processed_in_batches(spark, store, monkeypatch):
    historize(
        coverage(spark, [*EXAMPLE_ROWS[:2], (12, "A", "202310", 1.0)]), store, RUN_AT
    )
    monkeypatch.setattr(job, "DELIVERIES_PER_PASS", 2)
    processed = historize(coverage(spark, EXAMPLE_ROWS), store, RUN_AT)
    assert [len(batch) for batch in processed.passes()] == [2, 2, 2]
    assert get_delivery_actions(processed)[12, "202310"] == "remove"
    assert_same_rows(store.history.read().select(*OUTPUT_COLUMNS), EXAMPLE_ROWS)
    assert not find_pending(coverage(spark, EXAMPLE_ROWS), store)


def test_late_arriving_release_relabels_adjacent_releases(spark, store):
    coverage_df = coverage(spark, EXAMPLE_ROWS)
    historize(coverage_df.filter("change_from <> '202401'"), store, RUN_AT)
    report_df = repair_history(coverage_df, store, RUN_AT).filter(
        "partitioned = 10 AND id IN ('B', 'D')"
    )
    expected = [
        ("B", "202401", None, "changed"),
        ("B", "202404", "changed", "unchanged"),
        ("D", "202404", "unchanged", "new"),
    ]
    assert_same_rows(
        report_df.select("id", "change_from", "old_type", "change_type"), expected
    )
    assert_same_rows(store.history.read().select(*OUTPUT_COLUMNS), EXAMPLE_ROWS)
    assert repair_history(coverage_df, store, RUN_AT).isEmpty()


def test_key_and_compared_columns_are_configurable(spark, store):
    input_df = spark.createDataFrame(
        [
            (1, 1, "202401", "x", 1, 5),
            (2, 1, "202404", "x", 1, 6),
            (3, 1, "202404", "x", 2, 5),
        ],
        "serial long, partitioned long, change_from string, mast string, sector int, power int",
    )
    config = HistoryConfig(
        keys=("mast", "sector"), compared=("power",), order=("serial",)
    )
    historize(input_df, store, RUN_AT, config)
    expected = [(1, "initial"), (2, "changed"), (3, "new")]
    assert_same_rows(store.history.read().select("serial", "change_type"), expected)

    store.history.drop()
    pending_actions = get_delivery_actions(find_pending(input_df, store, config))
    assert pending_actions == {(1, "202401"): "compare", (1, "202404"): "compare"}
    with pytest.raises(ValueError, match="names changed"):
        historize(input_df.withColumn("changed", lit(1)), store, RUN_AT, config)


def test_incremental_runs_match_full_backfill(spark, odd_dir, store, tmp_path_factory):
    all_rows = read_rows(odd_dir, "coverage_rows")
    rng = random.Random(3)
    deliveries = sorted({(row["partitioned"], row["change_from"]) for row in all_rows})
    for sample_size in (4, 16, len(deliveries), 3):
        sampled_deliveries = rng.sample(deliveries, sample_size)
        rows = [
            row
            for row in all_rows
            if (row["partitioned"], row["change_from"]) in sampled_deliveries
        ]
        snapshot_dir = write_tables(
            tmp_path_factory.mktemp("state"), {"coverage_rows": rows[sample_size:]}
        )
        historize(read_coverage(spark, snapshot_dir), store, RUN_AT)
        history_df = format_validity_dates(
            store.history.read().select(*HISTORY_KEY_COLUMNS, *HISTORY_LABEL_COLUMNS)
        )
        assert_matches_sql(history_df, snapshot_dir, HISTORIZE_BACKFILL)


def test_upsert_is_order_independent_and_idempotent(spark, odd_dir, database):
    coverage_df = read_coverage(spark, odd_dir)
    current_table = database.table("current")
    quarantine = database.table("without_id")
    is_newer = col("change_from") > "202301"
    for load_filter in (is_newer, ~is_newer, ~is_newer):
        upsert_load(coverage_df.filter(load_filter), current_table, quarantine)
    assert_matches_sql(current_table.read(), odd_dir, CURRENT_COVERAGE_UPSERT)
    assert_same_rows(quarantine.read(), coverage_df.filter("id IS NULL"))
