"""Task counts must scale with input size so that rows per task stay bounded."""

import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    input_file_name,
    lit,
    nullif,
    spark_partition_id,
)

from gridtally.operators import joins, keyed, shapes
from gridtally.operators.calendar import ReleaseCalendar
from gridtally.operators.snapshots import (
    HistoryConfig,
    get_cell_levels,
    classify_changes,
)
from gridtally.plans.coverage.deliveries import find_border_conflicts
from gridtally.plans.coverage.trends import count_rollout_cohorts
from gridtally.plans.history.job import HistoryStore, historize, repair_history
from gridtally.plans.history.state_tables import SUPERSEDED, historize_tables
from gridtally.plans.ingest.load import IngestStore, historize_loaded
from gridtally.plans.models.rollout import cluster_rollout_trajectories
from gridtally.sources.datasets import read_dataset_stream
from gridtally.streaming import sinks
from gridtally.streaming.releases import alert_on_losses
from tests.support import arrow_table, assert_same_rows, frame, to_tuples

RUN_AT = datetime(2024, 8, 1)
CELLS, ROWS_PER_TASK = 600, 25
# Allow for skew: hash and sampled range partitioning do not distribute rows exactly evenly.
MAX_ROWS = 2 * ROWS_PER_TASK


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(shapes, "ROWS_PER_TASK", ROWS_PER_TASK)


def make_delivery_rows(release, state=1, load=0, cells=CELLS, **measures):
    first_row_id = ((int(release) * 10 + state) * 10 + load) * CELLS
    delivery_key = {"partitioned": state, "change_from": release}
    return [
        {"row_id": first_row_id + n, "id": f"c{n}", **delivery_key, **measures}
        for n in range(cells)
    ]


def coverage(spark, *deliveries):
    return frame(
        spark, "coverage_rows", [row for rows in deliveries for row in rows]
    ).checkpoint()


def largest_task(rows):
    partition_counts = rows.checkpoint().groupBy(spark_partition_id()).count()
    return partition_counts.agg(F.max("count")).first()[0]


def get_max_rows_per_file(table):
    return (
        table.read().groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
    )


def get_planned_shuffles(rows, capsys):
    """Return the columns and partition count of each planned shuffle, last shuffle first."""
    rows.explain()
    matches = re.findall(
        r"Exchange \w+partitioning\((.*), (\d+)\)", capsys.readouterr().out
    )
    return [
        (re.sub(r"#\w+", "", columns), int(num_partitions))
        for columns, num_partitions in matches
    ]


def test_adding_a_measure_relabels_history_in_bounded_tasks(
    spark, database, small_tasks
):
    coverage_df = coverage(
        spark, make_delivery_rows("202401"), make_delivery_rows("202404", nr_sa=1.0)
    )
    store = HistoryStore.within(database)
    historize(coverage_df, store, RUN_AT, HistoryConfig(compared=("lte",)))
    relabelled_df = repair_history(coverage_df, store, RUN_AT)
    change_type_counts = relabelled_df.groupBy("old_type", "change_type").count()
    assert to_tuples(change_type_counts) == [("unchanged", "changed", CELLS)]
    assert (
        max(largest_task(relabelled_df), get_max_rows_per_file(store.history))
        <= MAX_ROWS
    )


def test_salted_join_samples_key_counts_and_joins_all_rows(spark, capsys, monkeypatch):
    monkeypatch.setattr(joins, "pin", lambda hot_keys: hot_keys)
    skewed_df = spark.range(9000).withColumn("key", greatest(col("id") - 6000, lit(0)))
    lookup_df = spark.range(0, 3000, 7).toDF("key")
    joined_df = joins.join_salted(skewed_df, lookup_df, ["key"], rows_per_salt=1000)
    joined_df.explain()
    assert "Sample" in capsys.readouterr().out
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))


def test_state_tables_are_historized_in_bounded_tasks(
    spark, database, small_tasks, monkeypatch
):
    table = database.table("coverage_1")
    task_sizes = []
    table.replace(
        coverage(
            spark, make_delivery_rows("202401"), make_delivery_rows("202401", load=1)
        )
    )
    append_missing = type(table).append_missing

    def spy_append_missing(self, rows, keys):
        task_sizes.append(largest_task(rows))
        append_missing(self, rows, keys)

    monkeypatch.setattr(type(table), "append_missing", spy_append_missing)
    historize_tables(database, RUN_AT)
    assert table.read().count() == database.table(SUPERSEDED).read().count() == CELLS
    assert max(task_sizes) <= MAX_ROWS


def test_loaded_rows_are_historized_in_bounded_tasks(spark, database, small_tasks):
    ingest_store = IngestStore.within(database)
    history_store = HistoryStore.within(database)
    ingest_store.initialise(
        frame(spark, "state_bridge", []), coverage(spark, make_delivery_rows("202401"))
    )
    historize_loaded(ingest_store, history_store, RUN_AT)
    assert history_store.history.read().count() == CELLS
    assert get_max_rows_per_file(history_store.history) <= MAX_ROWS


def test_new_release_is_historized_in_bounded_tasks(spark, database, small_tasks):
    coverage_df = coverage(
        spark, make_delivery_rows("202401", cells=5), make_delivery_rows("202404")
    )
    store = HistoryStore.within(database)
    historize(coverage_df.filter("change_from = '202401'"), store, RUN_AT)
    historize(coverage_df, store, RUN_AT)
    assert store.history.read().filter("actual").count() == CELLS
    assert get_max_rows_per_file(store.history) <= MAX_ROWS


@pytest.mark.parametrize("row_count", [30_000_000, 200_000_000])
def test_backfill_sorts_at_most_500k_rows_per_task(spark, capsys, row_count):
    df = coverage(spark, make_delivery_rows("202401"))
    [(_, num_partitions)] = get_planned_shuffles(
        classify_changes(df, ReleaseCalendar.of(df), row_count=row_count), capsys
    )
    assert row_count / num_partitions <= 500_000


def test_join_evenly_keeps_unmatched_rows_in_bounded_tasks(spark, small_tasks):
    current_df = spark.range(CELLS).select(nullif("id", lit(0)).alias("row_id"))
    previous_df = spark.range(0, 2 * CELLS, 2).selectExpr(
        "id AS row_id", "'new' AS old_type"
    )
    joined_df = joins.join_evenly(current_df, previous_df, ["row_id"], "left", CELLS)
    assert_same_rows(joined_df, current_df.join(previous_df, "row_id", "left"))
    assert largest_task(joined_df) <= MAX_ROWS


def test_late_release_is_backfilled_in_bounded_tasks(spark, database, small_tasks):
    coverage_df = coverage(
        spark, make_delivery_rows("202401"), make_delivery_rows("202404", cells=5)
    )
    store = HistoryStore.within(database)
    historize(coverage_df.filter("change_from = '202404'"), store, RUN_AT)
    repaired_df = repair_history(coverage_df, store, RUN_AT)
    assert repaired_df.count() == CELLS + 5
    assert (
        max(largest_task(repaired_df), get_max_rows_per_file(store.history)) <= MAX_ROWS
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_updated_state_is_shuffled_once(
    spark, database, capsys, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sinks, "_KEYS_PUSHED_DOWN", 0)
    target = sinks.StreamTarget(database, "unused")
    state = target.folded_state("state", ["key"], lambda rows: rows.distinct())
    input_df = spark.range(6).select(nullif(col("id") % 4, lit(0)).alias("key"), "id")
    state.update_by_key(input_df.filter("id < 4"), 0)
    updated_df = state.update_by_key(input_df.filter("id >= 4"), 1)
    assert [
        columns
        for columns, _ in get_planned_shuffles(
            updated_df.groupBy("key").count(), capsys
        )
    ] == ["key"]
    assert_same_rows(updated_df, [(None, 0), (None, 4), (1, 1), (1, 5)])


def test_batch_too_large_to_broadcast_retracts_alerts(
    spark, database, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    target = sinks.StreamTarget(database, str(tmp_path / "progress"))
    input_dir = tmp_path / "rows"
    input_dir.mkdir()
    loss_rows = make_delivery_rows("202401", cells=3, lte=2.0) + make_delivery_rows(
        "202404", cells=3
    )
    for batch_index, rows in enumerate(
        [loss_rows, make_delivery_rows("202404", load=1, cells=2, lte=1.0)]
    ):
        pq.write_table(
            arrow_table("coverage_rows", rows), input_dir / f"{batch_index}.parquet"
        )
        stream_df = read_dataset_stream(spark, str(input_dir), "coverage_rows")
        alert_on_losses(stream_df, target).awaitTermination()
    assert to_tuples(database.table("coverage_losses").read()) == [
        (1, "c2", "202404", "lte", "202401", 2.0)
    ]


def test_rollout_trajectories_are_built_in_bounded_tasks(spark, small_tasks):
    coverage_df = coverage(
        spark,
        make_delivery_rows("202401"),
        make_delivery_rows("202404", cells=100, nr=2.0),
    )
    clusters_df = cluster_rollout_trajectories(coverage_df)
    assert_same_rows(
        clusters_df.groupBy("path_sum").count(), [(0, CELLS - 100), (2, 100)]
    )
    assert largest_task(clusters_df) <= MAX_ROWS


def test_hot_cell_levels_are_pre_aggregated_before_shuffle(spark, capsys, monkeypatch):
    monkeypatch.setattr(keyed, "HOT_KEY_ROWS", 100)
    hot_key_rows = [
        {**row, "id": "hot", "nr": float(n)}
        for n, row in enumerate(make_delivery_rows("202401"))
    ]
    levels_df = get_cell_levels(
        coverage(spark, hot_key_rows, make_delivery_rows("202404", cells=1)), ["nr"]
    )
    assert (
        get_planned_shuffles(levels_df, capsys)[-1][0] == "partitioned, id, change_from"
    )
    assert_same_rows(levels_df.select("id", "nr"), [("hot", CELLS - 1.0), ("c0", 0.0)])


def test_cohorts_shuffle_cells_once_into_bounded_tasks(spark, capsys, small_tasks):
    cohorts_df = count_rollout_cohorts(
        coverage(
            spark,
            make_delivery_rows("202401", lte=1.0),
            make_delivery_rows("202404", nr=1.0),
        )
    )
    assert get_planned_shuffles(cohorts_df, capsys)[1:] == [
        ("partitioned, id", 2 * CELLS // ROWS_PER_TASK)
    ]
    assert to_tuples(cohorts_df) == [(1, "202401", "202404", CELLS, 3)]


def test_border_conflicts_shuffle_cells_once_into_bounded_tasks(
    spark, capsys, small_tasks
):
    conflicts_df = find_border_conflicts(
        coverage(
            spark, make_delivery_rows("202401"), make_delivery_rows("202401", 2, nr=1.0)
        )
    )
    assert get_planned_shuffles(conflicts_df, capsys) == [
        ("id, change_from", 2 * CELLS // ROWS_PER_TASK)
    ]
    assert_same_rows(
        conflicts_df, [(f"c{n}", "202401", 2, 1, 2, "nr") for n in range(CELLS)]
    )


def test_coverage_table_is_written_in_bounded_tasks(spark, database, small_tasks):
    store = IngestStore.within(database)
    store.initialise(
        frame(spark, "state_bridge", []), coverage(spark, make_delivery_rows("202401"))
    )
    assert store.coverage.read().count() == CELLS
    assert get_max_rows_per_file(store.coverage) <= MAX_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_is_joined_in_bounded_tasks(
    spark, small_tasks, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 400)
    input_df = (
        spark.range(CELLS).select(nullif("id", lit(0)).alias("key"), "id").coalesce(1)
    )
    lookup_df = spark.range(0, CELLS, 3).selectExpr("id AS key", "-id AS found")
    joined_df = joins.join_lookup(input_df, lookup_df, ["key"], how, broadcast_bytes=0)
    assert_same_rows(joined_df, input_df.join(lookup_df, "key", how))
    assert largest_task(joined_df) <= MAX_ROWS


def test_new_release_relabels_previous_release_in_bounded_tasks(
    spark, database, monkeypatch
):
    coverage_df = coverage(
        spark, make_delivery_rows("202401"), make_delivery_rows("202404", cells=5)
    )
    store = HistoryStore.within(database)
    historize(coverage_df.filter("change_from = '202401'"), store, RUN_AT)
    monkeypatch.setattr(shapes, "ROWS_PER_TASK", ROWS_PER_TASK)
    historize(coverage_df, store, RUN_AT)
    assert (
        store.history.read().filter("NOT actual AND change_to = '202401'").count()
        == CELLS
    )
    assert get_max_rows_per_file(store.history) <= MAX_ROWS


def test_many_superseded_rows_are_found_in_bounded_tasks(
    spark, database, small_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    store = HistoryStore.within(database)
    task_sizes = []
    append_missing = type(store.superseded).append_missing

    def spy_append_missing(self, rows, keys):
        task_sizes.append(largest_task(rows))
        append_missing(self, rows, keys)

    monkeypatch.setattr(type(store.superseded), "append_missing", spy_append_missing)
    first_load = make_delivery_rows("202401")
    historize(
        coverage(spark, first_load, make_delivery_rows("202401", load=1)), store, RUN_AT
    )
    assert_same_rows(
        store.superseded.read().select("row_id"),
        [(row["row_id"],) for row in first_load],
    )
    assert max(task_sizes) <= MAX_ROWS


def test_withdrawn_release_reopens_previous_release_in_bounded_tasks(
    spark, database, monkeypatch
):
    coverage_df = coverage(
        spark, make_delivery_rows("202401"), make_delivery_rows("202404", cells=5)
    )
    store = HistoryStore.within(database)
    historize(coverage_df, store, RUN_AT)
    monkeypatch.setattr(shapes, "ROWS_PER_TASK", ROWS_PER_TASK)
    historize(coverage_df.filter("change_from = '202401'"), store, RUN_AT)
    label_counts = (
        store.history.read().groupBy("change_from", "change_to", "actual").count()
    )
    assert to_tuples(label_counts) == [("202401", "999999", True, CELLS)]
    assert get_max_rows_per_file(store.history) <= MAX_ROWS


def test_late_release_closes_previous_release_in_bounded_tasks(
    spark, database, monkeypatch
):
    later_deliveries = (
        make_delivery_rows(release, cells=5) for release in ("202404", "202407")
    )
    coverage_df = coverage(spark, make_delivery_rows("202401"), *later_deliveries)
    store = HistoryStore.within(database)
    historize(coverage_df.filter("change_from <> '202404'"), store, RUN_AT)
    monkeypatch.setattr(shapes, "ROWS_PER_TASK", ROWS_PER_TASK)
    assert repair_history(coverage_df, store, RUN_AT).count() == 10
    assert store.history.read().filter("valid_to = DATE '2024-03-31'").count() == CELLS
    assert get_max_rows_per_file(store.history) <= MAX_ROWS
