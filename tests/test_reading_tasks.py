"""Test that scan tasks feeding a wide shuffle have bounded input, since they buffer their rows."""

from itertools import batched

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from gridtally.operators import shapes
from gridtally.plans.history import job
from gridtally.plans.history.job import HistoryStore, historize, repair_history
from gridtally.plans.ingest.load import IngestStore
from gridtally.session import settings_applied
from gridtally.sources.archives import decode_blocks
from tests.support import arrow_table, assert_same_rows, frame
from tests.test_task_sizes import (
    CELLS,
    MAX_ROWS,
    ROWS_PER_TASK,
    RUN_AT,
    make_delivery_rows,
    largest_task,
    get_planned_shuffles,
)

MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(shapes, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def from_file(spark, tmp_path):
    """Round-trip coverage rows through Parquet, adding the scan partition ID as `read_by`."""

    def write_and_read(rows):
        for index, chunk in enumerate(batched(rows, ROWS_PER_TASK)):
            pq.write_table(
                arrow_table("coverage_rows", chunk), tmp_path / f"{index}.parquet"
            )
        return spark.read.parquet(str(tmp_path)).withColumn(
            "read_by", spark_partition_id()
        )

    return write_and_read


def get_max_rows_per_task(df):
    return df.groupBy("read_by").count().agg(F.max("count")).first()[0]


def test_backfill_reads_rows_in_bounded_tasks(spark, database, from_file):
    store = HistoryStore.within(database)
    historize(from_file(make_delivery_rows("202401")), store, RUN_AT)
    assert store.history.read().count() == CELLS
    assert get_max_rows_per_task(store.history.read()) <= MAX_ROWS
    assert spark.conf.get(MIN_PARTITIONS_KEY, None) is None


def test_higher_session_min_partitions_is_preserved(spark):
    with settings_applied(
        spark, {MIN_PARTITIONS_KEY: "5000"}
    ), shapes.bounded_input_splits(spark, CELLS):
        assert spark.conf.get(MIN_PARTITIONS_KEY) == "5000"


def test_append_missing_to_large_quarantine_uses_bounded_tasks(
    spark, database, monkeypatch, capsys
):
    df = spark.range(2 * CELLS).selectExpr(
        "nullif(id, 0) AS key", "nullif(id % 3, 0) AS part"
    )
    table = database.table("quarantine")
    task_sizes = []
    table.replace(df.filter("key IS NULL OR key % 2 = 0"))
    original_append = type(table).append

    def append_spy(self, missing_df):
        missing_df.explain()
        task_sizes.append(largest_task(missing_df))
        original_append(self, missing_df)

    monkeypatch.setattr(type(table), "append", append_spy)
    table.append_missing(df, df.columns)
    assert_same_rows(table.read(), df)
    assert "Broadcast" not in capsys.readouterr().out
    assert max(task_sizes) <= MAX_ROWS


def test_repair_reads_old_and_new_labels_in_bounded_tasks(
    database, from_file, monkeypatch
):
    df = from_file(
        make_delivery_rows("202401", cells=5) + make_delivery_rows("202404")
    ).drop("read_by")
    store = HistoryStore.within(database)
    original_join = job.join_evenly
    task_sizes = []
    historize(df.filter("change_from = '202404'"), store, RUN_AT)

    def join_spy(after_df, before_df, *args):
        task_sizes.extend(map(largest_task, (after_df, before_df)))
        return original_join(after_df, before_df, *args)

    monkeypatch.setattr(job, "join_evenly", join_spy)
    counts_df = (
        repair_history(df, store, RUN_AT).groupBy("old_type", "change_type").count()
    )
    expected = [
        (None, "initial", 5),
        ("initial", "unchanged", 5),
        ("initial", "new", CELLS - 5),
    ]
    assert_same_rows(counts_df, expected)
    assert max(task_sizes) <= MAX_ROWS


def test_existing_rows_are_copied_in_bounded_tasks(spark, database, from_file):
    store = IngestStore.within(database)
    store.initialise(
        frame(spark, "state_bridge", []), from_file(make_delivery_rows("202401"))
    )
    assert store.coverage.read().count() == CELLS
    assert get_max_rows_per_task(store.coverage.read()) <= MAX_ROWS


def test_decompressed_blocks_use_unbuffered_shuffle(spark, capsys):
    # Synthetic blocks from a single archive.
    rows = [
        ("a.zip", 0, block_no, b"id", b"c%d" % block_no, None) for block_no in range(3)
    ]
    ddl = (
        "url string, member_no int, block_no int, header binary, text binary, fault int"
    )
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "600"}):
        blocks_df = decode_blocks(spark.createDataFrame(rows, ddl))
        assert get_planned_shuffles(blocks_df, capsys) == [
            ("url, member_no, block_no", 200)
        ]
        assert_same_rows(blocks_df.select("text"), [("c0",), ("c1",), ("c2",)])
