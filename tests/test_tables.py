"""Test catalog tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col

from gridtally.operators.bounded import create_local_df
from gridtally.plans.coverage.deliveries import count_state_tables
from gridtally.sources.scratch import make_scratch_path, get_shared_root, staging_area
from tests.support import assert_same_rows

EDGE_CASE_PARTITION_VALUES = [
    "",
    "202401",
    "007",
    "a/b=c",
    "it's ${env:HOME} \\ 100%",
    "ä[*]?",
]


def test_failed_replace_preserves_existing_data(spark, database):
    table = database.table("numbers")
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 7).isNull()))
    table.replace(table.read().withColumn("id", col("id") * 2))
    table.append(spark.range(1))
    assert_same_rows(table.read(), [(0,), (0,), (2,), (4,)])


def test_append_resolves_columns_by_name_and_enforces_varchar_length(spark, database):
    table = database.table("short")
    table.create("n int, text varchar(2), rest string")
    table.append(create_local_df(spark, [("ab", 1)], "text string, n int"))
    with pytest.raises(SparkRuntimeException, match="EXCEED_LIMIT_LENGTH"):
        table.append(create_local_df(spark, [("abc",)], "text string"))
    with pytest.raises(ValueError, match="no column other"):
        table.append(create_local_df(spark, [(1,)], "other int"))
    assert_same_rows(table.read(), [(1, "ab", None)])


def test_replace_partitions_handles_edge_case_values(spark, database):
    table = database.table("parts", ["part"])
    for version in (1, 2):
        rows = [(version, value) for value in EDGE_CASE_PARTITION_VALUES]
        written_df = table.replace_partitions(
            create_local_df(spark, rows, "n int, part string")
        )
        assert_same_rows(written_df, rows)
        assert_same_rows(table.read(), rows)
    table.replace_partitions(
        written_df.filter("part = '007'"), covering=zip(EDGE_CASE_PARTITION_VALUES[:-1])
    )
    assert table.partitions() == {("007",), (EDGE_CASE_PARTITION_VALUES[-1],)}


def test_only_replaced_data_is_listed_as_unused(spark, database):
    table = database.table("parts", ["id"])
    written_dfs = [
        table.replace_partitions(spark.range(n).selectExpr("0 a", "id"))
        for n in (1, 2, 1)
    ]
    (unused_dir,) = table.unused_folders()
    assert written_dfs[0].inputFiles()[0].replace("///", "/").startswith(unused_dir)


def test_drop_rejects_managed_table_created_elsewhere(spark, database):
    table = database.table("foreign")
    spark.range(2).write.saveAsTable(table.identifier)
    with pytest.raises(ValueError, match="managed table"):
        table.drop()
    assert table.read().count() == 2


def test_adds_columns_and_sets_table_comment(spark, database):
    table = database.table("wide", ["id"])
    wider_df = spark.range(1, 2).selectExpr("1 a", "2 b", "id")
    table.replace(spark.range(1).selectExpr("0 a", "id"))
    table.widen(wider_df.schema)
    table.replace_partitions(wider_df)
    table.stamp(EDGE_CASE_PARTITION_VALUES[4])
    assert_same_rows(table.read(), [(0, None, 0), (1, 2, 1)])
    assert table.comment() == EDGE_CASE_PARTITION_VALUES[4]


def test_discovers_state_tables_by_name_and_aligns_schemas(spark, database):
    tables = {
        "coverage_1": ("1 row_id", "'A' id", "'202401' change_from"),
        "old_COVERAGE_2": ("'202401' change_from", "2 row_id", "0.5 extra"),
        "coverage_bridge": ("1 kennung",),
        "other": ("3 row_id",),
    }
    for name, columns in tables.items():
        database.table(name).replace(spark.range(2).selectExpr(*columns))
    expected = [
        ("coverage_1", "202401", 2, 1, 1),
        ("old_coverage_2", "202401", 2, 0, 2),
    ]
    assert_same_rows(count_state_tables(database), expected)


def test_scratch_uses_configured_checkpoint_dir(spark):
    assert make_scratch_path(spark, "x").startswith(
        "file:" + spark.conf.get("spark.checkpoint.dir")
    )
    with staging_area(spark) as staging:
        staging_dir = Path(staging.folder.removeprefix("file:"))
        assert staging.write(spark.range(2)).count() == 2 and staging_dir.exists()
    assert not staging_dir.exists()


def test_cluster_without_checkpoint_dir_falls_back_to_warehouse(monkeypatch):
    monkeypatch.setattr("gridtally.sources.scratch._local_default", "/local/disk")
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "hdfs://w"}
    )
    assert get_shared_root(session) == "hdfs://w/gridtally-scratch"
