"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql.functions import col, when

from gridtally.cli import discover_queries
from gridtally.operators import keyed
from gridtally.operators.calendar import ReleaseCalendar, is_in_deliveries
from gridtally.operators.snapshots import (
    pair_consecutive_releases,
    classify_changes,
    label,
)
from gridtally.plans.history.queries import read_coverage
from gridtally.sources.archives import read_records
from gridtally.sources.datasets import read_dataset
from tests.support import assert_same_rows

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "python_steps"),
    [
        ("upload_summary", 0),
        ("queue_diff_report", 0),
        ("delivery_gaps", 0),
        ("approx_release_overlap", 0),
        ("extract_download_links", 1),
        ("match_release_links", 1),
        ("infer_archive_schemas", 1),
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_repeated_udfs(
    spark, small_dir, explain, name, python_steps
):
    plan = explain(discover_queries()[name](spark, small_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == python_steps


def test_lookback_filter_is_pushed_down_to_three_scans(spark, small_dir, explain):
    plan = explain(discover_queries()["upload_summary"](spark, small_dir), "formatted")
    assert plan.count("GreaterThanOrEqual(timestamp,2025-09-09T12:00") == 3
    assert "feature_id" not in plan


def test_releases_are_compared_with_one_shuffle_and_one_sort(spark, small_dir, explain):
    df = read_coverage(spark, small_dir)
    calendar = ReleaseCalendar.of(df)
    history_df = label(classify_changes(df, calendar, row_count=10**9), calendar)
    for result_df in (
        history_df,
        classify_changes(df, calendar),
        pair_consecutive_releases(df, calendar),
    ):
        plan_nodes = re.findall(
            r"\b(?:Window|Sort|Exchange|FileScan)\b", explain(result_df)
        )
        assert plan_nodes == ["Window", "Window", "Sort", "Exchange", "FileScan"]


def test_hot_key_is_preaggregated_before_shuffle(
    spark, small_dir, explain, monkeypatch
):
    hot_key = {"partitioned": 1, "id": "hot", "change_from": "202401"}
    is_hot = col("row_id") % 3 == 0
    df = read_coverage(spark, small_dir).withColumns(
        {
            name: when(is_hot, value).otherwise(col(name))
            for name, value in hot_key.items()
        }
    )
    calendar = ReleaseCalendar.of(df)
    baseline_df = classify_changes(df, calendar)
    monkeypatch.setattr(keyed, "HOT_KEY_ROWS", 100)
    preaggregated_df = classify_changes(df, calendar)
    assert re.search(
        r"(?s)Window.*Exchange.*Union.*partial_count", explain(preaggregated_df)
    )
    assert_same_rows(preaggregated_df, baseline_df)


def test_delivery_filter_prunes_partitions(spark, odd_dir, database):
    table = database.table("rows", ["change_from", "partitioned"])
    table.replace(read_coverage(spark, odd_dir))
    assert (
        len(
            table.read().filter(is_in_deliveries([(1, "202401"), (2, "")])).inputFiles()
        )
        == 2
    )


def test_record_parser_codegen_stays_below_jit_limit(spark, small_dir, explain):
    records_df = read_records(read_dataset(spark, small_dir, "release_archives"))
    records_df.collect()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(records_df, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
