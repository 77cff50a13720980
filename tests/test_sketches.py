"""Test that sketch estimates stay within their error bounds of the exact results."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from gridtally.operators.bloom import build_bloom_filter, probe_bloom_filter
from gridtally.plans.coverage import overlap
from gridtally.plans.coverage.queries import approx_release_overlap
from gridtally.plans.queue.queries import approx_import_latency
from gridtally.plans.queue.sql import QUEUE_DIFF_REPORT, TIMED_ENTRIES
from gridtally.plans.uploads.activity import find_heavy_hitters
from gridtally.plans.uploads.queries import (
    approx_active_projects,
    approx_heavy_uploaders,
)
from gridtally.plans.uploads.sql import UPLOAD_ROWS
from tests.support import mark_query, run_sql, to_tuples


def run_grouped_sql(data_dir, statement):
    groups = defaultdict(list)
    for key, value in to_tuples(run_sql(data_dir, statement)):
        groups[key].append(value)
    return groups


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


@mark_query(approx_active_projects)
def test_active_projects(result, data_dir):
    exact_sql = f"SELECT ts::DATE, fid FROM ({UPLOAD_ROWS}) WHERE ts IS NOT NULL AND fid IS NOT NULL"
    by_day = run_grouped_sql(data_dir, exact_sql)
    expected = []
    for day, projects in sorted(by_day.items()):
        active_30d = {
            p for other in by_day if 0 <= (day - other).days < 30 for p in by_day[other]
        }
        expected.append(
            (day, len(projects), about(len(set(projects))), about(len(active_30d)))
        )
    assert sorted(to_tuples(result)) == expected


@mark_query(approx_heavy_uploaders)
def test_heavy_uploaders(result, data_dir):
    exact_sql = f"""SELECT source, fid, count(*), (sum(count(*)) OVER (PARTITION BY source))::BIGINT
                FROM ({UPLOAD_ROWS}) WHERE fid IS NOT NULL GROUP BY source, fid"""
    estimates = {row[:2]: row[2:] for row in to_tuples(result)}
    for source, project, row_count, total in to_tuples(run_sql(data_dir, exact_sql)):
        if (source, project) in estimates:
            assert row_count >= 0.004 * total
            assert estimates[source, project] == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )
        else:
            assert row_count < 0.005 * total


def test_heavy_uploaders_with_more_projects_than_counters(spark):
    bucket = col("id") % 1000
    project = (
        when(bucket < 5, -1).when(bucket < 8, -2).otherwise(col("id")).cast("string")
    )
    uploads_df = spark.range(400_000).select(
        lit("np").alias("source"), project.alias("fid")
    )
    assert to_tuples(find_heavy_hitters(uploads_df)) == [
        ("np", "-1", pytest.approx(2000, abs=400), 400_000)
    ]


@mark_query(approx_import_latency)
def test_import_latency(result, data_dir):
    exact_sql = f"""SELECT phase, (epoch_us(imported_at) - epoch_us(upload_time)) // 1000000
                FROM ({TIMED_ENTRIES}) WHERE imported_at >= upload_time"""
    latencies_by_phase = run_grouped_sql(data_dir, exact_sql)
    assert result.count() == len(latencies_by_phase)
    for phase, entry_count, max_latency, *quantiles in to_tuples(result):
        latencies = latencies_by_phase[phase]
        assert (entry_count, max_latency) == (len(latencies), max(latencies))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in latencies
            assert (
                sum(latency < estimate for latency in latencies)
                <= (probability + 0.005) * entry_count
            )
            assert (
                sum(latency <= estimate for latency in latencies)
                >= (probability - 0.005) * entry_count
            )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    bloom = build_bloom_filter(spark.range(60_000), ["id"])
    hits_df = probe_bloom_filter(spark.range(160_000), bloom, ["id"], "hit").filter(
        "hit"
    )
    assert hits_df.filter("id < 60000").count() == 60_000
    assert hits_df.count() - 60_000 < 500
    assert bloom.count() * 8 < 3 * 60_000


@mark_query(approx_release_overlap)
def test_release_overlap(result, data_dir):
    cells_sql = "SELECT change_from, partitioned || ' ' || id FROM coverage_rows WHERE id IS NOT NULL"
    releases = sorted(
        (release, set(ids))
        for release, ids in run_grouped_sql(data_dir, cells_sql).items()
    )
    expected = [
        (
            first,
            second,
            about(len(a)),
            about(len(b)),
            about(len(a | b)),
            about(len(a & b)),
        )
        for (first, a), (second, b) in combinations(releases, 2)
    ]
    assert sorted(to_tuples(result)) == expected


def test_release_overlap_when_cardinality_exceeds_sketch_size(spark):
    def make_release_df(release, start, end):
        return spark.range(start, end).selectExpr(
            "1 partitioned", "id", f"'{release}' change_from"
        )

    df = make_release_df("202401", 0, 200_000).union(
        make_release_df("202404", 150_000, 300_000)
    )
    expected_counts = map(about, (200_000, 150_000, 300_000, 50_000))
    estimates = overlap.estimate_overlaps(overlap.build_release_sketches(df))
    assert to_tuples(estimates) == [("202401", "202404", *expected_counts)]
