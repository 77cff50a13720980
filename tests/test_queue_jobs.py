"""Test which rows the queue jobs append, quarantine and leave unchanged."""

from dataclasses import replace
from datetime import datetime

import pytest

from gridtally.plans.queue import queries, sql, upkeep
from gridtally.plans.uploads.queries import RUN_AT, read_snapshots, read_uploads
from gridtally.plans.uploads.report import REPORT_COLUMNS, build_report, union_uploads
from gridtally.sources.tables import Table
from tests.support import (
    assert_same_rows,
    frame,
)

EXISTING_ENTRIES = [
    {"gid": 4, "fod_id": 7, "vs": "101", "uploaded": "02.10.2025, 09:30:05"},
    {"gid": 10, "fod_id": 99, "vs": "121", "uploaded": "01.01.2025, 00:00:00"},
]


def make_feature(project_id, version, layer, timestamp):
    properties = {"fod_id": project_id, "version": version, "layer": layer}
    return {
        "feature_id": 1,
        "properties": properties,
        "timestamp": datetime.fromisoformat(timestamp),
    }


EXAMPLE_UPLOADS = {
    "np": [
        make_feature("7", "101", "a", "2025-10-01 08:00:00"),
        make_feature("7", "101", "a", "2025-10-02 09:30:05"),
        make_feature("7", "101", "b", "2025-09-09 12:00:00"),
        make_feature("7", "101", "c", "2025-09-09 11:59:59"),
        make_feature("8", "531", "a", "2025-10-01 08:00:00"),
        make_feature("8", None, "a", "2025-10-01 08:00:00"),
        make_feature("8.0", "1", "a", "2025-10-01 08:00:00"),
    ],
    "ads": [
        {"fod_id": 1_000_000, "np_version": "5", "created_at": datetime(2024, 1, 5)},
        {"fod_id": 13, "np_version": "1" * 31, "created_at": datetime(2024, 1, 6)},
        {"fod_id": 11, "np_version": "101"},
    ],
    "mitt": [make_feature("9", "121", None, "2025-10-03 10:00:00")],
    "vn": [
        make_feature("7", "531", "a", "2025-10-04 11:00:00"),
        make_feature("12", "191", "a", "2025-10-06 13:00:00"),
    ],
}
EXAMPLE_SNAPSHOTS = [
    {"fid": 1, "fod_id": 7, "technology": "FTTB", "call": "1"},
    {"fid": 2, "fod_id": 7, "technology": "Vectoring, FTTC", "call": "NULL"},
    {"fid": 3, "fod_id": 12, "technology": "ftth/FTTB", "call": "6"},
]


@pytest.fixture
def example(spark):
    upload_dfs = {
        s: frame(spark, f"{s}_uploads", rows) for s, rows in EXAMPLE_UPLOADS.items()
    }
    return union_uploads(upload_dfs), frame(
        spark, "project_snapshots", EXAMPLE_SNAPSHOTS
    )


def test_builds_report_from_example_data(example):
    columns = ("fod_id", "vs", "vdsl", "ftth", "phase", "call", "lyrcount")
    expected = [
        (7, "101", "VDSL", None, "1 Antragstellung", "0.unbekannt", 2),
        (7, "531", "VDSL", None, "4 Verwendungsnachweis", "0.unbekannt", 1),
        (9, "121", None, "FTTH/B", "3 Zwischennachweis", "0.unbekannt", 0),
        (12, "191", None, "FTTH", None, "6", 1),
        (13, "1" * 31, None, "FTTH/B", "2 Planung", "0.unbekannt", 1),
        (1_000_000, "5", None, "FTTH", "1 Antragstellung", "0.unbekannt", 1),
    ]
    assert_same_rows(build_report(*example, RUN_AT).select(*columns), expected)


def test_maintenance_is_lossless_and_idempotent(spark, odd_dir, database):
    queue, removed, rejected = map(database.table, ("queue", "removed", "refused"))
    queue.replace(queries.read_queue(spark, odd_dir))

    def run_cleanup():
        upkeep.compact(queue, removed)
        upkeep.mark_deleted(queue, read_uploads(spark, odd_dir))

    def run_refresh():
        upkeep.refresh_details(queue, read_snapshots(spark, odd_dir), rejected)

    for job in (run_cleanup, run_refresh):
        job()
        files = queue.read().inputFiles()
        job()
        assert queue.read().inputFiles() == files

    unchanged_columns = ["gid", "fod_id", "lyrcount", "geonode", "imported_at"]
    combined_df = queue.read().unionByName(removed.read()).select(unchanged_columns)
    assert_same_rows(
        combined_df, queries.read_queue(spark, odd_dir).select(unchanged_columns)
    )
    assert (
        rejected.read().count() == rejected.read().select("gid").distinct().count() > 0
    )
