"""Test the ingest job's side effects: checkpoint, quarantine, restarts, staging tables and files."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from gridtally.plans.history.job import HistoryStore
from gridtally.plans.ingest import load
from gridtally.plans.ingest.portal import LayoutChangedError
from gridtally.plans.ingest.staging import staged_releases
from gridtally.sources import archives, landing
from gridtally.sources.datasets import read_dataset
from gridtally.sources.files import SharedFolder
from gridtally.sources.tables import Table
from gridtally.sources.web import make_replay_fetcher
from tests.odd_tables import PORTAL_URL, build_listing_page, build_csv_zip, build_zip
from tests.support import (
    Stopped,
    assert_same_rows,
    frame,
    inject_failure_before,
    to_tuples,
)

RUN_AT = datetime(2024, 11, 1)

ARCHIVES = {
    "202407_1_Velmar.zip": build_csv_zip("id,lte\nA,1\nB,1\n"),
    "202407_2_Velmar.zip": build_csv_zip("lte,id,geom\n2,A,x\n"),
    "202410_1_Velmar.zip": build_csv_zip("id,lte\nA,many\n"),
    "202401_1_Brisk.zip": build_csv_zip("id,lte\nC,3\n"),
    "202404_1_Velmar.zip": build_csv_zip("id,lte\nA,9\n"),
}
STATES = [
    {
        "kennung": 1,
        "bundesland": "Velmar",
        "data_format": ".zip",
        "last_upload": "202404",
    },
    {
        "kennung": 2,
        "bundesland": "Brisk",
        "data_format": ".zip",
        "last_upload": "202404",
    },
    {"kennung": 3, "bundesland": "Tervin", "data_format": ".zip", "last_upload": None},
]
EXISTING_ROWS = [
    {"row_id": 50, "partitioned": 1, "change_from": "202404", "id": "A", "lte": 2.0},
    {"row_id": 7, "partitioned": 2, "change_from": "202401", "id": "gone", "lte": 0.0},
]
EXPECTED_ROWS = [
    (1, "202404", "A", 2.0),
    (2, "202401", "C", 3.0),
    (1, "202407", "A", 1.0),
    (1, "202407", "B", 1.0),
    (1, "202407", "A", 2.0),
]


def make_responses_df(spark, bodies):
    rows = (
        {"url": f"{PORTAL_URL}/{name}", "status": 200, "content": body}
        for name, body in bodies.items()
    )
    return frame(spark, "release_archives", rows)


def pages(spark, *responses):
    rows = (
        {
            "fetch_id": fetch_id,
            "url": f"{PORTAL_URL}/",
            "status": status,
            "fetched_at": RUN_AT,
            "html": html,
        }
        for fetch_id, (status, html) in enumerate(responses)
    )
    return frame(spark, "portal_pages", rows)


def no_web(urls):
    assert urls.isEmpty(), "nothing should be requested"
    return make_responses_df(urls.sparkSession, {})


@pytest.fixture
def portal(spark):
    listing_html = build_listing_page(
        *ARCHIVES, "202407_dead_Brisk.zip", "202407_Brisk.zip", "soon_1_Brisk.zip"
    )
    pages_df = pages(
        spark, (200, listing_html), (200, "<p>new design"), (503, listing_html)
    )
    return pages_df, make_replay_fetcher(make_responses_df(spark, ARCHIVES))


@pytest.fixture
def store(spark, database):
    store = load.IngestStore.within(database)
    existing_df = frame(spark, "coverage_rows", EXISTING_ROWS)
    store.initialise(frame(spark, "state_bridge", STATES), existing_df)
    return store


def test_ingest_resumed_after_two_failures_matches_single_run(
    spark, portal, store, monkeypatch
):
    failure_points = {
        "replace_partitions": store.loaded_links,
        "replace": store.checkpoint,
    }
    for method, table in failure_points.items():
        inject_failure_before(monkeypatch, Table, method, table.name)
        with pytest.raises(Stopped):
            load.ingest(*portal, store, RUN_AT)
        assert_same_rows(store.checkpoint.read(), frame(spark, "state_bridge", STATES))
    load.ingest(portal[0], no_web, store, RUN_AT)

    sorted_df = store.coverage.read().orderBy("row_id")
    assert (
        to_tuples(sorted_df.select("partitioned", "change_from", "id", "lte"))
        == EXPECTED_ROWS
    )
    expected_status = [
        (1, "202407", 2, 3, 4),
        (2, "202401", 1, 1, 1),
        (3, None, 0, 0, 0),
    ]
    assert_same_rows(load.get_load_status(store), expected_status)
    expected_verdicts = ["number", "missing", "file_name", "release"]
    assert_same_rows(store.quarantine.read().select("verdict"), zip(expected_verdicts))
    expected_failures = [(1, "layout_changed"), (2, "unreachable")]
    assert_same_rows(
        store.failed_pages.read().select("fetch_id", "verdict"), expected_failures
    )
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("staging-*"))


def test_refresh_interrupted_between_tasks_loads_exactly_once(
    database, portal, store, monkeypatch
):
    history_store = HistoryStore.within(database)
    inject_failure_before(monkeypatch, Table, "widen", history_store.history.name)
    with pytest.raises(Stopped):
        load.refresh(*portal, store, history_store, RUN_AT)
    assert load.refresh(portal[0], no_web, store, history_store, RUN_AT)

    current_df = (
        history_store.history.read().filter("actual").select("id", "lte", "change_type")
    )
    assert_same_rows(current_df, [("A", 2.0, "unchanged"), ("B", 1.0, "new")])
    assert not load.historize_loaded(store, history_store, RUN_AT + timedelta(days=30))


def test_ingest_raises_when_portal_has_no_links(spark, store):
    with pytest.raises(LayoutChangedError):
        load.ingest(pages(spark, (200, "<p>new design")), no_web, store, RUN_AT)
    with pytest.raises(ValueError, match="set up already"):
        store.initialise(frame(spark, "state_bridge", []))


def test_records_do_not_depend_on_block_size(spark, odd_dir):
    def read_with_block_size(block_bytes):
        archives_df = read_dataset(spark, odd_dir, "release_archives")
        records_df = archives.read_records(
            archives_df, block_bytes=block_bytes
        ).checkpoint()
        verdicts_df = archives.archive_verdicts(records_df)
        valid_df = archives.select_archive_records(
            records_df, verdicts_df.filter("verdict = 'ok'")
        )
        sorted_df = valid_df.orderBy("url", *archives.RECORD_POSITION_COLUMNS).select(
            "url", "id", "lte", "nr"
        )
        return sorted(to_tuples(verdicts_df)), to_tuples(sorted_df)

    assert read_with_block_size(1) == read_with_block_size(1 << 20)


def test_staging_overwrites_stale_tables_and_drops_them_on_exit(spark, database):
    stage_table = database.table("stage_velmar_202407")
    stage_table.replace(spark.range(5))
    with staged_releases(make_responses_df(spark, ARCHIVES), database):
        first_url, second_url = (
            f"{PORTAL_URL}/202407_{sheet}_Velmar.zip" for sheet in (1, 2)
        )
        expected = [
            ("A", 1.0, None, first_url),
            ("B", 1.0, None, first_url),
            ("A", 2.0, "x", second_url),
        ]
        assert_same_rows(stage_table.read(), expected)
        assert first_url in stage_table.comment()
    assert [table.name for table in database.find("stage_")] == ["stage_sources"]


def test_download_skips_already_saved_archives(spark, tmp_path):
    responses_df = make_responses_df(spark, ARCHIVES)
    folder = SharedFolder(str(tmp_path))
    first_run_df = landing.download(
        responses_df.union(responses_df), make_replay_fetcher(responses_df), folder
    )
    assert_same_rows(landing.download(responses_df, no_web, folder), first_run_df)
    saved_contents = [
        path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    ]
    assert sorted(saved_contents) == sorted(ARCHIVES.values())


def test_landed_files_are_read_in_place(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    files = {
        "sub/a b%20ä.zip": build_csv_zip("id\nA\nB"),
        "cut.zip": b"PK",
        "notes.txt": b"-",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records_df = archives.read_records(
        landing.read_landed_archives(spark.read, str(tmp_path))
    )
    valid_url, truncated_url, _ = (f"file:{tmp_path}/{name}" for name in files)
    assert_same_rows(
        archives.archive_verdicts(records_df),
        [(valid_url, "ok", 2), (truncated_url, "zip", None)],
    )


def test_failed_save_leaves_no_partial_file(tmp_path):
    class FailingStream:
        def read(self, size):
            raise Stopped

    with pytest.raises(Stopped):
        SharedFolder(str(tmp_path)).save("sub/file.zip", FailingStream())
    assert list(tmp_path.rglob("*")) == [tmp_path / "sub"]


def test_unpack_prevents_path_traversal_and_is_idempotent(spark, tmp_path):
    # Synthetic member names that attempt path traversal (Zip Slip).
    malicious_zip = build_zip(
        ("../../x.csv", "x"), (f"{tmp_path}/y.csv", "y"), ("a\\..\\..\\z.csv", "z")
    )
    folder = SharedFolder(str(tmp_path / "deep" / "out"))
    for _ in range(2):
        members_df = landing.unpack(
            make_responses_df(spark, {"hostile": malicious_zip, "cut": b"PK"}), folder
        )
    assert_same_rows(
        members_df.select("role"), zip(["unsafe", "unsafe", "data", "unreadable"])
    )
    (extracted_file,) = (path for path in tmp_path.rglob("*") if path.is_file())
    assert extracted_file.read_text() == "z" and extracted_file.is_relative_to(
        folder.location
    )
