"""Test the streaming jobs with late data, restarts and replayed micro-batches."""

from datetime import datetime, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridtally.operators.bounded import create_local_df
from gridtally.plans.uploads.report import union_uploads
from gridtally.sources.archives import read_records
from gridtally.sources.datasets import read_dataset_stream
from gridtally.sources.landing import read_landed_archives
from gridtally.sources.tables import Table
from gridtally.streaming import releases, uploads
from gridtally.streaming.sinks import StreamTarget
from tests.odd_tables import PORTAL_URL, build_listing_page, build_csv_zip
from tests.support import Stopped, arrow_table, assert_same_rows, frame, to_tuples
from tests.test_history_job import list_stored_files

START_TIME = datetime(2025, 10, 1, 8)


class FailAfterWrite(StreamTarget):
    """Fails after a batch is written but before it is committed, so that a restart replays it."""

    def start(self, name, stream, handler, output_mode="append"):
        def handle_and_fail(batch_df, number):
            handler(batch_df, number)
            raise Stopped

        return super().start(name, stream, handle_and_fail, output_mode)


@pytest.fixture
def run(spark, database, tmp_path):
    """Write each batch to the source folder and restart the job; the last batch is replayed."""

    def run_batches(job, name, *batches):
        source_dir = tmp_path / name
        target_args = (database, str(tmp_path / "progress"))
        source_dir.mkdir(exist_ok=True)
        stream = read_dataset_stream(spark, str(source_dir), name)
        stream = union_uploads({"np": stream}) if name == "np_uploads" else stream
        for batch in batches or [None]:
            if batch:
                pq.write_table(
                    arrow_table(name, batch), source_dir / f"{uuid4().hex}.parquet"
                )
            if batch and batch is batches[-1]:
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    job(stream, FailAfterWrite(*target_args)).awaitTermination()
            job(stream, StreamTarget(*target_args)).awaitTermination()

    return run_batches


def at(minutes):
    return START_TIME + timedelta(minutes=minutes)


def make_feature(minutes, project_id="7", version=None, layer="a", number=1):
    properties = {"fod_id": project_id, "version": version, "layer": layer}
    timestamp = None if minutes is None else at(minutes)
    return {"feature_id": number, "properties": properties, "timestamp": timestamp}


def test_state_is_compacted_and_survives_replays(spark, database, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    state = StreamTarget(database, str(tmp_path), state_span=2).folded_state(
        "state", ["key"], sum_by_key
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        keys = ["every batch", "first and last" if batch_id in (0, 4) else None]
        state_df = state.update(
            create_local_df(spark, zip(keys, [1, 1]), "key string, n long"), batch_id
        )
    assert_same_rows(sum_by_key(state_df), [("every batch", 5), ("first and last", 2)])
    assert state.log.table.partitions() == {("-4",), ("4",)}
    assert state.log.of_batch(-4).count() == 3


def test_compacted_state_is_not_rewritten_and_is_sorted_by_key_hash(
    spark, database, tmp_path
):
    target = StreamTarget(database, str(tmp_path), state_span=2)
    state = target.folded_state("state", ["id"], lambda df: df.distinct())
    for batch_id in range(7):
        state.update(spark.range(3 if batch_id else 500), batch_id)
        if batch_id == 4:
            compacted_files = set(state.log.of_batch(-4).inputFiles())
    files = set(state.log.whole().inputFiles())
    assert compacted_files and compacted_files < files
    for file in files:
        hashes = (
            pq.ParquetFile(file.removeprefix("file://")).read()["key_hash"].to_pylist()
        )
        assert hashes == sorted(hashes)


def test_small_upserts_are_idempotent_and_do_not_rewrite_large_files(
    spark, database, tmp_path
):
    keyed_table = StreamTarget(database, str(tmp_path)).keyed_table(
        "keyed", "id long, n int", ["id"]
    )
    keyed_table.upsert(spark.range(100).selectExpr("id", "0 AS n"), 0)
    large_files = set(keyed_table.changes.table.read().inputFiles())
    for batch_id in (1, 2, 2, 3):
        affected_keys = spark.range(batch_id, batch_id + 2)
        keyed_table.upsert(
            spark.range(batch_id, batch_id + 1).selectExpr("id", "1 AS n"),
            batch_id,
            affected_keys,
        )
    assert large_files < set(keyed_table.changes.table.read().inputFiles())
    assert keyed_table.changes.table.partitions() == {("0",), ("3",)}
    expected = [(key, int(key in (1, 2, 3))) for key in range(100) if key != 4]
    assert_same_rows(database.table("keyed").read(), expected)


def test_log_compaction_recovers_from_failure_during_merge(
    spark, database, tmp_path, monkeypatch
):
    log = StreamTarget(database, str(tmp_path)).batch_log("log", "odd")
    original_alter = Table._alter

    def fail_on_drop(table, clause):
        if clause.startswith("DROP"):
            raise Stopped
        original_alter(table, clause)

    for batch_id in range(5):
        if batch_id == 4:
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                patch.setattr(Table, "_alter", fail_on_drop)
                log.compact(batch_id, span=2)
        log.compact(batch_id, span=2)
        log.add(
            create_local_df(spark, [(batch_id, batch_id % 2)], "n int, odd int"),
            batch_id,
        )
    assert_same_rows(log.whole().select("n"), zip(range(5)))
    assert log.table.partitions() == {("-4", "0"), ("-4", "1"), ("4", "0")}


def test_hourly_counts_include_late_and_resent_rows(run, database):
    first = [make_feature(0), make_feature(60), make_feature(None)]
    run(
        uploads.count_hourly,
        "np_uploads",
        first,
        [make_feature(0), make_feature(59, None, number=2)],
    )
    expected = [("np", at(0), 3, 2, 1, at(59)), ("np", at(60), 1, 1, 1, at(60))]
    assert_same_rows(database.table("hourly_uploads").read(), expected)


def test_late_row_merges_two_sessions(run, database):
    first = [
        make_feature(0),
        make_feature(60, layer="b"),
        make_feature(90.1),
        make_feature(5, "8"),
        make_feature(5, None),
    ]
    run(uploads.track_sessions, "np_uploads", first, [make_feature(30, layer=None)])
    expected = [
        ("7", None, at(0), at(60), 3, 2),
        ("7", None, at(90.1), at(90.1), 1, 1),
        ("8", None, at(5), at(5), 1, 1),
    ]
    assert_same_rows(database.table("upload_sessions").read(), expected)


def test_late_snapshot_does_not_overwrite_higher_fid(run, database):
    first = [
        {"fod_id": 1, "fid": 5},
        {"fod_id": 2, "fid": 5},
        {"fod_id": 3, "fid": 1},
        {"fid": 9},
    ]
    second = [{"fod_id": 1, "fid": 4}, {"fod_id": 2, "fid": None}]
    run(uploads.track_latest_snapshots, "project_snapshots", first, second)
    latest_df = (
        database.table("latest_snapshots").read().select("fod_id", "fid", "snapshots")
    )
    assert_same_rows(latest_df, [(1, 5, 2), (2, None, 2), (3, 1, 1)])


def test_each_link_is_emitted_once(run, database):
    def make_fetch(number, minutes, *hrefs):
        page = {"url": PORTAL_URL, "status": 200, "html": build_listing_page(*hrefs)}
        return {**page, "fetch_id": number, "fetched_at": at(minutes)}

    run(
        releases.watch_links,
        "portal_pages",
        [make_fetch(1, 9, "a", "a")],
        [make_fetch(2, 0, "a", "b")],
    )
    url_a = f"{PORTAL_URL}/a"
    url_b = f"{PORTAL_URL}/b"
    sightings_df = database.table("link_sightings").read()
    assert_same_rows(
        sightings_df, [(url_a, at(0), at(9), 2, 2), (url_b, at(0), at(0), 2, 1)]
    )
    assert_same_rows(database.table("download_list").read(), [(url_a, 0), (url_b, 1)])


def test_correction_retracts_alert(run, database):
    def make_row(row_id, cell, release, lte):
        return {
            "row_id": row_id,
            "partitioned": 1,
            "id": cell,
            "change_from": release,
            "lte": lte,
        }

    first = [make_row(1, "A", "202401", 2.0), make_row(2, "A", "202407", 0.5)]
    first += [make_row(3, "B", "202401", 1.5), make_row(9, "B", "202407", None)]
    second = [
        make_row(5, "A", "202407", 1.0),
        make_row(6, "B", "202404", 0.6),
        make_row(7, "B", "202407", 3.0),
    ]
    run(releases.alert_on_losses, "coverage_rows", first, second)
    alerts_df = database.table("coverage_losses").read()
    assert_same_rows(alerts_df, [(1, "B", "202407", "lte", "202404", 0.6)])


def test_streams_new_zip_files_from_landing_folder(spark, database, tmp_path):
    (tmp_path / "in").mkdir()
    target = StreamTarget(database, str(tmp_path / "progress"))
    batches = []

    def collect_batch(batch_df, _):
        batches.append(
            to_tuples(read_records(batch_df).filter("is_record").select("id"))
        )

    for cell in "AB":
        (tmp_path / "in" / f"{cell}.zip").write_bytes(build_csv_zip(f"id\n{cell}"))
        stream = read_landed_archives(spark.readStream, str(tmp_path / "in"))
        target.start("landed", stream, collect_batch).awaitTermination()
    assert batches == [[("A",)], [("B",)]]


def test_late_archive_repairs_history(spark, run, database):
    state = {"kennung": 1, "bundesland": "V", "data_format": ".zip"}

    def start_job(stream, target):
        return releases.historize_archive_stream(
            stream, frame(spark, "state_bridge", [state]), target
        )

    def make_archive(name, records):
        return {
            "url": f"{name}.zip",
            "status": 200,
            "content": build_csv_zip(f"id,lte\n{records}"),
        }

    first = [make_archive("202401_1_V", "A,1\n,1"), make_archive("202407_2_V", "A,1")]
    first.append(make_archive("undated_1_V", "A,1"))
    second = [
        make_archive("202404_1_V", "A,2"),
        make_archive("202407_1_V", "A,2"),
        make_archive("202407_1_W", ""),
    ]
    run(start_job, "release_archives", first, second)

    history_df = (
        database.table("archive_history")
        .read()
        .select("change_from", "lte", "change_to")
    )
    expected = [
        ("202401", 1.0, "202401"),
        ("202404", 2.0, "202404"),
        ("202407", 1.0, "999999"),
    ]
    assert_same_rows(history_df, expected)
    rejected_df = database.table("rejected_archives").read().select("verdict")
    assert_same_rows(rejected_df, zip(["release", "state"]))
    assert database.table("records_without_id").read().count() == 1

    files = list_stored_files(database)
    run(start_job, "release_archives")
    assert list_stored_files(database) == files
