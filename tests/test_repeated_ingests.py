"""Test incremental ingests, alternative separators, landing folders and typed staging tables."""

from datetime import timedelta

import pytest

from gridtally.plans.ingest import load, portal, queries
from gridtally.plans.ingest.typed_staging import typed_tables
from gridtally.schemas import MEASURES
from gridtally.sources import archives
from gridtally.sources.web import make_replay_fetcher
from tests import plain_ingest as plain
from tests.odd_tables import PORTAL_URL, build_listing_page, build_csv_zip, build_zip
from tests.support import assert_same_rows, frame, mark_query, read_rows, to_tuples
from tests.test_ingest_job import (
    EXISTING_ROWS,
    RUN_AT,
    STATES,
    no_web,
    pages,
    make_responses_df,
)


@pytest.fixture
def store(spark, database):
    store = load.IngestStore.within(database)
    existing_df = frame(spark, "coverage_rows", EXISTING_ROWS)
    store.initialise(frame(spark, "state_bridge", STATES), existing_df)
    return store


def offer(spark, bodies):
    return pages(spark, (200, build_listing_page(*bodies))), make_replay_fetcher(
        make_responses_df(spark, bodies)
    )


@mark_query(queries.release_ingest_next_month)
def test_three_monthly_runs_match_single_run(result, data_dir):
    loads = plain.loads(data_dir)
    reports = sorted(result.collect())
    rows = plain.build_expected_coverage(read_rows(data_dir, "coverage_rows"), loads)
    for state in read_rows(data_dir, "state_bridge"):
        key = state["kennung"]
        state_loads = [
            (release, len(records))
            for state_id, release, _, records in loads
            if state_id == key
        ]
        runs = [report for report in reports if report.kennung == key]
        assert [run.run_no for run in runs] == [1, 2, 3]
        assert sum(run.links_loaded for run in runs) == len(state_loads)
        assert sum(run.rows_loaded for run in runs) == sum(
            count for _, count in state_loads
        )
        assert runs[-1].last_upload == max(
            dict(state_loads), default=state["last_upload"]
        )
        assert runs[-1].total_rows == sum(row["partitioned"] == key for row in rows)


@mark_query(queries.release_ingest_separators)
def test_extra_separator_does_not_affect_comma_separated_archives(result, data_dir):
    expected = [
        (state, release, link, True, *(record[name] for name in ("id", *MEASURES)), ",")
        for state, release, link, records in plain.loads(data_dir)
        for record in records
    ]
    assert_same_rows(result.filter("separator = ','"), expected)


def test_loads_late_archives_once_and_retains_delisted_ones(spark, store):
    first = {
        "202401_1_Brisk.zip": build_csv_zip("id\nA"),
        "202407_1_Brisk.zip": build_csv_zip("id\nB"),
    }
    second = {
        "202401_2_Brisk.zip": build_csv_zip("id\nC"),
        "202407_1_Brisk.zip": build_csv_zip("id\nagain"),
    }
    load.ingest(*offer(spark, first), store, RUN_AT)
    load.ingest(*offer(spark, second), store, RUN_AT + timedelta(days=30))
    load.ingest(offer(spark, second)[0], no_web, store, RUN_AT + timedelta(days=60))
    df = store.coverage.read().filter("partitioned = 2").orderBy("row_id")
    assert to_tuples(df.select("id")) == [("A",), ("B",), ("C",)]
    assert (2, "202407", 3, 3, 3) in to_tuples(load.get_load_status(store))


def test_archive_uses_first_separator_that_passes_validation(spark, store):
    csv_texts = [
        "id,lte\na;b,1",
        'id;lte\n"c;"d,e;2',
        "id\nf,g",
        "id\nh",
        "id;lte\ni;1,5",
    ]
    bodies = {
        f"202407_{n}_Tervin.zip": build_csv_zip(text)
        for n, text in enumerate(csv_texts)
    }
    load.ingest(*offer(spark, bodies), store, RUN_AT, separators=",;")
    df = (
        store.coverage.read()
        .filter("partitioned = 3")
        .select("id", "lte", "_separator")
    )
    expected = [
        ("a;b", 1.0, ","),
        ("c;d,e", 2.0, ";"),
        ("f,g", None, ";"),
        ("h", None, ","),
    ]
    assert_same_rows(df, expected)


def test_schema_evolution_accepts_1001_new_columns(spark, store):
    header = ",".join(f"c{index}" for index in range(1001))
    bodies = {"202407_1_Tervin.zip": build_csv_zip(f"{header}\n{header}")}
    load.ingest(*offer(spark, bodies), store, RUN_AT, accept_new_columns=True)
    assert to_tuples(store.coverage.read().select("c1000").dropna()) == [("c1000",)]


def test_matches_links_against_thousands_of_states(spark):
    states = (
        {"kennung": n, "bundesland": f"{n}", "data_format": ".zip"} for n in range(3000)
    )
    fetches_df = portal.parse_fetches(
        pages(spark, (200, build_listing_page("202407_1_2345.zip", "other")))
    )
    matches_df = portal.match_links(fetches_df, frame(spark, "state_bridge", states))
    assert_same_rows(matches_df.select("kennung"), zip([2345, 345, 45, 5, None]))


def test_long_record_is_valid_only_if_quote_is_closed(spark):
    long_field = '"' + "ä\n" * 5000
    bodies = {
        "closed": build_csv_zip(f'id\n{long_field}"\nB\n{long_field}"'),
        "open": build_csv_zip(f"id\nA\n{long_field}"),
    }
    records_df = archives.read_records(make_responses_df(spark, bodies), block_bytes=16)
    expected = [
        (f"{PORTAL_URL}/closed", "ok", 3),
        (f"{PORTAL_URL}/open", "fields", None),
    ]
    assert_same_rows(archives.archive_verdicts(records_df), expected)


def test_landing_folder_is_loaded_once_by_file_name(store, tmp_path):
    files = {
        "a b%20/202404_1_Velmar.zip.bak": build_csv_zip("id\nX\nX"),
        "a b%20/202407_1_Brisk.zip": b"",
        "Brisk.zip/202407_notes.txt": build_csv_zip("id\nY"),
        "Brisk.zip/soon_Brisk.zip": build_csv_zip("id\nZ"),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    for day in range(2):
        load.ingest_folder(str(tmp_path), store, RUN_AT + timedelta(days=day))
    df = store.coverage.read().filter("partitioned = 1").select("source_url", "id")
    assert to_tuples(df) == [("a b%20/202404_1_Velmar.zip.bak", "X")] * 2
    assert_same_rows(
        store.quarantine.read().select("verdict"), zip(["zip", "state", "release"])
    )


def test_typed_tables_widen_numeric_types_and_quarantine_mismatches(spark, database):
    bodies = {
        "202407_1_V.zip": build_csv_zip('id,lte,nr_alle\n"",1,TRUE\nx,2,false'),
        "202407_2_V.zip": build_csv_zip("lte\n1.0\n-0.0\n0"),
        "202407_3_V.zip": build_csv_zip("lte,geom\n"),
        "202407_4_V.zip": build_zip(
            ("a.csv", "nr_alle\ntrue"), ("b.csv", "nr_alle\nmaybe")
        ),
        "202407_1_W.zip": build_csv_zip("id,nr\n" + "x" * 101 + ",3"),
    }
    with typed_tables(make_responses_df(spark, bodies), database) as staged:
        assert (
            dict(database.table("stage_v_202407").read().dtypes)["nr_alle"] == "boolean"
        )
        profile = staged.profile()
    expected = [
        ("stage_v_202407", "id", "varchar(100)", 5, 2, 2, None),
        ("stage_v_202407", "lte", "float8", 5, 5, 3, 4.0),
        ("stage_v_202407", "nr_alle", "bool", 5, 2, 2, 1.0),
        ("stage_v_202407", "geom", "varchar(100)", 5, 0, 0, None),
        ("stage_w_202407", "id", "varchar(100)", 0, 0, 0, None),
        ("stage_w_202407", "nr", "int8", 0, 0, 0, None),
    ]
    assert_same_rows(profile, expected)
    assert database.table("stage_misfits").read().count() == 2
    assert not database.find("202407")
