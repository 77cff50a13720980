"""Tests for the side effects of the duplicate key check and for the data catalog."""

from datetime import date, datetime

import pytest

from gridtally.operators.bounded import create_local_df
from gridtally.plans.catalog.metadata import Description, register_tables
from gridtally.plans.catalog.queries import register_dataset_metadata
from gridtally.plans.catalog.sql import DISCOVER_STATE_TABLES
from gridtally.plans.coverage.deliveries import DuplicateKeyError, check_duplicate_keys
from tests.support import assert_same_rows, frame, mark_query, run_sql


def test_strict_key_check_quarantines_duplicates_before_raising(spark, database):
    delivery = {"partitioned": 1, "change_from": "202401"}
    rows = [
        {**delivery, "row_id": n, "id": cell_id}
        for n, cell_id in enumerate([None, None, "A", "A"])
    ]
    check_duplicate_keys(
        frame(spark, "coverage_rows", rows[:3]), database.table("repeats"), strict=True
    )
    with pytest.raises(DuplicateKeyError):
        check_duplicate_keys(
            frame(spark, "coverage_rows", rows), database.table("repeats"), strict=True
        )
    assert_same_rows(database.table("repeats").read().select("row_id"), [(2,)])


@mark_query(register_dataset_metadata)
def test_registers_complete_metadata_for_every_state_table(result, data_dir):
    tables = run_sql(
        data_dir, f"SELECT 'roh', table_name FROM ({DISCOVER_STATE_TABLES})"
    )
    assert len(result.columns) == 17
    assert_same_rows(result.dropna().select("schema_name", "tabellen_name"), tables)


def test_subsequent_runs_append_and_preserve_existing_records(spark, database):
    metadata = database.table("metadata")
    tables_df = create_local_df(spark, ["st"], "s string, t string")
    for day in (1, 2, 2):
        register_tables(
            tables_df,
            metadata,
            datetime(2024, 11, day, 6),
            Description(job_id="nightly"),
        )
    expected = [(date(2024, 11, day), f"2024-11-0{day} 06:00:00") for day in (1, 2)]
    assert_same_rows(metadata.read().select("lieferdatum", "datenstand"), expected)
    assert metadata.comment().startswith(
        "Updated by nightly at 2024-11-02 06:00:00 from "
    )
