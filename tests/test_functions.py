"""Test the column expressions on hand-picked values."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from gridtally.functions import csv_text, measures, projects, releases, timestamps
from gridtally.operators.bounded import create_local_df
from tests.support import to_tuples


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases, data_type="string"):
        input_df = create_local_df(
            spark, [(value,) for value, _ in cases], f"value {data_type}"
        )
        results = [
            result for (result,) in to_tuples(input_df.select(column_fn(col("value"))))
        ]
        assert repr(results) == repr([expected for _, expected in cases])

    return assert_cases


def test_project_number(check):
    valid_cases = [
        ("42", 42),
        ("007", 7),
        (" +42 ", 42),
        ("-3", -3),
        ("9" * 18, 10**18 - 1),
    ]
    invalid_inputs = [None, "", "42.0", "4 2", "42\n", "\t42", "٤٢", "1" * 19]
    check(
        projects.project_number, valid_cases + [(text, None) for text in invalid_inputs]
    )


def test_version_phase(check):
    phases = [
        ("5", "1 Antragstellung"),
        ("101", "1 Antragstellung"),
        ("x1", "2 Planung"),
    ]
    phases += [("121", "3 Zwischennachweis"), ("531", "4 Verwendungsnachweis")]
    check(projects.version_phase, phases + [("191", None), ("", None), (None, None)])


def test_null_technology_defaults_by_funding_scheme(check):
    def derive_default_tag(project_number):
        return projects.derive_technology_tag(
            lit(None).cast("string"), "ftth", project_number
        )

    check(
        derive_default_tag,
        [(999_999, "FTTH/B"), (1_000_000, "FTTH"), (None, None)],
        "bigint",
    )


def test_level(check):
    cases = [(0.5, 0.0), (0.6, 1.0), (1.5, 2.0), (2.5, 2.0), (-0.4, 0.0), (-1.0, -1.0)]
    check(
        measures.level,
        cases + [(None, 0.0), (float("nan"), 0.0), (1e300, 1e300)],
        "double",
    )


def test_timestamp_functions_ignore_daylight_saving(check):
    time_in_dst_gap = datetime(2025, 3, 30, 2, 47, 5, 999_999)
    for column_fn, expected in (
        (timestamps.format_uploaded, "30.03.2025, 02:47:05"),
        (
            lambda timestamp: timestamps.floor_to_interval(timestamp, 30),
            datetime(2025, 3, 30, 2, 30),
        ),
        (timestamps.month_before, datetime(2025, 2, 28, 2, 47, 5, 999_999)),
    ):
        check(column_fn, [(time_in_dst_gap, expected), (None, None)], "timestamp_ntz")


def test_parse_uploaded(check):
    invalid_inputs = [
        "29.02.2025, 10:00:00",
        "01.01.2025, 10:00:60",
        "01.01.2025, 10:00:00\n",
        "unbekannt",
    ]
    leap_day = ("29.02.2024, 23:59:59", datetime(2024, 2, 29, 23, 59, 59))
    check(
        timestamps.parse_uploaded,
        [leap_day] + [(text, None) for text in invalid_inputs],
    )


def test_release_dates(check):
    invalid_cases = [
        (code, None) for code in ("202413", "20241", "2024011", "stand", "", None)
    ]
    check(releases.release_start, [("202404", date(2024, 4, 1)), *invalid_cases])
    check(
        lambda c: releases.release_end_date(lit("x"), c),
        [("202403", date(2024, 2, 29)), *invalid_cases],
    )
    check(
        lambda c: releases.release_end_date(c, lit(None)),
        [("202402", date(9999, 2, 28)), *invalid_cases],
    )


def test_stage_table_name(check):
    cases = [
        (
            "https://portal.example/d/202404_1_Velmar-Anrode.zip?v=2",
            "raw_velmar_anrode_202404",
        ),
        ("202404_1_Velmar_more.zip.zip", "raw_velmar_202404"),
        ("https://portal.example/a_b_c/202404_Velmar.zip", None),
    ]
    check(lambda link: releases.stage_table_name(link, "raw"), cases)


def test_csv_splitting(check):
    record_cases = [
        ("", []),
        ("a\n", ["a"]),
        ('a\r\n\n"b\r\n"\rc', ["a", "", '"b\r\n"\rc']),
    ]
    check(csv_text.split_records, record_cases)
    check(
        csv_text.split_fields, [(",", ["", ""]), ('"a,""b",,""', ['"a,""b"', "", '""'])]
    )
    check(
        csv_text.field_value,
        [("", None), ('""', ""), ('""""', '"'), ('"$1\\"', "$1\\")],
    )
