"""Test the coverage analyses on small tables against hand-computed expected rows."""

import math
from datetime import datetime

from gridtally.plans.coverage import deliveries, trends
from gridtally.plans.history import changes
from tests.support import assert_same_rows, frame
from tests.test_worked_examples import APR, JAN, JUL, ROWS, coverage


def test_share_trend_per_state_and_nationwide(spark):
    shares_df = (
        trends.compute_share_trend(coverage(spark))
        .filter("measure = 'lte'")
        .drop("measure")
    )
    expected = [
        (1, JAN, 2, 1, 0.5, None),
        (1, APR, 1, 1, 1.0, 0.5),
        (1, JUL, 2, 1, 0.5, -0.5),
        (2, JAN, 1, 1, 1.0, None),
        (None, JAN, 3, 2, 2 / 3, None),
        (None, APR, 1, 1, 1.0, 1 / 3),
        (None, JUL, 2, 1, 0.5, -0.5),
    ]
    assert_same_rows(shares_df, expected)


def test_forecast_requires_three_points_and_is_clamped(spark):
    rising_rows = [
        (1, 1, "A", JAN, 0.0, 2),
        (2, 1, "A", APR, 1.0, 5),
        (3, 1, "A", JUL, 1.0, 8),
    ]
    forecast_df = trends.forecast_shares(
        coverage(spark, [*rising_rows, ROWS[-1]]), ["lte"]
    )
    assert_same_rows(forecast_df, [(1, "lte", 3, 7 / 6, 1.0)])


def test_level_transitions_only_compare_consecutive_releases(spark):
    coverage_df = coverage(spark)
    transitions_df = (
        trends.count_level_transitions(coverage_df)
        .filter("measure = 'lte'")
        .drop("measure")
    )
    assert_same_rows(transitions_df, [(APR, 1.0, 1.0, 1, 1.0), (JUL, 1.0, 2.0, 1, 1.0)])
    assert_same_rows(
        changes.build_change_log(coverage_df), [(1, "A", JUL, APR, "lte", 1.0, 2.0)]
    )
    assert_same_rows(
        changes.compare_latest_two_releases(coverage_df),
        [(1, "A", APR, JUL, True, "lte", 1, 0)],
    )


def test_cell_is_unstable_after_two_flips(spark):
    lte_by_cell = {"twice": (1.0, 0.5, 0.6), "once": (1.0, 2.0, None)}
    cells = [
        (cell, *point)
        for cell, lte in lte_by_cell.items()
        for point in zip((JAN, APR, JUL), lte)
    ]
    coverage_df = coverage(
        spark, [(row_id, 1, *cell, 8) for row_id, cell in enumerate(cells)]
    )
    assert_same_rows(
        trends.find_unstable_cells(coverage_df), [(1, "twice", "lte", 2, 1, 2, JUL)]
    )


def test_cohorts_by_first_4g_and_first_5g(spark):
    coverage_df = coverage(spark).selectExpr(
        "* EXCEPT (nr)", "double(row_id IN (3, 6, 7)) AS nr"
    )
    expected = [(1, JAN, JUL, 1, 6), (1, None, JUL, 1, None), (2, JAN, None, 1, None)]
    assert_same_rows(trends.count_rollout_cohorts(coverage_df), expected)


def test_duplicate_keys_conflict_only_if_levels_differ(spark, database):
    quarantine = database.table("superseded")
    coverage_df = coverage(
        spark, [*ROWS, (9, 1, "B", JAN, None, 2), (10, 1, None, APR, 2.0, 5)]
    )
    expected = [(1, APR, "A", 2, 2, 2, True, 4), (1, JAN, "B", 2, 1, 1, False, 9)]
    assert_same_rows(deliveries.check_duplicate_keys(coverage_df, quarantine), expected)
    assert_same_rows(quarantine.read().select("row_id"), zip([2, 3]))


def test_profile_handles_edge_case_values(spark):
    values = [None, math.nan, math.inf, -1.0, 0.5, 2.0]
    coverage_df = coverage(
        spark, [(row_id, 1, "A", JAN, value, 2) for row_id, value in enumerate(values)]
    )
    expected = [
        (1, JAN, "lte", 6, 1, 2, 1, 1, -1.0, 2.0, 0.5, False),
        (1, JAN, "nr", 6, 6, 0, 0, 0, None, None, None, True),
    ]
    assert_same_rows(
        deliveries.profile(coverage_df).filter("measure IN ('lte', 'nr')"), expected
    )


def test_detects_missing_late_and_reloaded_deliveries(spark):
    coverage_df = coverage(spark, [*ROWS, (9, 2, "A", APR, 2.0, 5)])
    gaps_df = deliveries.gaps(
        coverage_df, frame(spark, "state_bridge", [{"kennung": 3}])
    )
    expected = [
        (1, JAN, 2, 1, datetime(2024, 2, 1), "ok"),
        (1, APR, 3, 2, datetime(2024, 5, 1), "reloaded"),
        (1, JUL, 2, 1, datetime(2024, 8, 1), "ok"),
        (2, JAN, 1, 1, datetime(2024, 7, 1), "late"),
        (2, APR, 1, 1, datetime(2024, 5, 1), "ok"),
        (2, JUL, 0, 0, None, "missing"),
        *((3, release, 0, 0, None, "missing") for release in (JAN, APR, JUL)),
    ]
    assert_same_rows(gaps_df, expected)


def test_border_conflicts_compare_rounded_levels(spark):
    coverage_df = coverage(spark, [*ROWS, (9, 2, "A", APR, 0.6, 5)])
    assert_same_rows(
        deliveries.find_border_conflicts(coverage_df), [("A", JAN, 2, 1, 2, "lte")]
    )


def test_single_changed_state_is_flagged_as_outlier(spark):
    before = [(state, state, "A", JAN, 1.0, 2) for state in (1, 2, 3)]
    after = [
        (4, 1, "A", APR, 1.0, 5),
        (5, 2, "A", APR, 1.4, 5),
        (6, 3, "A", APR, 2.0, 5),
    ]
    expected = [
        (1, APR, 1, 0, 0.0, 0.0, 0.0, False),
        (2, APR, 1, 0, 0.0, 0.0, 0.0, False),
        (3, APR, 1, 1, 1.0, 0.0, 0.0, True),
    ]
    assert_same_rows(
        deliveries.detect_change_rate_outliers(coverage(spark, before + after)),
        expected,
    )
