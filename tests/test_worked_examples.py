"""Small hand-computed test cases for jobs that are otherwise checked only against their reference SQL."""

from datetime import date, datetime

import pytest

from macroframe.jobs import JOBS
from tests.building import timestamp_at, axis, day, make_download_rows, rows


def make_2y_10y_yield_row(area_id, day_offset, yield_2y, yield_10y):
    return {
        "area_id": area_id,
        "obs_date": day(day_offset),
        "dgs2": yield_2y,
        "dgs10": yield_10y,
    }


def test_point_in_time_values_use_only_downloads_before_cutoff(spark, tables):
    observations = make_download_rows(
        1, {0: 1, 1: 2}, datetime(2023, 1, 31)
    ) + make_download_rows(1, {0: 5, 1: None}, datetime(2023, 2, 1))
    cutoffs = [date(2023, month, 1) for month in (1, 2, 3)]
    assert rows(
        JOBS["point_in_time_values"](
            spark, tables(series_observations=observations), cutoffs
        )
    ) == [
        (1, cutoffs[1], day(1), 2, None),
        (1, cutoffs[2], day(0), 5, 5),
    ]


def test_forecast_fits_and_extrapolates_ar1_series(spark, tables):
    observations = make_download_rows(
        1, {3 * n: 2**n - 1 for n in range(11)}
    ) + make_download_rows(2, {n: n for n in range(10)})
    forecasts = rows(
        JOBS["forecast_series"](spark, tables(series_observations=observations))
    )
    assert forecasts == [
        (1, 10, pytest.approx(1), pytest.approx(2), day(30), pytest.approx(2047))
    ]


def test_correlations_use_pairwise_complete_observations(spark, tables):
    data_dir = tables(
        yield_curve_prices=[(1, day(n), float(n)) for n in range(4)],
        economic_indicators=[
            (1, day(0), 1.0, 9.0, 4.0),
            (1, day(1), 3.0, None, 4.0),
            (1, day(2), 2.0, 7.0, 4.0),
        ],
    )
    assert rows(JOBS["measure_correlations"](spark, data_dir)) == [
        (1, "dgs1mo", "icsa", 3, None),
        (1, "dgs1mo", "payems", 2, pytest.approx(-1)),
        (1, "dgs1mo", "unrate", 3, pytest.approx(0.5)),
    ]


def test_contraction_impact_uses_as_of_start_value_and_excludes_end_date_from_min_max(
    spark, tables
):
    data_dir = tables(
        economic_indicators=[
            (1, day(n), rate)
            for n, rate in {0: 3.0, 5: None, 6: 8.0, 7: 6.0, 9: 9.0}.items()
        ],
        business_cycles=[
            (n, 1, None, None, day(5), day(9), "Contraction") for n in (1, 2)
        ],
    )
    assert rows(JOBS["contraction_impact"](spark, data_dir)) == [
        (1, day(5), day(9), "unrate", 3, 9, 6, 6, 8)
    ]


def test_curve_inversion_ends_on_zero_spread_or_missing_day(spark, tables):
    yield_rows = [
        make_2y_10y_yield_row(1, n, 5.0, yield_10y)
        for n, yield_10y in {0: 4.0, 1: 3.0, 2: 5.0, 3: 4.5, 5: 4.0}.items()
    ]
    assert rows(
        JOBS["curve_inversions"](spark, tables(yield_curve_prices=yield_rows))
    ) == [
        (1, day(0), day(1), 2, -2, False),
        (1, day(3), day(3), 1, -0.5, False),
        (1, day(5), day(5), 1, -1, True),
    ]


def test_audit_cycles_reports_each_data_quality_issue(spark, tables):
    day_ranges = [(0, 10), (0, 10), (8, 20), (25, 30), (30, 30)]
    cycles = [
        (n, 1, None, None, day(start), day(end), "Expansion")
        for n, (start, end) in enumerate(day_ranges)
    ]
    data_dir = tables(
        business_cycles=[*cycles, (5, 1), (6, 1, None, None, day(30), day(40), "boom")]
    )
    assert rows(
        JOBS["audit_cycles"](spark, data_dir), "cycle_id", "finding", "days"
    ) == [
        (1, "repeated", None),
        (2, "overlap", 2),
        (3, "gap", 5),
        (4, "reversed", None),
        (5, "undated", None),
        (6, "unknown_phase", None),
    ]


def test_missing_examples_counts_questions_not_routed_to_expected_report(spark, tables):
    questions = [("a", 0), ("a", 1), ("a", 2), ("a", 2), ("b", 1), ("other", 2)]
    data_dir = tables(
        sql_examples=[
            (n, 1, timestamp_at(0), name, None, name, axis(n))
            for n, name in enumerate("ab")
        ],
        user_questions=[
            (n, 1, None, timestamp_at(0), None, axis(axis_index), label)
            for n, (label, axis_index) in enumerate(questions)
        ],
    )
    assert rows(JOBS["missing_examples"](spark, data_dir)) == [(1, "a", 4, 2, 1)]
