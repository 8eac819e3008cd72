"""Tests for time series preparation and revision history, using hand-computed cases."""

import pytest

from macroframe.plans.series.preparation import prepare_daily_panel, resample_daily
from macroframe.plans.series.revisions import revision_history
from tests.building import timestamp_at, make_download_rows, rows


def make_series_metadata_rows(*series_ids):
    return [
        (series_id, 1, "yield_curve_prices", f"T{series_id}", series_id)
        for series_id in series_ids
    ]


def get_series_values(panel_df, series_id):
    return [
        value
        for _, value in rows(
            panel_df.filter(panel_df.series_id == series_id), "obs_date", "value"
        )
    ]


def test_interpolates_holidays_and_forward_fills_weekends(spark, tables):
    quadratic_observations = make_download_rows(1, {1: 1, 2: 4, 3: None, 4: 16, 7: 49})
    panel_df = prepare_daily_panel(
        spark,
        tables(
            series_catalog=make_series_metadata_rows(1),
            series_observations=quadratic_observations,
        ),
    )
    assert get_series_values(panel_df, 1) == pytest.approx([1, 4, 9, 16, 16, 16, 49])


def test_fills_each_series_over_its_group_date_range(spark, tables):
    observations = [
        *make_download_rows(1, {1: 1, 4: 16, 5: 25}),
        *make_download_rows(2, {0: 7, 3: None, 6: 8}),
        *make_download_rows(3, {0: "n/a"}),
        *make_download_rows(99, {2: 1}),
    ]
    panel_df = prepare_daily_panel(
        spark,
        tables(
            series_catalog=make_series_metadata_rows(1, 2, 3, 4),
            series_observations=observations,
        ),
    )
    assert get_series_values(panel_df, 1) == pytest.approx([1, 1, 1, 9, 16, 25, 25])
    assert get_series_values(panel_df, 2) == [7, 8, 8, 8, 8, 8, 8]
    assert (
        get_series_values(panel_df, 3) == get_series_values(panel_df, 4) == [None] * 7
    )
    assert get_series_values(panel_df, 99) == []


def test_resamples_retracted_value_as_null(spark, tables):
    observations = [
        *make_download_rows(1, {0: 1, 2: 2, 4: 3}),
        *make_download_rows(1, {2: None}, timestamp_at(60)),
    ]
    assert get_series_values(
        resample_daily(spark, tables(series_observations=observations)), 1
    ) == [1, 1, None, None, 3]


def test_revision_numbers_are_sequential_across_fetch_hours(spark, tables):
    raw_values = [None, None, "1", "1.0", "2", "2", "2", None, "3", "3"] * 5
    observations = [
        row
        for poll, raw_value in enumerate(raw_values)
        for row in make_download_rows(1, {0: raw_value}, timestamp_at(1000 * poll)) * 2
    ]
    values = [raw_value and float(raw_value) for raw_value in raw_values]
    changes = [
        (timestamp_at(1000 * n), old, new)
        for n, (old, new) in enumerate(zip(values, values[1:]), 1)
        if old != new
    ]

    history_df = revision_history(spark, tables(series_observations=observations))
    assert rows(history_df, "revision_no", "fetched_at", "old_value", "new_value") == [
        (revision_no, *change) for revision_no, change in enumerate(changes, 1)
    ]
