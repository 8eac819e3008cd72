"""A refresh compares the new panel with the old one without shuffling one row per day."""

from datetime import datetime

from macroframe.plans.loading.refresh import refresh_changed_groups
from tests.building import day, make_download_rows, rows
from tests.scaling.measuring import force_evaluation, measure_shuffle_bytes


def test_old_and_new_panels_are_compared_in_blocks(spark, tables, location):
    observations = make_download_rows(
        1, {-8000: 1, 0: 2}, datetime(2023, 7, 1)
    ) + make_download_rows(1, {0: 3, 1: 4})
    data_dir = tables(
        series_catalog=[(1, 1, "production_data", "X", 1)],
        series_observations=observations,
    )
    comparison_df = refresh_changed_groups(spark, data_dir, location)

    unchanged_rows = [(1, day(n), 1, 1, False) for n in range(-8000, 0)]
    assert rows(comparison_df) == [
        *unchanged_rows,
        (1, day(0), 3, 2, False),
        (1, day(1), 4, None, True),
    ]
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: force_evaluation(comparison_df))
        < 5 * len(unchanged_rows)
    )
