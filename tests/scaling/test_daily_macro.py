"""The daily tables are joined without shuffling one row of measures per day."""

from macroframe.plans.reports.cycles import daily_macro_table
from macroframe.sources.tables import read_table
from tests.building import day, rows
from tests.scaling.measuring import measure_shuffle_bytes


def test_measures_are_shuffled_once_in_blocks(spark, tables, location):
    day_offsets = range(-20_000, 0)
    data_dir = tables(
        economic_indicators=[(1, day(n), float(n // 90)) for n in day_offsets if n % 7],
        yield_curve_prices=[(1, day(n), 2.0) for n in reversed(day_offsets)],
        production_data=[(1, day(0), 3.0)],
        business_cycles=[(1, 1, None, None, day(0), day(9), "Expansion")],
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, lambda: daily_macro_table(spark, data_dir, location)
        )
        < 20 * len(day_offsets)
    )

    stored_rows = rows(
        read_table(spark, location, "daily_macro"),
        "obs_date",
        "unrate",
        "dgs1mo",
        "saungdpmombd",
        "phase",
    )
    expected_history = [
        (day(n), n // 90 if n % 7 else None, 2, None, None) for n in day_offsets
    ]
    assert stored_rows == [*expected_history, (day(0), None, None, 3, "Expansion")]
