"""The aggregation buffer for each date does not grow with the number of cutoffs."""

import re
from datetime import date, datetime

from macroframe.plans.series.revisions import point_in_time_values
from tests.building import day, make_download_rows, rows
from tests.scaling.measuring import executed_plan


def test_observations_are_aggregated_into_narrow_rows(spark, tables):
    observations = make_download_rows(
        1, {0: 1, 1: 2}, datetime(2023, 1, 9)
    ) + make_download_rows(1, {1: None}, datetime(2023, 2, 1))
    observations += make_download_rows(1, {0: 5}, datetime(2023, 3, 9))
    cutoffs = [date(2023, month, 1) for month in (1, 2, 3, 4)]
    values_df = point_in_time_values(
        spark, tables(series_observations=observations * 2), cutoffs
    )

    date_aggregates = re.findall(
        r"Aggregate\(keys=\[series_id\S+ obs_date.*", executed_plan(values_df)
    )
    assert {node.count("max_by(") for node in date_aggregates} == {1}
    expected = [(day(1), 2, None), (day(0), 1, 5), (day(0), 5, 5)]
    assert rows(values_df) == [
        (1, cutoff, *values) for cutoff, values in zip(cutoffs[1:], expected)
    ]
