"""Staged keys are matched against stored keys without a broadcast join."""

from macroframe.operators.keys import mark_stored
from macroframe.schemas import DAY_KEY
from macroframe.session import create_small_df
from tests.building import day, rows
from tests.scaling.measuring import executed_plan


def test_stored_keys_are_matched_exactly_without_broadcast(spark):
    days = [day(n) for n in (*range(-19_430, -19_290), *range(140))]
    stored_keys = [(1, date) for date in days[::3]]
    staged_keys = [(area, date) for area in (1, 2) for date in (None, *days)]
    input_dfs = (
        create_small_df(spark, keys, "area_id long, obs_date date")
        for keys in (staged_keys, stored_keys)
    )
    marked_df = mark_stored(*input_dfs, DAY_KEY)
    assert "Broadcast" not in executed_plan(marked_df)
    assert rows(marked_df) == [(*key, key in stored_keys) for key in staged_keys]
