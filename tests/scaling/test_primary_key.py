"""A daily table's primary key is validated without shuffling one row per day."""

import pytest

from macroframe.operators.keys import PrimaryKeyError, require_primary_key
from macroframe.schemas import DAY_KEY
from macroframe.session import create_small_df
from tests.building import day
from tests.scaling.measuring import measure_shuffle_bytes

KEYS = [(1, day(-n)) for n in range(20_000)]


def test_valid_keys_are_shuffled_as_bitmaps(spark):
    keys_df = create_small_df(spark, KEYS, "area_id long, obs_date date")
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: require_primary_key(keys_df, DAY_KEY))
        < 2 * len(KEYS)
    )


@pytest.mark.parametrize("offender", [(1, day(0)), (1, None), (None, day(0))])
def test_single_duplicate_or_null_key_raises(spark, offender):
    with pytest.raises(PrimaryKeyError):
        require_primary_key(
            create_small_df(
                spark, [*KEYS[:200], offender], "area_id long, obs_date date"
            ),
            DAY_KEY,
        )
