"""Day lookups colocate adjacent rows in the shuffle so that they compress well."""

from macroframe.operators.day_blocks import look_up_days
from macroframe.parallelism import never_broadcast
from macroframe.schemas import DAY_KEY
from macroframe.session import create_small_df
from tests.building import day, rows
from tests.scaling.measuring import force_evaluation, measure_shuffle_bytes


def test_lookup_matches_left_join_and_shuffles_less(spark):
    weekly_cells_expr = (
        "transform(sequence(1, 12), n -> xxhash64(n, id div 7)) AS cells"
    )
    stored_df = spark.range(20_000).selectExpr(
        "1L AS area_id", "date_from_unix_date(int(id)) AS obs_date", weekly_cells_expr
    )
    keys = [(1, None), (2, day(0)), (1, day(9000)), *((1, day(n)) for n in range(40))]
    keys_df = create_small_df(spark, keys, "area_id long, obs_date date")
    lookup_df = look_up_days(keys_df, stored_df, ["area_id"])
    baseline_df = keys_df.join(never_broadcast(stored_df), DAY_KEY, "left")

    assert rows(lookup_df) == rows(baseline_df)
    assert measure_shuffle_bytes(
        spark, lambda: force_evaluation(lookup_df)
    ) < 0.6 * measure_shuffle_bytes(spark, lambda: force_evaluation(baseline_df))
