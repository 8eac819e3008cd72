"""Tests for general-purpose operators on inputs with skewed keys."""

from datetime import date
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, floor, greatest, lit

from macroframe.operators.intervals import (
    join_intervals,
    values_as_of,
    resolve_overlaps,
)
from macroframe.operators.keys import PrimaryKeyError, require_primary_key
from macroframe.operators.ranking import number_rows, running_total
from macroframe.session import create_small_df
from macroframe.sources.download_folder import us_business_cycles
from tests.building import day, rows


def test_running_total_carries_across_blocks(spark):
    amounts = Random(1).choices(range(-5, 9), k=200)
    df = create_small_df(
        spark,
        [
            *((1, n, amount) for n, amount in enumerate(amounts)),
            (1, None, 7),
            (2, 0, 3),
        ],
        "k int, n int, a int",
    )
    totals_df = running_total(df, ["k"], floor(col("n") / 16), ["n"], col("a"), "total")
    assert rows(totals_df, "k", "n", "total") == [
        (1, None, sum(amounts) + 7),
        *((1, n, total) for n, total in enumerate(accumulate(amounts))),
        (2, 0, 3),
    ]


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = (
        session.range(3000)
        .withColumn("crowded", greatest(lit(1500), "id"))
        .repartition(5)
    )
    numbered_df = number_rows(skewed_df, ["crowded", "id"], "number")
    assert rows(numbered_df, "number", "id") == [(n + 1, n) for n in range(3000)]
    assert number_rows(skewed_df.limit(0), ["id"], "number").count() == 0


@pytest.mark.parametrize("keys", [[(1, 1), (1, 1)], [(1, 1), (None, 2)]])
def test_null_and_duplicate_primary_keys_are_rejected(spark, keys):
    with pytest.raises(PrimaryKeyError):
        require_primary_key(create_small_df(spark, keys, "a int, b int"), ["a", "b"])


def test_interval_join_assigns_boundary_date_to_later_phase(spark):
    dates = [date(2020, 2, 1), date(2020, 4, 1), date(2022, 3, 11)]
    dates_df = create_small_df(
        spark, [(1, obs_date) for obs_date in dates], "area_id long, obs_date date"
    )
    joined_df = join_intervals(dates_df, us_business_cycles(spark), "left")
    assert rows(joined_df, "obs_date", "cycle_id") == list(zip(dates, [6, 7, None]))


def test_resolve_overlaps_splits_outer_interval_around_nested_interval(spark):
    interval_rows = [
        (1, day(0), day(9), "outer"),
        (1, day(3), day(5), "inner"),
        (1, day(12), day(13), "later"),
    ]
    intervals_df = create_small_df(
        spark,
        interval_rows,
        "area_id long, start_date date, end_date date, name string",
    )
    assert rows(resolve_overlaps(intervals_df, ["start_date"])) == [
        (1, day(0), day(3), "outer"),
        (1, day(3), day(5), "inner"),
        (1, day(5), day(9), "outer"),
        (1, day(12), day(13), "later"),
    ]


def test_values_as_of_returns_last_non_null_with_unbounded_lookback(spark):
    observations_df = create_small_df(
        spark,
        [(1, day(0), 1.0), (1, day(5), None)],
        "area_id long, obs_date date, x double",
    )
    dates_df = create_small_df(
        spark, [(1, day(-1)), (1, day(0)), (1, day(900))], "area_id long, obs_date date"
    )
    assert rows(values_as_of(observations_df, dates_df, ["x"]), "obs_date", "x") == [
        (day(-1), None),
        (day(0), 1),
        (day(900), 1),
    ]
