"""Operators on long-format time series: rows of ``series_id``, ``obs_date`` and ``value``.

The download log may hold any number of rows for one series, but ``latest_values`` deduplicates it, before
the shuffle, to one row per series and date. A series is then bounded by its date range (about 8,000
days since 2001), so a window or an array per series stays small however skewed the log is.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from macroframe.defaults import LOAD_START
from macroframe.functions.numbers import cell_value
from macroframe.functions.spline import interpolate_at_dates
from macroframe.operators.keys import bloom_filter_rows
from macroframe.parallelism import spread_by
from macroframe.schemas import OBSERVATION_KEY


def filter_load_range(df: DataFrame, today: date) -> DataFrame:
    """Filter to the date range of the daily tables, excluding older history and future-dated projections."""
    return df.filter(col("obs_date").between(LOAD_START, today))


def parse_cells(downloads: DataFrame) -> DataFrame:
    """Replace the download log's ``raw_value`` with a parsed numeric ``value``."""
    return downloads.withColumn("value", cell_value(col("raw_value"))).drop("raw_value")


def latest_values(parsed_downloads: DataFrame) -> DataFrame:
    """Return the most recently fetched value per series and date. A newer null overrides an older number."""
    return parsed_downloads.groupBy(OBSERVATION_KEY).agg(
        max_by("value", "fetched_at").alias("value"),
        F.max("fetched_at").alias("fetched_at"),
    )


def observations_of(downloads: DataFrame) -> DataFrame:
    """Parse and deduplicate the download log into the current observations of each series."""
    return latest_values(parse_cells(downloads)).drop("fetched_at")


def latest_values_for_series(members: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return ``latest_values`` for only the series in ``members``.

    Joining the raw log would skew a frequently polled series into one task. Instead, a Bloom filter drops other
    series at the scan, before any value is parsed, and the exact semi join runs after the aggregation.
    """
    parsed_downloads = parse_cells(bloom_filter_rows(downloads, members, "series_id"))
    return latest_values(parsed_downloads).join(
        members.select("series_id"), "series_id", "left_semi"
    )


def collect_points(observations: DataFrame) -> DataFrame:
    """Collect each series' observations into one row, as the unordered array ``points``."""
    points = collect_list(struct("obs_date", "value")).alias("points")
    return spread_by(observations, "series_id").groupBy("series_id").agg(points)


def fill_forward(observations: DataFrame) -> DataFrame:
    """Fill nulls with the previous known value, recording that value's date in ``source_date``."""
    return _fill_gaps(observations, asc("obs_date"))


def fill_backward(observations: DataFrame) -> DataFrame:
    """Fill nulls with the next known value, recording that value's date in ``source_date``."""
    # A preceding frame in descending order runs in linear time; Spark recomputes a following frame for every row.
    return _fill_gaps(observations, desc("obs_date"))


def _fill_gaps(observations: DataFrame, order_by: Column) -> DataFrame:
    window = (
        Window.partitionBy("series_id")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    known_date = when(col("value").isNotNull(), col("obs_date"))
    return observations.withColumns(
        {
            "value": last("value", ignorenulls=True).over(window),
            "source_date": last(known_date, ignorenulls=True).over(window),
        }
    )


def interpolate(observations: DataFrame) -> DataFrame:
    """Fill gaps between a series' known values with a quadratic spline and flag them as ``is_interpolated``."""
    points = col("points")
    filled = collect_points(observations).withColumn(
        "filled", interpolate_at_dates(points, points["obs_date"], fill_edges=False)
    )
    return filled.select("series_id", inline(arrays_zip("points", "filled"))).select(
        "series_id",
        points["obs_date"].alias("obs_date"),
        col("filled").alias("value"),
        (points["value"].isNull() & col("filled").isNotNull()).alias("is_interpolated"),
    )


def expand_to_daily(intervals: DataFrame) -> DataFrame:
    """Repeat each row daily from ``obs_date`` to ``next_date`` (exclusive), or once if ``next_date`` is null."""
    max_offset = coalesce(datediff("next_date", "obs_date") - 1, lit(0))
    daily = intervals.withColumn("_offset", explode(sequence(lit(0), max_offset)))
    return daily.withColumn("obs_date", date_add("obs_date", "_offset")).drop(
        "next_date", "_offset"
    )


def resample(observations: DataFrame) -> DataFrame:
    """Resample each series to daily rows, carrying forward the latest observation and its date as ``source_date``."""
    next_date = lead("obs_date").over(
        Window.partitionBy("series_id").orderBy("obs_date")
    )
    return expand_to_daily(
        observations.withColumns(
            {"source_date": col("obs_date"), "next_date": next_date}
        )
    )
