"""Range joins between an area's daily rows and its half-open date intervals, [``start_date``, ``end_date``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    sequence,
    year,
)

from macroframe.functions.dates import in_range
from macroframe.operators.ranking import latest_by_key
from macroframe.operators.reshape import union_all
from macroframe.parallelism import never_broadcast
from macroframe.schemas import DAY_KEY

# Join years are clamped to this range, so an open-ended interval (ending in 9999) does not explode into 8,000 rows.
FIRST_YEAR, LAST_YEAR = 1990, 2060


def join_intervals(
    days: DataFrame, intervals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each day to every interval in its area that contains it; ``how`` must be inner or left.

    Intervals are exploded into one row per year, which makes this an equi-join on area and year. Each
    day is compared only with intervals overlapping its year, and large areas are split across tasks.
    """
    years = sequence(
        _clamped_year(col("start_date")), _clamped_year(date_sub("end_date", 1))
    )
    intervals_by_year = (
        intervals.filter(col("start_date") < col("end_date"))
        .withColumn("_year", explode(years))
        .withColumnRenamed("area_id", "_area")
    )
    join_condition = [
        col("area_id") == col("_area"),
        _clamped_year(col("obs_date")) == col("_year"),
        in_range(col("obs_date"), col("start_date"), col("end_date")),
    ]
    return (
        never_broadcast(days)
        .join(intervals_by_year, join_condition, how)
        .drop("_area", "_year")
    )


def resolve_overlaps(intervals: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Split intervals into disjoint segments, assigning each to the covering interval with the highest ``precedence``."""
    next_boundary = lead("obs_date").over(
        Window.partitionBy("area_id").orderBy("obs_date")
    )
    segments = (
        intervals.filter(col("start_date") < col("end_date"))
        .select("area_id", explode(array("start_date", "end_date")).alias("obs_date"))
        .distinct()
        .withColumn("_until", next_boundary)
    )
    resolved = latest_by_key(join_intervals(segments, intervals), DAY_KEY, precedence)
    bounds = {"start_date": col("obs_date"), "end_date": col("_until")}
    return resolved.withColumns(bounds).select(intervals.columns)


def values_as_of(
    days: DataFrame, dates: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return each measure's latest non-null value as of each distinct (``area_id``, ``obs_date``) in ``dates``.

    The requested dates are unioned with the daily rows and forward-filled, which takes one pass for any lookback.
    """
    requested_dates = dates.select(DAY_KEY).distinct().withColumn("_wanted", lit(True))
    timeline = union_all(
        [
            days.select(*DAY_KEY, *measures).withColumn("_wanted", lit(False)),
            requested_dates,
        ]
    )
    window = Window.partitionBy("area_id").orderBy("obs_date", "_wanted")
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled = timeline.withColumns(
        {name: last(name, ignorenulls=True).over(window) for name in measures}
    )
    return forward_filled.filter("_wanted").drop("_wanted")


def _clamped_year(day: Column) -> Column:
    return least(greatest(year(day), lit(FIRST_YEAR)), lit(LAST_YEAR))
