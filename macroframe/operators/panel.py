"""Build gap-free daily tables from mixed-frequency series.

A group's *calendar* is the set of dates on which any of its series has an observation. Every member
gets a value on each of those dates: by spline interpolation between known values, and by backward or
forward fill at the edges. Days between calendar dates are forward-filled. So a holiday marked as missing
is interpolated, while a weekend repeats Friday's value. A member with no known values stays null throughout.

Each series and calendar is held as an array in a single row and exploded to daily rows only in the last
step. This avoids shuffling the daily rows, which are many times larger than the input, and lets a group
with very many series be filled in parallel across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    first,
    get,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    when,
)

from macroframe.functions.spline import interpolate_at_dates
from macroframe.operators.series import collect_points, expand_to_daily
from macroframe.parallelism import never_broadcast, skew_join, spread_by
from macroframe.schemas import DAY_KEY, GROUP_KEY, OBSERVATION_KEY, DailyTable
from macroframe.sources.scratch import checkpoint

MEMBER_KEY = ["series_id", *GROUP_KEY]


def align_by_date(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the full outer join of each group's series on date, in long format, without filling gaps."""
    observed_dates = col("points.obs_date")
    observed_first = _join_calendars(observations, _all_members(catalog)).select(
        *MEMBER_KEY,
        size("points").alias("observed"),
        concat(observed_dates, array_except("calendar", observed_dates)).alias(
            "obs_date"
        ),
        col("points.value").alias("value"),
    )
    cell = posexplode(arrays_zip("obs_date", "value")).alias("index", "cell")
    is_observed = (col("index") < col("observed")).alias("is_observed")
    cells = observed_first.select(*MEMBER_KEY, "observed", cell)
    return cells.select(
        "series_id", "cell.obs_date", *GROUP_KEY, "cell.value", is_observed
    )


def build_long_panel(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return every series in the catalog, gap-filled, with one row per day in its group's date range."""
    daily = _explode_calendar(
        _fill(observations, _all_members(catalog)), MEMBER_KEY, ["value"]
    )
    return daily.select(*OBSERVATION_KEY, *GROUP_KEY, "value")


def build_wide_panels(
    observations: DataFrame, catalog: DataFrame, tables: Sequence[DailyTable]
) -> dict[DailyTable, DataFrame]:
    """Build a DataFrame for each daily table in a single pass over the observations."""
    filled = checkpoint(_fill(observations, measure_members(catalog, tables)))
    return {
        table: _pivot(filled.filter(col("target_table") == table.name), table.measures)
        for table in tables
    }


def measure_members(catalog: DataFrame, tables: Sequence[DailyTable]) -> DataFrame:
    """Return the members of the tables' groups; ``is_wanted`` flags the series that populates each ``measure``.

    A measure uses the series with a matching ticker (the lowest id if the catalog lists several) and is null
    if there is none. Other members of a group only contribute their dates to its calendar.
    """
    ticker = col("ticker")
    target = col("target_table")
    measure = coalesce(
        *(
            when((target == t.name) & ticker.isin(*t.tickers), lower(ticker))
            for t in tables
        )
    )
    # Members without a measure are grouped together, so a group with only such members still gets daily rows.
    members = catalog.filter(target.isin([table.name for table in tables]))
    selected = members.groupBy(*GROUP_KEY, measure.alias("measure")).agg(
        F.min("series_id").alias("series_id"), lit(True).alias("is_wanted")
    )
    return members.select(MEMBER_KEY).join(selected, MEMBER_KEY, "left")


def _all_members(catalog: DataFrame) -> DataFrame:
    return catalog.select(*MEMBER_KEY, lit(True).alias("is_wanted"))


def _join_calendars(observations: DataFrame, members: DataFrame) -> DataFrame:
    """Join ``points`` (possibly empty) and ``calendar`` to the ``is_wanted`` members of groups with observations."""
    series = checkpoint(
        members.join(never_broadcast(collect_points(observations)), "series_id", "left")
    )
    calendars = (
        series.select(*GROUP_KEY, explode("points.obs_date").alias("obs_date"))
        .groupBy(GROUP_KEY)
        .agg(sort_array(collect_set("obs_date")).alias("calendar"))
    )
    joined = spread_by(
        skew_join(series.filter("is_wanted"), calendars, GROUP_KEY), "series_id"
    )
    return joined.withColumn("points", coalesce("points", array()))


def _fill(observations: DataFrame, members: DataFrame) -> DataFrame:
    """Replace ``points`` with a gap-filled ``value`` array aligned with the calendar."""
    value = interpolate_at_dates(col("points"), col("calendar"), fill_edges=True)
    return (
        _join_calendars(observations, members).withColumn("value", value).drop("points")
    )


def _pivot(filled: DataFrame, measures: Sequence[str]) -> DataFrame:
    columns = (
        expr(f"coalesce(first(value) FILTER (WHERE measure = '{m}'), array()) AS {m}")
        for m in measures
    )
    areas = (
        spread_by(filled, "area_id")
        .groupBy("area_id")
        .agg(first("calendar").alias("calendar"), *columns)
    )
    return _explode_calendar(areas, ["area_id"], measures).select(*DAY_KEY, *measures)


def _explode_calendar(
    df: DataFrame, keys: Sequence[str], array_columns: Sequence[str]
) -> DataFrame:
    """Expand arrays aligned with ``calendar`` into daily rows.

    Only the calendar is exploded, so a query that needs just the keys, such as a key check, reads no other array.
    """
    exploded = df.select("*", posexplode("calendar").alias("_place", "obs_date"))
    next_date = get("calendar", col("_place") + 1).alias("next_date")
    values = (get(name, "_place").alias(name) for name in array_columns)
    return expand_to_daily(exploded.select(*keys, "obs_date", next_date, *values))
