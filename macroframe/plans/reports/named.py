"""The twelve named reports that stored examples refer to and that questions are routed to.

"Last year" and "this year" are relative to ``today`` unless a year is given. Reports that return one value
per area return null for areas with no rows in the period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    desc,
    explode,
    lag,
    lit,
    row_number,
)

from macroframe.defaults import TODAY
from macroframe.functions.dates import in_range, in_year, month_start
from macroframe.operators.cycles import get_latest_full_cycles, get_phase_spans
from macroframe.operators.ranking import latest_by_key, top_k
from macroframe.operators.reshape import summarize_measures
from macroframe.schemas import (
    CONTRACTION,
    DAY_KEY,
    EXPANSION,
    INDICATORS,
    MATURITIES,
    PRODUCTION,
    YIELDS,
)
from macroframe.sources.tables import read_daily, read_table

SHORT_MATURITIES = ("dgs1mo", "dgs3mo", "dgs6mo", "dgs1")


def peak_unemployment(
    spark: SparkSession, data_dir: str, today: date = TODAY, year: int | None = None
) -> DataFrame:
    """Return each area's highest unemployment rate for last year."""
    date_filter = in_year(col("obs_date"), year or today.year - 1)
    return _per_area(
        read_daily(spark, data_dir, INDICATORS),
        date_filter,
        F.max("unrate").alias("max_unrate"),
    )


def mean_participation(
    spark: SparkSession, data_dir: str, today: date = TODAY, year: int | None = None
) -> DataFrame:
    """Return each area's mean labour force participation rate for last year."""
    date_filter = in_year(col("obs_date"), year or today.year - 1)
    return _per_area(
        read_daily(spark, data_dir, INDICATORS),
        date_filter,
        avg("civpart").alias("mean_civpart"),
    )


def peak_qatar_production(
    spark: SparkSession, data_dir: str, today: date = TODAY, year: int | None = None
) -> DataFrame:
    """Return each area's highest Qatari production value for last year."""
    date_filter = in_year(col("obs_date"), year or today.year - 1)
    max_production = F.max("qatngdpmombd").alias("max_production")
    return _per_area(
        read_daily(spark, data_dir, PRODUCTION), date_filter, max_production
    )


def prior_month_production(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each area's mean drilling output index for the previous calendar month."""
    date_filter = in_range(
        col("obs_date"), month_start(lit(today), -1), month_start(lit(today))
    )
    mean_production = avg("ipn213111s").alias("mean_production")
    return _per_area(
        read_daily(spark, data_dir, PRODUCTION), date_filter, mean_production
    )


def lowest_ten_year_yields(
    spark: SparkSession, data_dir: str, today: date = TODAY, k: int = 5
) -> DataFrame:
    """Return each area's ``k`` lowest ten-year yields since the start of this year."""
    yields = read_daily(spark, data_dir, YIELDS).filter(
        col("obs_date") >= date(today.year, 1, 1)
    )
    lowest = top_k(yields, ["area_id"], [asc_nulls_last("dgs10"), "obs_date"], k)
    return lowest.select("area_id", "place", "obs_date", "dgs10")


def quarter_indicators(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return all daily indicators for this year's first quarter, or from ``first`` to ``last`` inclusive."""
    date_filter = col("obs_date").between(
        first or date(today.year, 1, 1), last or date(today.year, 3, 31)
    )
    return read_daily(spark, data_dir, INDICATORS).filter(date_filter)


def latest_saudi_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Saudi production value from each area's latest row, even if it is null."""
    production = read_daily(spark, data_dir, PRODUCTION).select(
        *DAY_KEY, "saungdpmombd"
    )
    return latest_by_key(production, ["area_id"], ["obs_date"])


def recession_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unemployment rate on each area's latest contraction start date and latest contraction end date."""
    boundaries = (
        read_table(spark, data_dir, "business_cycles")
        .filter(col("phase") == CONTRACTION)
        .groupBy("area_id")
        .agg(
            F.max("start_date").alias("start_date"), F.max("end_date").alias("end_date")
        )
        .withColumn(
            "obs_date", explode(array_distinct(array("start_date", "end_date")))
        )
    )
    boundary_indicators = read_daily(spark, data_dir, INDICATORS).join(
        boundaries, DAY_KEY
    )
    return boundary_indicators.select(
        *DAY_KEY,
        "unrate",
        col("obs_date").eqNullSafe(col("start_date")).alias("is_start"),
        col("obs_date").eqNullSafe(col("end_date")).alias("is_end"),
    )


def recent_two_year_yields(
    spark: SparkSession, data_dir: str, today: date = TODAY, months: int = 6
) -> DataFrame:
    """Return each area's two-year yields for the last ``months`` months, numbered by date, with row-to-row changes."""
    date_window = Window.partitionBy("area_id").orderBy("obs_date")
    yields = read_daily(spark, data_dir, YIELDS).filter(
        col("obs_date") >= add_months(lit(today), -months)
    )
    return yields.select(
        *DAY_KEY,
        row_number().over(date_window).alias("row_no"),
        "dgs2",
        (col("dgs2") - lag("dgs2").over(date_window)).alias("dgs2_change"),
    )


def longest_expansions(
    spark: SparkSession, data_dir: str, since: date = date(2000, 1, 1), k: int = 3
) -> DataFrame:
    """Return each area's ``k`` longest expansions that started on or after ``since``."""
    spans = get_phase_spans(read_table(spark, data_dir, "business_cycles"), EXPANSION)
    recent = spans.filter(col("start_date") >= since)
    longest = top_k(recent, ["area_id"], [desc("duration_days"), "start_date"], k)
    return longest.select("area_id", "place", "start_date", "end_date", "duration_days")


def median_short_rates(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    maturities: Sequence[str] = SHORT_MATURITIES,
) -> DataFrame:
    """Compute the exact median of each short-term yield for last year, over at most 366 values per area."""
    yields = read_daily(spark, data_dir, YIELDS)
    medians = summarize_measures(
        yields.filter(in_year(col("obs_date"), today.year - 1)),
        ["area_id"],
        maturities,
        label="maturity",
        day_count="count({value})",
        median_yield="median({value})",
    )
    area_maturities = _distinct_areas(yields).withColumn(
        "maturity", explode(lit(list(maturities)))
    )
    return area_maturities.join(medians, ["area_id", "maturity"], "left").fillna(
        {"day_count": 0}
    )


def last_cycle_yield_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean yield per maturity over each area's latest full cycle (a contraction, then an expansion)."""
    cycles = get_latest_full_cycles(read_table(spark, data_dir, "business_cycles"))
    yields = read_daily(spark, data_dir, YIELDS).join(cycles, "area_id")
    return summarize_measures(
        yields.filter(in_range(col("obs_date"), col("cycle_start"), col("cycle_end"))),
        ["area_id", "cycle_start", "cycle_end"],
        MATURITIES,
        label="maturity",
        day_count="count({value})",
        mean_yield="avg({value})",
    ).select(
        "area_id", "maturity", "cycle_start", "cycle_end", "day_count", "mean_yield"
    )


def named_reports(
    spark: SparkSession, data_dir: str, today: date
) -> dict[str, tuple[DataFrame, str]]:
    """Map each report name to its DataFrame and the column that sorts rows within an area."""
    return {
        "peak_unemployment": (peak_unemployment(spark, data_dir, today), "area_id"),
        "prior_month_production": (
            prior_month_production(spark, data_dir, today),
            "area_id",
        ),
        "lowest_ten_year_yields": (
            lowest_ten_year_yields(spark, data_dir, today),
            "place",
        ),
        "quarter_indicators": (quarter_indicators(spark, data_dir, today), "obs_date"),
        "latest_saudi_production": (
            latest_saudi_production(spark, data_dir),
            "area_id",
        ),
        "recession_unemployment": (recession_unemployment(spark, data_dir), "obs_date"),
        "mean_participation": (mean_participation(spark, data_dir, today), "area_id"),
        "recent_two_year_yields": (
            recent_two_year_yields(spark, data_dir, today),
            "obs_date",
        ),
        "peak_qatar_production": (
            peak_qatar_production(spark, data_dir, today),
            "area_id",
        ),
        "longest_expansions": (longest_expansions(spark, data_dir), "place"),
        "median_short_rates": (median_short_rates(spark, data_dir, today), "maturity"),
        "last_cycle_yield_curve": (last_cycle_yield_curve(spark, data_dir), "maturity"),
    }


def _distinct_areas(days: DataFrame) -> DataFrame:
    return days.select("area_id").distinct()


def _per_area(days: DataFrame, date_filter: Column, agg_expr: Column) -> DataFrame:
    """Aggregate the rows matching ``date_filter`` per area, returning null for areas with none.

    The filter is pushed down to the scan, and listing all areas reads only the ``area_id`` column.
    """
    return _distinct_areas(days).join(
        days.filter(date_filter).groupBy("area_id").agg(agg_expr), "area_id", "left"
    )
