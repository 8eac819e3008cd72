"""Extracts and summaries of any measure of the daily tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc,
    col,
    count,
    covar_pop,
    datediff,
    desc,
    lit,
    signum,
    size,
    stddev_pop,
    try_divide,
    when,
)

from macroframe.defaults import TODAY
from macroframe.functions.arrays import sorted_median
from macroframe.functions.dates import in_range, month_number, month_start
from macroframe.operators.ranking import top_k
from macroframe.operators.reshape import summarize_measures, union_all
from macroframe.parallelism import never_broadcast, spread_by
from macroframe.schemas import DAILY_TABLES, DAY_KEY, GROUP_KEY, INDICATORS, YIELDS
from macroframe.sources.tables import read_daily, read_table

HEADLINE_TICKERS = ("UNRATE", "DGS2", "DGS10", "IPN213111S")


def select_series(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] = HEADLINE_TICKERS,
    start: date = date(2020, 1, 1),
    end: date = date(2023, 1, 1),
) -> DataFrame:
    """Return the tickers' non-null values from ``start`` up to ``end``, in long format with catalog ids."""
    series_ids = (
        read_table(spark, data_dir, "series_catalog")
        .filter(col("ticker").isin(*tickers))
        .groupBy(*GROUP_KEY, "ticker")
        .agg(F.min("series_id").alias("series_id"))
    )
    values = _read_non_null_values(spark, data_dir, tickers).filter(
        in_range(col("obs_date"), start, end)
    )
    joined = values.join(series_ids, [*GROUP_KEY, "ticker"], "left")
    return joined.select("area_id", "ticker", "obs_date", "series_id", "value")


def extreme_days(
    spark: SparkSession,
    data_dir: str,
    tickers: Sequence[str] = HEADLINE_TICKERS,
    k: int = 5,
    lowest: bool = False,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return the ``k`` highest (or lowest) daily values per area and ticker from ``start`` up to ``end``."""
    values = _read_non_null_values(spark, data_dir, tickers).filter(
        in_range(col("obs_date"), start, end)
    )
    ranked = top_k(
        values,
        ["area_id", "ticker"],
        [asc("value") if lowest else desc("value"), "obs_date"],
        k,
    )
    return ranked.select("area_id", "ticker", "place", "obs_date", "value")


def range_summary(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute the min, max, mean and exact median of every measure per area, from ``start`` up to ``end``."""
    date_filter = in_range(col("obs_date"), start, end)
    return union_all(
        _summarize_distribution(
            read_daily(spark, data_dir, table).filter(date_filter), table.measures
        )
        for table in DAILY_TABLES
    )


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact median of every measure per area and year."""
    year = F.year("obs_date")
    return union_all(
        _summarize_distribution(
            read_daily(spark, data_dir, table).withColumn("obs_year", year),
            table.measures,
            "obs_year",
        )
        for table in DAILY_TABLES
    )


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's monthly mean, with the means from exactly one and twelve months earlier."""
    monthly_stats = summarize_measures(
        read_daily(spark, data_dir, INDICATORS).withColumn(
            "month_start", month_start(col("obs_date"))
        ),
        ["area_id", "month_start"],
        INDICATORS.measures,
        day_count="count({value})",
        mean_value="avg({value})",
    ).withColumn("month_no", month_number(col("month_start")))
    month_window = Window.partitionBy("area_id", "measure").orderBy("month_no")
    return monthly_stats.filter(col("day_count") > 0).select(
        "area_id",
        "measure",
        "month_start",
        "day_count",
        "mean_value",
        F.max("mean_value")
        .over(month_window.rangeBetween(-1, -1))
        .alias("prior_month_mean"),
        F.max("mean_value")
        .over(month_window.rangeBetween(-12, -12))
        .alias("year_ago_mean"),
    )


def latest_known_values(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the latest non-null value of every measure per area, with its age in days."""
    latest_values = union_all(
        summarize_measures(
            read_daily(spark, data_dir, table),
            ["area_id"],
            table.measures,
            table_date="max(obs_date)",
            known_date="max(if({value} IS NULL, null, obs_date))",
            value="max_by({value}, if({value} IS NULL, null, obs_date))",
        )
        for table in DAILY_TABLES
    )
    return latest_values.withColumn("age_days", datediff(lit(today), "known_date"))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation per area, maturity and indicator, over days where both values are non-null."""
    joined = read_daily(spark, data_dir, YIELDS).join(
        never_broadcast(read_daily(spark, data_dir, INDICATORS)), DAY_KEY
    )
    x, y = col("x"), col("y")
    # Floating-point error can give a constant series a tiny variance, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(pearson) > 1, signum(pearson)).otherwise(pearson)
    return (
        spread_by(joined, "area_id")
        .unpivot(
            ["area_id", *INDICATORS.measures], list(YIELDS.measures), "maturity", "x"
        )
        .unpivot(
            ["area_id", "maturity", "x"], list(INDICATORS.measures), "indicator", "y"
        )
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("area_id", "maturity", "indicator")
        .agg(
            count("*").alias("day_count"), when(both_vary, clamped).alias("correlation")
        )
    )


def _read_non_null_values(
    spark: SparkSession, data_dir: str, tickers: Sequence[str]
) -> DataFrame:
    """Read the tickers' non-null values in long format, scanning only the required tables and columns."""
    unknown = set(tickers).difference(*(table.tickers for table in DAILY_TABLES))
    if unknown or not tickers:
        raise ValueError(
            f"tickers must name measures of the daily tables in upper case, not {sorted(unknown)}"
        )
    values = union_all(
        read_daily(spark, data_dir, table)
        .unpivot(
            DAY_KEY,
            [col(ticker.lower()).alias(ticker) for ticker in selected_tickers],
            "ticker",
            "value",
        )
        .withColumn("target_table", lit(table.name))
        for table in DAILY_TABLES
        if (
            selected_tickers := [
                ticker for ticker in table.tickers if ticker in tickers
            ]
        )
    )
    return values.filter(col("value").isNotNull())


def _summarize_distribution(
    days: DataFrame, measures: Sequence[str], *period_cols: str
) -> DataFrame:
    """Compute the count, min, max, mean and exact median of each measure per area and period.

    An area has at most one value per day, so the values fit in a sorted array for the exact median.
    """
    summaries = summarize_measures(
        days,
        ["area_id", *period_cols],
        measures,
        ordered="sort_array(collect_list({value}))",
        mean_value="avg({value})",
    )
    return summaries.select(
        "area_id",
        "measure",
        *period_cols,
        size("ordered").cast("bigint").alias("day_count"),
        array_min("ordered").alias("min_value"),
        array_max("ordered").alias("max_value"),
        "mean_value",
        sorted_median(col("ordered")).alias("median_value"),
    )
