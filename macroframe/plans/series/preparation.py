"""Steps that transform raw observations into a daily panel, each available as a standalone job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, max_by

from macroframe.defaults import TODAY
from macroframe.functions.numbers import strip_quotes, to_number
from macroframe.operators import panel, series
from macroframe.schemas import OBSERVATION_KEY
from macroframe.sources.tables import read_table


def read_observations(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Read the latest value per series and date, filtered to the load's date range if ``today`` is given."""
    downloads = read_table(spark, data_dir, "series_observations")
    return series.observations_of(
        series.filter_load_range(downloads, today) if today else downloads
    )


def clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip stray quotes from each raw value and parse it as a number. Invalid values become null."""
    observations = read_table(spark, data_dir, "series_observations").select(
        *OBSERVATION_KEY, "fetched_at", strip_quotes(col("raw_value")).alias("unquoted")
    )
    return observations.withColumn("value", to_number(col("unquoted")))


def current_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and the download count for each series and date."""
    observations = series.parse_cells(
        read_table(spark, data_dir, "series_observations")
    )
    return observations.groupBy(OBSERVATION_KEY).agg(
        max_by("value", "fetched_at").alias("value"),
        F.max("fetched_at").alias("fetched_at"),
        count_distinct("fetched_at").alias("download_count"),
    )


def align_series(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Align each series in the catalog to all dates in its group, flagging the dates it has observations for."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return panel.align_by_date(read_observations(spark, data_dir, today), catalog)


def interpolate_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the interior gaps of each series with a single quadratic spline over elapsed days."""
    return series.interpolate(read_observations(spark, data_dir))


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each series with the next non-null value."""
    return series.fill_backward(read_observations(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in each series with the previous non-null value."""
    return series.fill_forward(read_observations(spark, data_dir))


def resample_daily(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Resample each series to daily frequency over its date range, using the latest observation as of each day."""
    return series.resample(read_observations(spark, data_dir, today))


def prepare_daily_panel(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Clean each series in the catalog, align it with its group, fill gaps and resample to daily frequency."""
    catalog = read_table(spark, data_dir, "series_catalog")
    return panel.build_long_panel(read_observations(spark, data_dir, today), catalog)
