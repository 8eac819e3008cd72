"""Per-series forecasts, as an alternative to the forward-filled values in the daily tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, regr_intercept, regr_slope

from macroframe.defaults import TODAY
from macroframe.plans.series.preparation import read_observations


def forecast_series(
    spark: SparkSession, data_dir: str, today: date = TODAY, min_pairs: int = 10
) -> DataFrame:
    """Fit an AR(1) model to the non-null values of each series and forecast one step ahead."""
    lagged_pairs = (
        read_observations(spark, data_dir, today)
        .filter(col("value").isNotNull())
        .withColumn(
            "earlier",
            lag("value").over(Window.partitionBy("series_id").orderBy("obs_date")),
        )
        .filter(col("earlier").isNotNull())
    )
    fits = lagged_pairs.groupBy("series_id").agg(
        count("*").alias("pair_count"),
        regr_intercept("value", "earlier").alias("intercept"),
        regr_slope("value", "earlier").alias("slope"),
        F.max("obs_date").alias("last_date"),
        max_by("value", "obs_date").alias("last_value"),
        (F.min("earlier") < F.max("earlier")).alias("varies"),
    )
    return (
        fits.filter((col("pair_count") >= min_pairs) & col("varies"))
        .withColumn("forecast", col("intercept") + col("slope") * col("last_value"))
        .drop("last_value", "varies")
    )
