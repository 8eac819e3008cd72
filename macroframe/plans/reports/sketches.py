"""Approximate summaries across all areas, using fixed-size mergeable sketches to avoid shuffling the input rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    explode,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    xxhash64,
    year,
)

from macroframe.functions.dates import month_start
from macroframe.functions.text import tokens
from macroframe.operators.reshape import summarize_measures
from macroframe.parallelism import spread
from macroframe.schemas import MATURITIES, OBSERVATION_KEY, YIELDS
from macroframe.sources.tables import read_daily, read_table

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# A theta sketch with 2**14 entries is exact up to that many distinct values, with about 0.8% error beyond that.
THETA_LOG_ENTRIES = 14


def approx_yield_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile yields per maturity and year.

    Each estimate is an observed value within ``rank_error`` of the target rank.
    """
    yearly_stats = summarize_measures(
        spread(read_daily(spark, data_dir, YIELDS)).withColumn(
            "obs_year", year("obs_date")
        ),
        ["obs_year"],
        MATURITIES,
        label="maturity",
        value_count="count({value})",
        quantiles=f"percentile_approx({{value}}, array{tuple(QUANTILES.values())}, {math.ceil(1 / rank_error)})",
    )
    estimates = (
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return yearly_stats.filter(col("value_count") > 0).select(
        "maturity", "obs_year", "value_count", *estimates
    )


def approx_download_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downloaded rows per month, with approximate distinct counts of series and data points."""

    def estimate_distinct_count(*columns: str) -> Column:
        return theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*columns), THETA_LOG_ENTRIES)
        )

    return (
        read_table(spark, data_dir, "series_observations")
        .groupBy(month_start(to_date("fetched_at")).alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            estimate_distinct_count("series_id").alias("series_estimate"),
            estimate_distinct_count(*OBSERVATION_KEY).alias("point_estimate"),
        )
    )


def approx_frequent_questions(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find normalized questions that make up at least ``share`` of all questions, as candidates for stored examples.

    A frequent-items sketch selects at most ``2 / share`` candidates, and a second pass counts only those,
    so the long tail of rare questions is never shuffled.
    """
    normalized = (
        read_table(spark, data_dir, "user_questions")
        .select(array_join(tokens(col("question")), " ").alias("wording"))
        .filter(col("wording") != "")
    )
    candidates = normalized.freqItems(["wording"], share / 2).select(
        explode("wording_freqItems").alias("wording")
    )
    return (
        normalized.join(broadcast(candidates), "wording", "left_semi")
        .groupBy("wording")
        .agg(count("*").alias("count_estimate"))
        .filter(col("count_estimate") / normalized.select(count("*")).scalar() >= share)
    )
