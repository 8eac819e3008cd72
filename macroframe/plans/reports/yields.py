"""Yield time series reports. An area has at most one row per day, which bounds the size of each window partition."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    lag,
    lit,
    row_number,
)

from macroframe.functions.dates import shift_months
from macroframe.operators.ranking import number_rows, top_k
from macroframe.operators.reshape import summarize_measures
from macroframe.parallelism import never_broadcast
from macroframe.schemas import DAY_KEY, MATURITIES, YIELDS
from macroframe.sources.scratch import materialize
from macroframe.sources.tables import read_daily


def six_month_change(
    spark: SparkSession, data_dir: str, months: int = 6, overflow: bool = False
) -> DataFrame:
    """Compare each day's two-year yield with the yield ``months`` months earlier (see ``shift_months``)."""
    yields = read_daily(spark, data_dir, YIELDS).select(*DAY_KEY, "dgs2")
    earlier_yields = yields.withColumnsRenamed(
        {"obs_date": "earlier_date", "dgs2": "earlier_dgs2"}
    )
    change = (col("dgs2") - col("earlier_dgs2")).alias("dgs2_change")
    return (
        yields.withColumn(
            "earlier_date", shift_months(col("obs_date"), -months, overflow)
        )
        .join(never_broadcast(earlier_yields), ["area_id", "earlier_date"], "left")
        .select(*DAY_KEY, "dgs2", "earlier_date", "earlier_dgs2", change)
    )


def largest_yield_moves(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each maturity's ``k`` largest changes between consecutive calendar days, across all areas.

    Changes are ranked by absolute value. The ``k``-th largest per-area maximum is a lower bound for the top ``k``,
    so aggregating that threshold first prunes nearly all rows before the sort.
    """
    date_window = Window.partitionBy("area_id").orderBy("obs_date")
    changes = read_daily(spark, data_dir, YIELDS).select(
        *DAY_KEY,
        datediff("obs_date", lag("obs_date").over(date_window)).alias("days_apart"),
        *((col(name) - lag(name).over(date_window)).alias(name) for name in MATURITIES),
    )
    daily_changes = materialize(changes.filter(col("days_apart") == 1))

    area_maxima = summarize_measures(
        daily_changes,
        ["area_id"],
        MATURITIES,
        label="maturity",
        bar="max(abs({value}))",
    )
    thresholds = top_k(area_maxima, ["maturity"], [desc("bar")], k).filter(
        col("place") == k
    )
    candidates = (
        daily_changes.unpivot(DAY_KEY, list(MATURITIES), "maturity", "yield_move")
        .join(broadcast(thresholds.select("maturity", "bar")), "maturity", "left")
        .filter(F.abs("yield_move") >= coalesce("bar", lit(0.0)))
    )
    largest = top_k(candidates, ["maturity"], [F.abs("yield_move").desc(), *DAY_KEY], k)
    return largest.select("maturity", "place", *DAY_KEY, "yield_move")


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all two- and ten-year yields with a global row number, ordered by date and area."""
    yields = read_daily(spark, data_dir, YIELDS).select(*DAY_KEY, "dgs2", "dgs10")
    return number_rows(yields, ["obs_date", "area_id"], "row_no")


def curve_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive days on which an area's ten-year yield was below its two-year yield."""
    spreads = read_daily(spark, data_dir, YIELDS).select(
        *DAY_KEY, (col("dgs10") - col("dgs2")).alias("spread")
    )
    # Gaps and islands: the date minus the row number is constant within a run of consecutive inverted days.
    run_key = date_sub(
        "obs_date", row_number().over(Window.partitionBy("area_id").orderBy("obs_date"))
    )
    runs = (
        spreads.filter(col("spread") < 0)
        .withColumn("run", run_key)
        .groupBy("area_id", "run")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count("*").cast("int").alias("day_count"),
            F.min("spread").alias("deepest_spread"),
        )
    )
    latest_dates = spreads.groupBy("area_id").agg(F.max("obs_date").alias("table_end"))
    return (
        runs.join(latest_dates, "area_id")
        .withColumn("is_ongoing", col("last_date") == col("table_end"))
        .drop("run", "table_end")
    )
