"""Business cycle reports over the daily tables. Phase intervals are start-inclusive and end-exclusive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lit,
    when,
)

from macroframe.operators.cycles import (
    SPAN_KEY,
    deduplicate_cycles,
    deduplicate_periods,
    get_phase_spans,
)
from macroframe.operators.day_blocks import distinct_days, join_days
from macroframe.operators.intervals import (
    join_intervals,
    values_as_of,
    resolve_overlaps,
)
from macroframe.operators.reshape import summarize_measures, union_all
from macroframe.schemas import (
    CONTRACTION,
    DAILY_TABLES,
    DAY_KEY,
    EXPANSION,
    INDICATORS,
    MATURITIES,
    YIELDS,
)
from macroframe.sources.scratch import job_folder
from macroframe.sources.tables import read_daily, read_table
from macroframe.sources.versioned import overwrite_table


def join_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each day's unemployment rate to every cycle phase that contains the day."""
    phases = deduplicate_periods(read_table(spark, data_dir, "business_cycles"))
    joined = join_intervals(read_daily(spark, data_dir, INDICATORS), phases)
    return joined.select(*DAY_KEY, "cycle_id", "phase", "unrate")


def curve_avg_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean yield per maturity and cycle phase."""
    phases = deduplicate_periods(read_table(spark, data_dir, "business_cycles"))
    return summarize_measures(
        join_intervals(read_daily(spark, data_dir, YIELDS), phases),
        ["cycle_id", "area_id", "phase"],
        MATURITIES,
        label="maturity",
        day_count="count({value})",
        mean_yield="avg({value})",
    ).select("cycle_id", "maturity", "area_id", "phase", "day_count", "mean_yield")


def phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each area's expansions and contractions and summarize their durations."""
    spans = get_phase_spans(
        read_table(spark, data_dir, "business_cycles"), EXPANSION, CONTRACTION
    )
    return spans.groupBy("area_id", "phase").agg(
        count("*").alias("period_count"),
        F.min("duration_days").alias("shortest_days"),
        F.max("duration_days").alias("longest_days"),
        avg("duration_days").alias("mean_days"),
    )


def audit_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag data quality issues in the manually maintained cycles table, which reports assume is correct.

    ``finding`` is the first that applies: repeated (duplicate of a row with a lower id), undated, reversed
    (``start_date >= end_date``), unknown_phase, overlap or gap. For the last two, ``days`` is the distance
    between the row's start date and the latest end date among the area's phases that started earlier.
    """
    cycles = read_table(spark, data_dir, "business_cycles")
    start = col("start_date")
    end = col("end_date")
    gap_days = datediff("start_date", "covered_until")
    preceding_window = (
        Window.partitionBy("area_id")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage = (
        cycles.filter(start < end)
        .groupBy("area_id", "start_date")
        .agg(F.max(end).alias("end_date"))
        .select(
            "area_id",
            "start_date",
            F.max(end).over(preceding_window).alias("covered_until"),
        )
    )
    deduplicated = deduplicate_cycles(cycles).select(
        "cycle_id", lit(True).alias("is_original")
    )
    finding = (
        when(col("is_original").isNull(), "repeated")
        .when(start.isNull() | end.isNull(), "undated")
        .when(start >= end, "reversed")
        .when(
            col("phase").isNull() | ~col("phase").isin(EXPANSION, CONTRACTION),
            "unknown_phase",
        )
        .when(gap_days < 0, "overlap")
        .when(gap_days > 0, "gap")
    )
    gap_or_overlap_days = when(
        col("finding").isin("overlap", "gap"), F.abs(gap_days)
    ).alias("days")
    return (
        cycles.join(deduplicated, "cycle_id", "left")
        .join(coverage, ["area_id", "start_date"], "left")
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
        .select("cycle_id", "area_id", "finding", gap_or_overlap_days)
    )


def daily_macro_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a wide table with all measures of the three daily tables and each day's cycle phase.

    Includes every day present in any of the tables. Where phases overlap, the one that started last applies.
    """
    daily_dfs = [read_daily(spark, data_dir, table) for table in DAILY_TABLES]
    date_spine = distinct_days(
        union_all(df.select(DAY_KEY) for df in daily_dfs), ["area_id"]
    )
    cycles = read_table(spark, data_dir, "business_cycles").select(
        *SPAN_KEY, "cycle_id", "phase"
    )
    daily_phases = join_intervals(
        date_spine, resolve_overlaps(cycles, ["start_date", "cycle_id"]), "left"
    )
    joined = join_days(daily_phases.select(*DAY_KEY, "phase"), daily_dfs, ["area_id"])
    measures = [name for table in DAILY_TABLES for name in table.measures]
    return overwrite_table(
        joined.select(*DAY_KEY, *measures, "phase"),
        job_folder(spark, location),
        "daily_macro",
    )


def inversion_lead_times(
    spark: SparkSession, data_dir: str, lookback_days: int = 730
) -> DataFrame:
    """Find the first yield curve inversion, if any, in each recession's lookback period, and its lead time."""
    recession_key = ["area_id", "end_date"]
    lookback_periods = (
        read_table(spark, data_dir, "business_cycles")
        .filter((col("phase") == CONTRACTION) & col("start_date").isNotNull())
        .select("area_id", col("start_date").alias("end_date"))
        .distinct()
        .withColumn("start_date", date_sub("end_date", lookback_days))
    )
    is_inverted = col("dgs10") < col("dgs2")
    inversion_stats = (
        join_intervals(read_daily(spark, data_dir, YIELDS), lookback_periods)
        .groupBy(recession_key)
        .agg(
            count(is_inverted).alias("known_days"),
            count_if(is_inverted).alias("inverted_days"),
            F.min(when(is_inverted, col("obs_date"))).alias("first_inversion"),
        )
    )
    return (
        lookback_periods.select(recession_key)
        .join(inversion_stats, recession_key, "left")
        .fillna(0, ["known_days", "inverted_days"])
        .withColumnRenamed("end_date", "start_date")
        .withColumn("lead_days", datediff("start_date", "first_inversion"))
    )


def contraction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator as of the start and end of every recession, with its minimum and maximum in between."""
    indicators = read_daily(spark, data_dir, INDICATORS)
    recessions = get_phase_spans(
        read_table(spark, data_dir, "business_cycles"), CONTRACTION
    ).select(SPAN_KEY)
    extremes = summarize_measures(
        join_intervals(indicators, recessions),
        SPAN_KEY,
        INDICATORS.measures,
        min_value="min({value})",
        max_value="max({value})",
    ).filter(col("min_value").isNotNull())

    boundaries = recessions.select(
        "area_id", explode(array("start_date", "end_date")).alias("obs_date")
    )
    as_of_values = values_as_of(indicators, boundaries, INDICATORS.measures).unpivot(
        DAY_KEY, None, "measure", "value"
    )
    start_values = as_of_values.withColumnsRenamed(
        {"obs_date": "start_date", "value": "start_value"}
    )
    end_values = as_of_values.withColumnsRenamed(
        {"obs_date": "end_date", "value": "end_value"}
    )
    change = (col("end_value") - col("start_value")).alias("value_change")
    return (
        extremes.join(start_values, ["area_id", "start_date", "measure"])
        .join(end_values, ["area_id", "end_date", "measure"])
        .select(
            *SPAN_KEY,
            "measure",
            "start_value",
            "end_value",
            change,
            "min_value",
            "max_value"
        )
    )
