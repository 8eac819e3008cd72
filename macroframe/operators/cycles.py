"""Transformations for the business cycle table, which may contain duplicate phases under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from macroframe.operators.ranking import latest_by_key, running_total
from macroframe.schemas import CONTRACTION, EXPANSION

SPAN_KEY = ["area_id", "start_date", "end_date"]


def deduplicate_periods(cycles: DataFrame) -> DataFrame:
    """Drop rows with a null start or end date and deduplicate by span and phase, keeping the smallest ``cycle_id``."""
    dated_cycles = cycles.dropna(subset=["start_date", "end_date"])
    return dated_cycles.groupBy(*SPAN_KEY, "phase").agg(
        F.min("cycle_id").alias("cycle_id")
    )


def get_phase_spans(cycles: DataFrame, *phases: str) -> DataFrame:
    """Return the distinct date spans of the given phases (matched exactly), with their ``duration_days``."""
    spans = deduplicate_periods(cycles.filter(col("phase").isin(*phases))).drop(
        "cycle_id"
    )
    return spans.withColumn("duration_days", datediff("end_date", "start_date"))


def get_latest_full_cycles(cycles: DataFrame) -> DataFrame:
    """Return ``cycle_start`` and ``cycle_end`` of each area's latest full cycle: a contraction, then an expansion.

    The two phases are grouped by their shared trough date, so duplicate rows cause no join fan-out.
    """
    is_contraction = col("phase") == CONTRACTION
    trough = when(is_contraction, col("end_date")).otherwise(col("start_date"))
    full_cycles = (
        get_phase_spans(cycles, CONTRACTION, EXPANSION)
        .groupBy("area_id", trough.alias("trough"))
        .agg(
            F.max(when(is_contraction, col("start_date"))).alias("cycle_start"),
            F.max(when(~is_contraction, col("end_date"))).alias("cycle_end"),
        )
        .dropna()
    )
    return latest_by_key(
        full_cycles.drop("trough"), ["area_id"], ["cycle_start", "cycle_end"]
    )


def deduplicate_cycles(cycles: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only by id, keeping the smallest ``cycle_id``."""
    return cycles.groupBy(*SPAN_KEY, "peak_month", "trough_month", "phase").agg(
        F.min("cycle_id").alias("cycle_id")
    )


def number_cycles(cycles: DataFrame) -> DataFrame:
    """Deduplicate cycles and add ``cycle_no``, a row number per area ordered by start date with nulls last."""
    numbered = running_total(
        deduplicate_cycles(cycles),
        ["area_id"],
        col("start_date"),
        ["cycle_id"],
        lit(1),
        "cycle_no",
    )
    return numbered.withColumn("cycle_no", col("cycle_no").cast("int"))
