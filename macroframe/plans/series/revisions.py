"""Point-in-time queries on the download log. Unlike the daily tables, these jobs avoid look-ahead bias."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from macroframe.functions.dates import timestamp_ntz_literal, time_bucket
from macroframe.operators.series import parse_cells
from macroframe.parallelism import skew_join, spread_by
from macroframe.schemas import OBSERVATION_KEY
from macroframe.sources.scratch import materialize
from macroframe.sources.tables import read_table

MONTHLY_CUTOFFS = tuple(date(2023, month, 1) for month in range(2, 9))
HOUR_KEY = [*OBSERVATION_KEY, "hour"]


def point_in_time_values(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = MONTHLY_CUTOFFS
) -> DataFrame:
    """Return each series' latest value as of the start of each cutoff date, along with its final revision.

    Only an observation's last download between two cutoffs matters, so the log is deduplicated first. Rows stay
    in long format, each valid until superseded; a column per cutoff is only added when aggregating by series.
    """
    cutoff_ts = {
        cutoff: timestamp_ntz_literal(datetime.combine(cutoff, time()))
        for cutoff in cutoffs
    }
    fetched_at = col("fetched_at")
    obs_date = col("obs_date")
    replaced_at = col("replaced_at")
    period = sum(((fetched_at >= ts).cast("int") for ts in cutoff_ts.values()), lit(0))
    newest_first = Window.partitionBy(OBSERVATION_KEY).orderBy(fetched_at.desc())
    final_value = first("value").over(
        newest_first.rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_snapshot(cutoff: date) -> Column:
        is_current = (fetched_at < cutoff_ts[cutoff]) & (
            replaced_at.isNull() | (replaced_at >= cutoff_ts[cutoff])
        )
        known_date = when(
            is_current & (obs_date < cutoff) & col("value").isNotNull(), obs_date
        )
        return struct(
            lit(cutoff).alias("cutoff_date"),
            F.max(known_date).alias("obs_date"),
            max_by("value", known_date).alias("known_value"),
            max_by("final_value", known_date).alias("final_value"),
        )

    return (
        parse_cells(read_table(spark, data_dir, "series_observations"))
        .groupBy(*OBSERVATION_KEY, period.alias("period"))
        .agg(
            max_by("value", fetched_at).alias("value"),
            F.max(fetched_at).alias("fetched_at"),
        )
        .transform(spread_by, "series_id")
        .withColumns(
            {
                "replaced_at": lag(fetched_at).over(newest_first),
                "final_value": final_value,
            }
        )
        .groupBy("series_id")
        .agg(array(*map(build_snapshot, cutoff_ts)).alias("figures"))
        .select("series_id", inline("figures"))
        .filter(obs_date.isNotNull())
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every download that changed the value for a series and date, including changes to or from null.

    A polled series has an unbounded number of downloads per date, so they are compared in hourly buckets. The
    window that carries the last value and revision count forward then processes only one summary row per hour.
    """
    downloads = parse_cells(read_table(spark, data_dir, "series_observations"))
    changes = materialize(_changes_within_hours(_revised_cells(downloads)))
    is_first_in_hour = col("change_no") == 0
    return (
        changes.join(_carry_across_hours(changes), HOUR_KEY)
        .filter(~is_first_in_hour | col("opens_with_change"))
        .select(
            *OBSERVATION_KEY,
            (col("opening_revision_no") + col("change_no"))
            .cast("int")
            .alias("revision_no"),
            "fetched_at",
            when(is_first_in_hour, col("carried_value"))
            .otherwise(col("old_value"))
            .alias("old_value"),
            col("value").alias("new_value"),
        )
    )


def _changes_within_hours(downloads: DataFrame) -> DataFrame:
    """Keep each hour's first download (``change_no`` 0) and any later ones that differ from the previous value."""
    hour_window = Window.partitionBy(HOUR_KEY).orderBy("fetched_at")
    return (
        downloads.withColumn("hour", time_bucket(col("fetched_at"), 3600))
        .withColumns(
            {
                "is_first": row_number().over(hour_window) == 1,
                "old_value": lag("value").over(hour_window),
            }
        )
        .filter(col("is_first") | ~col("value").eqNullSafe(col("old_value")))
        .withColumn("change_no", row_number().over(hour_window) - 1)
    )


def _carry_across_hours(changes: DataFrame) -> DataFrame:
    """Compute each hour's prior value, whether its first download changes it, and the revision count at that point."""
    observation_window = Window.partitionBy(OBSERVATION_KEY).orderBy("hour")
    has_changed = ~col("opening_value").eqNullSafe(col("carried_value"))
    revision_count = col("later_changes") + col("opens_with_change").cast("int")
    return (
        changes.groupBy(HOUR_KEY)
        .agg(
            min_by("value", "change_no").alias("opening_value"),
            max_by("value", "change_no").alias("closing_value"),
            F.max("change_no").alias("later_changes"),
        )
        .withColumn("carried_value", lag("closing_value").over(observation_window))
        .withColumn(
            "opens_with_change",
            (row_number().over(observation_window) > 1) & has_changed,
        )
        .withColumn(
            "opening_revision_no",
            F.sum(revision_count).over(observation_window) - col("later_changes"),
        )
    )


def _revised_cells(df: DataFrame) -> DataFrame:
    """Return deduplicated rows for the few observations whose value differs between downloads."""
    is_revised = (F.min("value") < F.max("value")) | count("value").between(
        1, count("*") - 1
    )
    revised = (
        df.groupBy(OBSERVATION_KEY).agg(is_revised.alias("disagree")).filter("disagree")
    )
    return spread_by(
        skew_join(df, revised, OBSERVATION_KEY, "left_semi"),
        *OBSERVATION_KEY,
        "fetched_at",
    ).distinct()
