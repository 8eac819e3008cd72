"""Data quality checks for the downloaded data and the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    lag,
    lit,
    size,
    transform,
    when,
)

from macroframe.defaults import TODAY
from macroframe.operators.day_blocks import look_up_days
from macroframe.operators.reshape import union_all
from macroframe.parallelism import spread
from macroframe.plans.series.preparation import read_observations
from macroframe.schemas import DAILY_TABLES, DAY_KEY, GROUP_KEY
from macroframe.sources.series_files import ACCEPTED, classify_files, line_date
from macroframe.sources.tables import read_daily, read_table


def audit_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status and line counts of each landed file, to decide which downloads to retry."""
    files = classify_files(
        spread(read_table(spark, data_dir, "series_files")),
        read_table(spark, data_dir, "series_catalog"),
    )
    data_lines = when(
        col("status") == ACCEPTED, array_remove(F.slice("lines", 2, size("lines")), "")
    )
    parsed = files.withColumn("dates", transform(data_lines, line_date)).withColumn(
        "good", array_compact("dates")
    )
    valid_line_count = array_size("good").cast("bigint")
    return parsed.select(
        "file_id",
        "series_id",
        "status",
        valid_line_count.alias("good_lines"),
        (array_size("dates") - valid_line_count).alias("bad_lines"),
        (valid_line_count - array_size(array_distinct("good"))).alias("repeated_lines"),
        array_min("good").alias("first_date"),
        array_max("good").alias("last_date"),
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-null coverage and the longest gap for each series in the catalog or the download log."""
    known_date = when(col("value").isNotNull(), col("obs_date"))
    previous_date = lag("known_date").over(
        Window.partitionBy("series_id").orderBy("known_date")
    )
    coverage = (
        read_observations(spark, data_dir)
        .select("series_id", known_date.alias("known_date"))
        .withColumn("gap_days", datediff("known_date", previous_date))
        .groupBy("series_id")
        .agg(
            count("*").alias("date_count"),
            count("known_date").alias("known_count"),
            F.min("known_date").alias("first_known"),
            F.max("known_date").alias("last_known"),
            F.max("gap_days").alias("longest_gap_days"),
        )
    )
    catalog = read_table(spark, data_dir, "series_catalog").select(
        "series_id", lit(True).alias("is_listed")
    )
    return catalog.join(coverage, "series_id", "full").fillna(
        {"is_listed": False, "date_count": 0, "known_count": 0}
    )


def reconcile_stored_tables(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Count the downloaded values per series that are missing from the daily tables or differ from them.

    Stored rows stay in wide format for the join, and each observation looks up its measure in the matched row.
    """
    stored = union_all(
        read_daily(spark, data_dir, table).select(
            lit(table.name).alias("target_table"),
            *DAY_KEY,
            array(*table.measures).alias("cells")
        )
        for table in DAILY_TABLES
    )
    column_position = coalesce(
        *(
            when(
                col("target_table") == table.name,
                array_position(lit(table.tickers), col("ticker")),
            )
            for table in DAILY_TABLES
        )
    )
    catalog = read_table(spark, data_dir, "series_catalog").select(
        "series_id", *GROUP_KEY, (column_position - 1).cast("int").alias("cell_index")
    )
    stored_value = get("cells", col("cell_index"))
    return (
        read_observations(spark, data_dir, today)
        .filter(col("value").isNotNull())
        .join(catalog, "series_id")
        .transform(look_up_days, stored, GROUP_KEY)
        .groupBy("series_id")
        .agg(
            count("*").alias("observed_count"),
            count_if(stored_value.isNull()).alias("absent_count"),
            count_if(stored_value != col("value")).alias("differing_count"),
            F.max(F.abs(stored_value - col("value"))).alias("max_difference"),
        )
    )
