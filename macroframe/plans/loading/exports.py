"""Export daily tables for downstream consumers as staging CSV or year-partitioned tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from macroframe.schemas import DAY_KEY, PRODUCTION, YIELDS, DailyTable
from macroframe.sources.by_year import YearPartitionedTable
from macroframe.sources.scratch import job_folder
from macroframe.sources.staging_csv import StagingFolder
from macroframe.sources.tables import read_daily


def write_staging_csv(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    table: DailyTable = PRODUCTION,
) -> DataFrame:
    """Export a table as headerless staging CSV partitioned by area, and return it with positional column names."""
    staged = StagingFolder(spark, job_folder(spark, location), table).write(
        read_daily(spark, data_dir, table)
    )
    return staged.withColumnsRenamed(
        {
            name: f"field_{position}"
            for position, name in enumerate(table.fetch_order, 1)
        }
    )


def write_date_partitioned(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    table: DailyTable = YIELDS,
    first: date = date(2022, 10, 1),
    last: date = date(2023, 3, 31),
) -> DataFrame:
    """Write a table partitioned by year, and read back the rows from ``first`` to ``last`` inclusive."""
    partitioned_table = YearPartitionedTable(
        spark, f"{job_folder(spark, location)}/{table.name}_by_year"
    )
    partitioned_table.write(read_daily(spark, data_dir, table))
    return partitioned_table.lookup(first, last).select(
        *DAY_KEY, "obs_year", *table.measures
    )
