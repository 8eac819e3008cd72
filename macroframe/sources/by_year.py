"""A daily table partitioned and sorted for date lookups, analogous to a date index in a database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from macroframe.sources.versioned import VersionedTable


class YearPartitionedTable:
    """A table partitioned by calendar year, with each file sorted by date to enable row group skipping."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, partition_by="obs_year")

    def write(self, df: DataFrame) -> None:
        """Overwrite the year partitions present in ``df``, leaving the others unchanged.

        Range partitioning by date and area distributes a skewed year or day across many tasks.
        """
        self._table.replace_partitions(
            df.repartitionByRange("obs_date", "area_id")
            .withColumn("obs_year", year("obs_date"))
            .sortWithinPartitions("obs_year", "obs_date", "area_id")
        )

    def lookup(self, start_date: date, end_date: date) -> DataFrame:
        """Return rows from ``start_date`` to ``end_date`` inclusive, pruning partitions by year."""
        partition_filter = col("obs_year").between(start_date.year, end_date.year)
        return self._table.read().filter(
            partition_filter & col("obs_date").between(start_date, end_date)
        )
