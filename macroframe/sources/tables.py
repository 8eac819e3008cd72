"""Read a job's input tables.

A data directory stores each table either as ``<name>.parquet`` (a file or a directory) or as a versioned
table ``<name>``, so the loader's output location can be queried like any other data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from macroframe.functions.numbers import finite
from macroframe.schemas import DAILY_TABLES, DAY_KEY, SCHEMAS, DailyTable
from macroframe.sources.files import Folder
from macroframe.sources.versioned import VersionedTable


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if ``declared`` is False."""
    folder = Folder(spark, data_dir)
    if not folder.has(f"{name}.parquet"):
        return VersionedTable(spark, folder / name).read()
    reader = spark.read.schema(SCHEMAS[name]) if declared else spark.read
    return reader.parquet(folder / f"{name}.parquet")


def read_daily(spark: SparkSession, data_dir: str, table: DailyTable) -> DataFrame:
    """Read a daily table, replacing NaN and infinities with null so they do not propagate into aggregates."""
    return read_table(spark, data_dir, table.name).select(
        *DAY_KEY, *map(finite, table.measures)
    )


def queryable_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the tables used to answer user questions, keyed by name."""
    daily_dfs = {
        table.name: read_daily(spark, data_dir, table) for table in DAILY_TABLES
    }
    return daily_dfs | {
        "business_cycles": read_table(spark, data_dir, "business_cycles")
    }
