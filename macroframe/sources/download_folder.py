"""Bootstrap the input tables from a folder of downloaded CSV files, one per series and named after its ticker."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    named_struct,
    regexp_extract,
    xxhash64,
)

from macroframe.parallelism import never_broadcast, task_count
from macroframe.schemas import CONTRACTION, DAILY_TABLES, EXPANSION, SCHEMAS
from macroframe.session import create_isolated_session, create_small_df
from macroframe.sources.scratch import materialize

# Area ID for files at the root of the download folder and for the built-in business cycles.
UNITED_STATES = 1

# US business cycles from 1999 to 2022, as (peak, trough, start, end, phase).
US_BUSINESS_CYCLES = (
    ("1999-03-01", "2001-03-01", "1999-03-01", "2001-03-01", EXPANSION),
    ("2001-03-01", "2001-11-01", "2001-03-01", "2001-11-01", CONTRACTION),
    ("2001-11-01", "2007-12-01", "2001-11-01", "2007-12-01", EXPANSION),
    ("2007-12-01", "2009-06-01", "2007-12-01", "2009-06-01", CONTRACTION),
    ("2020-02-01", "2020-04-01", "2009-06-01", "2020-02-01", EXPANSION),
    ("2020-02-01", "2020-04-01", "2020-02-01", "2020-04-01", CONTRACTION),
    ("2021-12-01", "2022-03-31", "2020-04-01", "2022-03-11", EXPANSION),
)


def us_business_cycles(spark: SparkSession) -> DataFrame:
    """Return the built-in cycles as a ``business_cycles`` table."""
    rows = [
        (cycle_id, UNITED_STATES, *map(date.fromisoformat, dates), phase)
        for cycle_id, (*dates, phase) in enumerate(US_BUSINESS_CYCLES, 1)
    ]
    return create_small_df(spark, rows, SCHEMAS["business_cycles"])


def read_download_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return ``series_files`` and a ``series_catalog`` that lists all measures for every area with a file.

    Expects ``<path>/area_id=<id>/<TICKER>.csv``, or ``<path>/<TICKER>.csv`` for US-only data.
    There is one file per series, so no fetch timestamp is needed for deduplication.
    """
    # By default, Spark launches one listing task per area folder and one read task for every few small files.
    num_tasks = task_count(spark)
    session = create_isolated_session(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )
    raw_files = session.read.load(path, "binaryFile", pathGlobFilter="*.csv")
    # Spark lists empty files but skips them on read. Use the listing so that they still reach validation and fail.
    file_keys = materialize(
        create_small_df(
            spark, ([uri] for uri in _input_file_paths(raw_files)), "path string"
        ).select(_area_and_ticker_columns())
    )
    csv_text = make_valid_utf8(col("content").cast("string")).alias("csv_text")
    contents = raw_files.select(*_area_and_ticker_columns(), csv_text).coalesce(
        num_tasks
    )
    files = file_keys.join(never_broadcast(contents), file_keys.columns, "left").select(
        xxhash64(*file_keys.columns).alias("file_id"),
        _series_id(),
        lit(None).cast("timestamp_ntz").alias("fetched_at"),
        "csv_text",
    )
    catalog_entries = [
        named_struct(lit("target_table"), lit(table.name), lit("ticker"), lit(ticker))
        for table in DAILY_TABLES
        for ticker in table.tickers
    ]
    catalog = (
        file_keys.select("area_id")
        .distinct()
        .select("area_id", inline(array(*catalog_entries)))
    )
    return files, catalog.select(_series_id(), "*")


def _input_file_paths(df: DataFrame) -> list[str]:
    """Fetch ``inputFiles`` in one JVM call instead of one per file. Newline is a safe delimiter for URIs."""
    return (
        df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
        .mkString("\n")
        .splitlines()
    )


def _area_and_ticker_columns() -> list[Column]:
    area_id = regexp_extract("path", r"/area_id=(-?[0-9]+)/[^/]*$", 1).try_cast(
        "bigint"
    )
    ticker = regexp_extract("path", r"([^/]*)\.csv$", 1)
    return [
        coalesce(area_id, lit(UNITED_STATES)).alias("area_id"),
        ticker.alias("ticker"),
    ]


def _series_id() -> Column:
    return xxhash64("area_id", "ticker").alias("series_id")
