"""Load the daily tables from the download log or from landed files.

A new observation changes the spline and revises earlier days, so loads cannot be append-only. The log and the
landed files table hold the full download history, so loading from them overwrites a table. A download folder holds
only the latest downloads, so loading from it overwrites just the affected groups. All loads are idempotent.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from macroframe.defaults import TODAY, run_date
from macroframe.operators.embedding import hashed_token_model
from macroframe.operators.keys import bloom_filter_rows, require_primary_key
from macroframe.operators.panel import build_wide_panels
from macroframe.operators.ranking import latest_by_key
from macroframe.operators.reshape import summarize_measures, union_all
from macroframe.operators.series import filter_load_range, latest_values_for_series
from macroframe.parallelism import run_concurrently, spread
from macroframe.plans.loading.warehouse import Warehouse, load_each
from macroframe.plans.retrieval.starters import add_starter_examples
from macroframe.schemas import (
    DAILY_TABLES,
    DAY_KEY,
    GROUP_KEY,
    OBSERVATION_KEY,
    PRODUCTION,
    YIELDS,
    DailyTable,
)
from macroframe.sources.download_folder import read_download_folder, us_business_cycles
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.series_files import (
    CELL_VERSION,
    classify_files,
    valid_cells,
    parse_lines,
    invalid_lines,
)
from macroframe.sources.staging_csv import StagingFolder
from macroframe.sources.tables import queryable_tables, read_table
from macroframe.sources.versioned import VersionedTable, quarantine

CELL_SCHEMA = "series_id bigint, obs_date date, value double"


def load_groups(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    today: date = TODAY,
    run_id: str | None = None,
) -> DataFrame:
    """Run the main load: set up the tables, build and write all groups, and summarize the stored data.

    The log is read once for all three tables. A failure in one table is logged and does not block the
    others; ``LoadFailed`` is raised once they finish. Rerunning with the same ``run_id`` skips the
    tables that the interrupted run already loaded.
    """
    warehouse = Warehouse(spark, location)
    pending_tables = [
        t
        for t in DAILY_TABLES
        if run_id is None or warehouse.daily(t).notes.get("run_id") != run_id
    ]
    _, panels = run_concurrently(
        spark,
        [
            lambda: warehouse.set_up(read_table(spark, data_dir, "business_cycles")),
            lambda: (
                _panels_from_log(spark, data_dir, pending_tables, today)
                if pending_tables
                else {}
            ),
        ],
    )
    _write_tables(
        spark,
        panels,
        lambda table, df: warehouse.daily(table).replace(df, run_id=run_id),
    )
    return _summarize_warehouse(warehouse)


def load_download_folder(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Load a folder of ``<TICKER>.csv`` downloads, up to ``today`` or the run date, and return all daily rows.

    Observations are upserted into those from earlier loads, and each affected group is rebuilt from its full
    history. A rejected, missing or truncated file therefore never deletes existing data.

    No other input is required: a location without business cycles is seeded with the US cycles, and every area
    is seeded with the starter examples.
    """
    warehouse = Warehouse(spark, location)
    today = today or run_date()
    if not warehouse.cycles().exists:
        warehouse.set_up(us_business_cycles(spark))
    files, catalog = read_download_folder(spark, data_dir)
    cell_table = VersionedTable(
        spark, f"{warehouse.location}/downloaded_cells", CELL_SCHEMA
    )
    upserted = cell_table.upsert(
        _read_latest_cells(classify_files(files, catalog), warehouse.location, today),
        by=OBSERVATION_KEY,
    )

    affected_groups = catalog.join(
        upserted.select("series_id").distinct(), "series_id"
    ).select(GROUP_KEY)
    affected_series = materialize(catalog.join(affected_groups, GROUP_KEY, "left_semi"))
    panels = build_wide_panels(
        bloom_filter_rows(cell_table.read(), affected_series, "series_id"),
        affected_series,
        DAILY_TABLES,
    )
    _write_tables(
        spark,
        panels,
        lambda table, df: warehouse.daily(table).upsert(df, by=["area_id"]),
    )

    add_starter_examples(
        queryable_tables(spark, warehouse.location),
        warehouse.location,
        hashed_token_model(),
        today,
    )
    return union_all(
        warehouse.daily(t).read().select(lit(t.name).alias("target_table"), "*")
        for t in DAILY_TABLES
    )


def load_production(
    spark: SparkSession, data_dir: str, location: str | None = None, today: date = TODAY
) -> DataFrame:
    """Load the production table via staging files, mapping each series to the column of the same name."""
    warehouse = Warehouse(spark, location)
    staging = StagingFolder(spark, warehouse.location, PRODUCTION)
    staged = staging.write(
        _panels_from_log(spark, data_dir, [PRODUCTION], today)[PRODUCTION]
    )
    return warehouse.daily(PRODUCTION).replace(
        require_primary_key(staging.as_rows(staged), DAY_KEY)
    )


def read_series(
    spark: SparkSession, data_dir: str, location: str | None = None, today: date = TODAY
) -> DataFrame:
    """Parse the valid lines of the landed files into typed rows. Rejected files and invalid lines are quarantined."""
    files, catalog = (
        read_table(spark, data_dir, name) for name in ("series_files", "series_catalog")
    )
    return _read_valid_cells(
        classify_files(spread(files), catalog), job_folder(spark, location), today
    )


def load_yield_files(
    spark: SparkSession, data_dir: str, location: str | None = None, today: date = TODAY
) -> DataFrame:
    """Overwrite the yield table from the landed files, using the most recently fetched line per series and date."""
    warehouse = Warehouse(spark, location)
    files, catalog = (
        read_table(spark, data_dir, name) for name in ("series_files", "series_catalog")
    )
    candidate_files = classify_files(spread(files), catalog).filter(
        _in_target_tables([YIELDS]) | col("target_table").isNull()
    )
    panels = build_wide_panels(
        _read_latest_cells(candidate_files, warehouse.location, today),
        catalog,
        [YIELDS],
    )
    _write_tables(spark, panels, lambda table, df: warehouse.daily(table).replace(df))
    return warehouse.daily(YIELDS).read()


def _read_latest_cells(
    classified_files: DataFrame, location: str, today: date
) -> DataFrame:
    return latest_by_key(
        _read_valid_cells(classified_files, location, today),
        OBSERVATION_KEY,
        CELL_VERSION,
    )


def _in_target_tables(tables: Sequence[DailyTable]) -> Column:
    return col("target_table").isin([table.name for table in tables])


def _write_tables(
    spark: SparkSession,
    panels: dict[DailyTable, DataFrame],
    write_fn: Callable[[DailyTable, DataFrame], DataFrame],
) -> None:
    def load_table(table: DailyTable) -> None:
        write_fn(table, require_primary_key(panels[table], DAY_KEY))

    load_each(spark, {table.name: partial(load_table, table) for table in panels})


def _read_valid_cells(
    classified_files: DataFrame, location: str, today: date
) -> DataFrame:
    lines = materialize(parse_lines(classified_files))
    quarantine(invalid_lines(lines), location, "series_files")
    return valid_cells(lines, today)


def _panels_from_log(
    spark: SparkSession, data_dir: str, tables: Sequence[DailyTable], today: date
) -> dict[DailyTable, DataFrame]:
    target_series = read_table(spark, data_dir, "series_catalog").filter(
        _in_target_tables(tables)
    )
    downloads = filter_load_range(
        read_table(spark, data_dir, "series_observations"), today
    )
    return build_wide_panels(
        latest_values_for_series(target_series, downloads), target_series, tables
    )


def _summarize_warehouse(warehouse: Warehouse) -> DataFrame:
    """Read back the stored tables and return summary statistics, one row per table, area and measure."""
    return union_all(
        summarize_measures(
            warehouse.daily(table).read(),
            ["area_id"],
            table.measures,
            day_count="count(*)",
            first_date="min(obs_date)",
            last_date="max(obs_date)",
            known_count="count({value})",
            min_value="min({value})",
            mean_value="avg({value})",
            max_value="max({value})",
        ).select(lit(table.name).alias("target_table"), "*")
        for table in DAILY_TABLES
    )
