"""Streaming jobs for the download feed: current values, latest readings, the indicator table and feed health."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    max_by,
    pmod,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from macroframe.defaults import TODAY
from macroframe.functions.numbers import MISSING_CELL, cell_value
from macroframe.operators.keys import bloom_filter_rows
from macroframe.operators.panel import measure_members, build_wide_panels
from macroframe.operators.series import filter_load_range, parse_cells
from macroframe.parallelism import never_broadcast, skew_join
from macroframe.schemas import INDICATORS, OBSERVATION_KEY, DailyTable
from macroframe.sources.scratch import checkpoint, job_folder, materialize
from macroframe.sources.series_files import (
    CELL_VERSION,
    classify_files,
    valid_cells,
    parse_lines,
    invalid_lines,
)
from macroframe.sources.tables import read_table
from macroframe.sources.versioned import VersionedTable
from macroframe.streaming.current_values import current_values_writer
from macroframe.streaming.replay import DEFAULT_BATCH_COUNT, for_each_batch, replay

FILE_CELL_SCHEMA = "series_id bigint, obs_date date, value double, fetched_at timestamp_ntz, file_id bigint, line_no int"
READING_SCHEMA = (
    "series_id bigint, obs_date date, value double, last_fetched_at timestamp_ntz"
)

SALT_BUCKETS = 16
CELL_KINDS = ("number", "missing", "junk")
COUNT_COLUMNS = [f"{kind}_count" for kind in ("download", *CELL_KINDS)]
DOWNLOAD_KEY = ["series_id", "fetched_at"]
_COUNT_FIELDS_DDL = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
DOWNLOAD_SCHEMA = (
    f"series_id bigint, fetched_at timestamp_ntz, fetch_date date, {_COUNT_FIELDS_DDL}"
)
HEALTH_SCHEMA = f"fetch_date date, target_table string, {_COUNT_FIELDS_DDL}"


def follow_series_files(
    files: DataFrame, catalog: DataFrame, location: str
) -> DataStreamWriter:
    """Maintain ``series_values``, the latest fetched line per series and date, and quarantine rejected input.

    Future-dated rows are retained; readers apply their own cutoff date.
    """
    spark = files.sparkSession
    values_table = VersionedTable(
        spark, f"{location}/series_values", FILE_CELL_SCHEMA
    ).create()
    quarantine_table = VersionedTable(spark, f"{location}/quarantine/series_stream")

    # Give each rejected line its own grouping key so that a single query can write both tables.
    rejection_key = when(
        col("reason").isNotNull(), concat_ws(":", "file_id", "line_no")
    ).alias("refusal")
    latest_record = F.max(struct(*CELL_VERSION, "value", "reason", "line")).alias(
        "newest"
    )
    lines_df = (
        parse_lines(classify_files(files, catalog))
        .groupBy(*OBSERVATION_KEY, rejection_key)
        .agg(latest_record)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(batch_df.select(*OBSERVATION_KEY, "newest.*"))
        quarantine_table.upsert(invalid_lines(updates_df), by=["file_id"])
        values_table.upsert(valid_cells(updates_df, date.max), by=OBSERVATION_KEY)
        quarantine_table.discard_superseded()
        values_table.discard_superseded()

    return for_each_batch(
        lines_df, upsert_batch, f"{location}/checkpoints/series_values"
    )


def follow_latest_readings(
    downloads: DataFrame, location: str, today: date | None = None
) -> DataStreamWriter:
    """Maintain ``latest_readings``: the latest non-null value per series as of ``today`` (default: batch run date)."""
    readings_table = VersionedTable(
        downloads.sparkSession, f"{location}/latest_readings", READING_SCHEMA
    ).create()

    def get_latest_readings(current_df: DataFrame, as_of_date: date) -> DataFrame:
        valid_date = when(
            col("value").isNotNull() & (col("obs_date") <= as_of_date), col("obs_date")
        )
        return current_df.groupBy("series_id").agg(
            F.max(valid_date).alias("obs_date"),
            max_by("value", valid_date).alias("value"),
            F.max("fetched_at").alias("last_fetched_at"),
        )

    checkpoint_path = f"{location}/checkpoints/latest_readings"
    return current_values_writer(
        parse_cells(downloads),
        "series_id",
        get_latest_readings,
        readings_table,
        checkpoint_path,
        today,
    )


def follow_daily_table(
    downloads: DataFrame,
    catalog: DataFrame,
    table: DailyTable,
    location: str,
    today: date | None = None,
) -> DataStreamWriter:
    """Maintain a daily table through ``today`` (default: each batch's run date).

    New points revise historical values, so each affected area is recomputed from all data the stream has seen for it.
    The stream should therefore start from the beginning of the download log.
    """
    output_table = VersionedTable(
        downloads.sparkSession, f"{location}/{table.name}", table.schema
    ).create()

    # Series with no output column contribute only dates. Map them to one placeholder ID per area to bound state size.
    members_df = measure_members(catalog, [table])
    placeholders_df = (
        members_df.filter("is_wanted IS NULL")
        .groupBy("area_id")
        .agg(F.min("series_id").alias("stand_in"))
    )
    mapped_id = (
        when(col("is_wanted"), col("series_id"))
        .otherwise(col("stand_in"))
        .alias("kept_as")
    )
    mapping_df = materialize(
        skew_join(members_df, placeholders_df, "area_id", "left").select(
            "series_id", "area_id", mapped_id
        )
    )
    cells_df = parse_cells(_salted_join_catalog(downloads, mapping_df)).withColumn(
        "series_id", col("kept_as")
    )

    def build_panel(current_df: DataFrame, as_of_date: date) -> DataFrame:
        current_df = checkpoint(filter_load_range(current_df, as_of_date))
        affected_catalog_df = skew_join(
            catalog, current_df.select("area_id").distinct(), "area_id", "left_semi"
        )
        return build_wide_panels(current_df, affected_catalog_df, [table])[table]

    return current_values_writer(
        cells_df,
        "area_id",
        build_panel,
        output_table,
        f"{location}/checkpoints/{table.name}",
        today,
    )


def follow_download_health(
    downloads: DataFrame, catalog: DataFrame, location: str
) -> DataStreamWriter:
    """Maintain ``download_health``: counts of numeric, missing and invalid cells per day and table.

    Each download's state is one set of dates per cell kind, so it is bounded by the number of dates and duplicate rows
    have no effect. The set sizes are stored in ``download_counts``, from which each batch re-aggregates affected days.
    """
    counts_table = VersionedTable(
        downloads.sparkSession, f"{location}/download_counts", DOWNLOAD_SCHEMA
    ).create()
    health_table = VersionedTable(
        downloads.sparkSession, f"{location}/download_health", HEALTH_SCHEMA
    ).create()
    raw_value = col("raw_value")
    cell_kind = (
        when(raw_value.isNull() | (raw_value == MISSING_CELL), "missing")
        .when(cell_value(raw_value).isNotNull(), "number")
        .otherwise("junk")
    )
    dates_by_kind = {
        kind: collect_set(when(col("kind") == kind, col("obs_date")))
        for kind in CELL_KINDS
    }
    counts_df = (
        downloads.withColumn("kind", cell_kind)
        .groupBy(DOWNLOAD_KEY)
        .agg(
            *(
                size(dates).alias(f"{kind}_count")
                for kind, dates in dates_by_kind.items()
            )
        )
        .withColumns(
            {"fetch_date": col("fetched_at").cast("date"), "download_count": lit(1)}
        )
    )
    lookup_df = never_broadcast(catalog.select("series_id", "target_table"))
    key_cols = ["fetch_date", "target_table"]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserted_df = counts_table.upsert(batch_df, by=DOWNLOAD_KEY)
        affected_df = bloom_filter_rows(counts_table.read(), upserted_df, "fetch_date")
        joined_df = affected_df.join(lookup_df, "series_id", "left").fillna(
            {"target_table": "unlisted"}
        )
        health_table.upsert(
            joined_df.groupBy(key_cols).agg(
                *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
            ),
            by=key_cols,
        )
        counts_table.discard_superseded()
        health_table.discard_superseded()

    return for_each_batch(
        counts_df, upsert_batch, f"{location}/checkpoints/download_counts"
    )


def stream_series_files(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    today: date = TODAY,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay the downloaded files as a stream and return the latest value per series and date."""
    location = job_folder(spark, location)
    catalog = read_table(spark, data_dir, "series_catalog")
    build_writer = partial(follow_series_files, catalog=catalog, location=location)
    replay(spark, data_dir, "series_files", location, build_writer, batches)
    values_df = filter_load_range(read_table(spark, location, "series_values"), today)
    return values_df.select(*OBSERVATION_KEY, "value", "file_id", "fetched_at")


def stream_latest_readings(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    today: date = TODAY,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay the download log as a stream and return the latest reading for each series."""
    location = job_folder(spark, location)
    build_writer = partial(follow_latest_readings, location=location, today=today)
    replay(spark, data_dir, "series_observations", location, build_writer, batches)
    return read_table(spark, location, "latest_readings")


def stream_indicator_table(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    today: date = TODAY,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay the download log as a stream and return the resulting daily indicator table."""
    location = job_folder(spark, location)
    catalog = read_table(spark, data_dir, "series_catalog")
    build_writer = partial(
        follow_daily_table,
        catalog=catalog,
        table=INDICATORS,
        location=location,
        today=today,
    )
    replay(spark, data_dir, "series_observations", location, build_writer, batches)
    return read_table(spark, location, INDICATORS.name)


def stream_download_health(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay the download log as a stream and return numeric, missing and invalid cell counts per day and table."""
    location = job_folder(spark, location)
    catalog = read_table(spark, data_dir, "series_catalog")
    build_writer = partial(follow_download_health, catalog=catalog, location=location)
    replay(spark, data_dir, "series_observations", location, build_writer, batches)
    return read_table(spark, location, "download_health")


def _salted_join_catalog(downloads: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join on a salted series key. Stateful streams run without AQE, so skewed series must be split manually."""
    salted_df = downloads.withColumn("salt", pmod(F.hash("fetched_at"), SALT_BUCKETS))
    replicated_df = lookup_df.withColumn(
        "salt", explode(lit(list(range(SALT_BUCKETS))))
    )
    return salted_df.join(never_broadcast(replicated_df), ["series_id", "salt"]).drop(
        "salt"
    )
