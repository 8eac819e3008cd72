"""Incrementally refresh a stored daily panel, recomputing only the groups that changed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from macroframe.defaults import TODAY
from macroframe.functions.dates import timestamp_ntz_literal
from macroframe.operators.day_blocks import join_days
from macroframe.operators.keys import bloom_filter_rows
from macroframe.operators.panel import build_long_panel
from macroframe.operators.series import filter_load_range, latest_values_for_series
from macroframe.schemas import GROUP_KEY, OBSERVATION_KEY
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.tables import read_table
from macroframe.sources.versioned import VersionedTable

PANEL_SCHEMA = (
    "series_id bigint, obs_date date, area_id bigint, target_table string, value double"
)
PROGRESS_SCHEMA = "area_id bigint, target_table string, applied_through timestamp_ntz, row_count bigint, members_hash bigint"


class StoredPanel:
    """The long-format daily panel under ``location``, with a checkpoint of the downloads applied to each group.

    The checkpoint stores each group's latest fetch time, row count and a hash of its series IDs, so a
    late-arriving download or a series added to the catalog also marks the group as changed.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._panel = VersionedTable(spark, f"{location}/daily_panel", PANEL_SCHEMA)
        self._progress = VersionedTable(
            spark, f"{location}/daily_panel_progress", PROGRESS_SCHEMA
        )

    def read(self) -> DataFrame:
        return self._panel.read()

    def refresh(
        self, downloads: DataFrame, catalog: DataFrame, today: date
    ) -> DataFrame:
        """Recompute the groups whose downloads differ from the checkpoint, and return their new rows.

        The checkpoint is written after the rows, so a restart between the two writes just recomputes the same groups.
        """
        downloads = filter_load_range(downloads, today)
        checkpoint = self._progress.read()
        changed_groups = materialize(
            _compute_progress(downloads, catalog).join(
                checkpoint, checkpoint.columns, "left_anti"
            )
        )
        if changed_groups.isEmpty():
            return self.read().filter(lit(False))

        affected_series = catalog.join(changed_groups, GROUP_KEY, "left_semi")
        observations = latest_values_for_series(affected_series, downloads)
        upserted = self._panel.upsert(
            build_long_panel(observations, affected_series), by=GROUP_KEY
        )
        self._progress.upsert(changed_groups, by=GROUP_KEY)
        return upserted


def refresh_changed_groups(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    today: date = TODAY,
    first_load_before: datetime = datetime(2023, 8, 1),
) -> DataFrame:
    """Apply new downloads to the stored panel, and return the changed groups' rows with their previous values.

    If the panel is missing or empty, it is first initialized from the downloads fetched before ``first_load_before``.
    """
    downloads, catalog = (
        read_table(spark, data_dir, name)
        for name in ("series_observations", "series_catalog")
    )
    panel = StoredPanel(spark, job_folder(spark, location))
    if panel.read().isEmpty():
        panel.refresh(
            downloads.filter(
                col("fetched_at") < timestamp_ntz_literal(first_load_before)
            ),
            catalog,
            today,
        )

    previous_snapshot = panel.read()
    new_values = panel.refresh(downloads, catalog, today).select(
        *OBSERVATION_KEY, "value"
    )
    old_values = bloom_filter_rows(previous_snapshot, new_values, "series_id").select(
        *OBSERVATION_KEY, col("value").alias("old_value"), lit(False).alias("is_new")
    )
    return join_days(new_values, [old_values], ["series_id"]).fillna({"is_new": True})


def _compute_progress(downloads: DataFrame, catalog: DataFrame) -> DataFrame:
    series_stats = downloads.groupBy("series_id").agg(
        F.max("fetched_at").alias("newest"), count("*").alias("rows")
    )
    return (
        catalog.join(series_stats, "series_id", "left")
        .groupBy(GROUP_KEY)
        .agg(
            F.max("newest").alias("applied_through"),
            F.sum("rows").alias("row_count"),
            bit_xor(xxhash64("series_id")).alias("members_hash"),
        )
        .dropna()
    )
