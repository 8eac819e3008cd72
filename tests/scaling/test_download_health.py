"""The download streams keep their state small and do not broadcast the catalog."""

import shutil

from macroframe.sources.tables import read_table
from macroframe.streaming import downloads
from macroframe.streaming.replay import read_inbox
from tests.building import timestamp_at, make_download_rows, rows
from tests.scaling.measuring import executed_plan


def test_health_stream_keeps_one_state_row_per_download(
    spark, tables, tmp_path, location
):
    observations = make_download_rows(
        1, dict.fromkeys(range(50), 1) | {50: None, 51: "junk"}
    ) * 2 + make_download_rows(2, {0: 1})
    data_dir = tables(
        series_catalog=[(1, 1, "production_data", "X", 1)],
        series_observations=observations,
    )
    (inbox := tmp_path / "inbox").mkdir()
    shutil.copy(f"{data_dir}/series_observations.parquet", inbox)
    stream_df = read_inbox(spark, str(inbox), "series_observations")
    writer = downloads.follow_download_health(
        stream_df, read_table(spark, data_dir, "series_catalog"), location
    )
    (query := writer.trigger(availableNow=True).start()).awaitTermination()

    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 2
    )
    assert rows(read_table(spark, location, "download_health")) == [
        (timestamp_at(0).date(), "production_data", 1, 50, 1, 1),
        (timestamp_at(0).date(), "unlisted", 1, 1, 0, 0),
    ]


def test_salted_catalog_is_not_broadcast(spark, tables):
    data_dir = tables(
        series_catalog=[(1, 1, "production_data", "X", 1)],
        series_observations=make_download_rows(1, {0: 1}),
    )
    observations_df, catalog_df = (
        read_table(spark, data_dir, name)
        for name in ("series_observations", "series_catalog")
    )
    assert "Broadcast" not in executed_plan(
        downloads._salted_join_catalog(observations_df, catalog_df)
    )
