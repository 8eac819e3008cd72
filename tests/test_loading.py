"""Tests for the data that load jobs persist, including after reruns, failures and interruptions."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from macroframe.operators.embedding import hashed_token_model
from macroframe.plans.assistant.routing import answer_questions
from macroframe.plans.loading import groups
from macroframe.plans.loading.exports import write_date_partitioned, write_staging_csv
from macroframe.plans.loading.refresh import StoredPanel, refresh_changed_groups
from macroframe.plans.reports.named import longest_expansions
from macroframe.plans.series.preparation import prepare_daily_panel
from macroframe.schemas import DAILY_TABLES, INDICATORS
from macroframe.session import create_small_df
from macroframe.sources.tables import read_table
from tests.building import (
    timestamp_at,
    day,
    make_download_rows,
    rows,
    stop_before_commit,
)
from tests.comparison import assert_same_rows

CATALOG = [
    (1, 1, "economic_indicators", "UNRATE", 1),
    (2, 1, "yield_curve_prices", "DGS2", 5),
    (3, 1, "production_data", "DPCCRV1Q225SBEA", 5),
]
JULY = datetime(2023, 7, 1)


def make_download_log(value):
    return [
        row
        for series_id in (1, 2, 3)
        for row in make_download_rows(series_id, {0: value, 2: value}, JULY)
    ]


def make_staged_file(second, *days, fields="1,2,3,4,5"):
    return [
        (
            1,
            INDICATORS.name,
            timestamp_at(second),
            line_no,
            f"{day(n)} 00:00:00,{fields}",
        )
        for line_no, n in enumerate(days, 1)
    ]


def loaded_values(spark, location):
    measures = zip(DAILY_TABLES, ["unrate", "dgs2", "dpccrv1q225sbea"])
    return [
        [value for (value,) in rows(read_table(spark, location, table.name), measure)]
        for table, measure in measures
    ]


@pytest.mark.parametrize(("subfolder", "area_id"), [("", 1), ("area_id=7", 7)])
def test_download_folder_loads_into_queryable_tables(
    spark, tmp_path, location, subfolder, area_id
):
    folder = tmp_path / "downloads" / subfolder
    folder.mkdir(parents=True)
    (folder / "DGS2.csv").write_text(
        "DATE,DGS2\r\n2023-01-02,1\r\n2023-01-03,.\r\n2023-01-05,'2'\r\n"
    )
    # Simulate a download that returned an HTML error page.
    (folder / "UNRATE.csv").write_bytes(b"<html>\xff")

    groups.load_download_folder(spark, str(tmp_path / "downloads"), location)
    stored_df = read_table(spark, location, "yield_curve_prices")
    assert rows(stored_df, "area_id", "obs_date", "dgs2") == [
        (area_id, day(n), v) for n, v in enumerate([1, 2, 2, 2])
    ]
    assert rows(read_table(spark, location, "quarantine/series_files"), "reason") == [
        ("bad_header",)
    ]
    assert rows(longest_expansions(spark, location), "place", "duration_days") == [
        (1, 3897),
        (2, 2221),
        (3, 709),
    ]

    question_rows = [(1, area_id, "which expansions lasted longest")]
    questions_df = create_small_df(
        spark, question_rows, "question_id long, area_id long, question string"
    )
    answers_df = answer_questions(
        spark, location, questions=questions_df, embedder=hashed_token_model()
    )
    assert rows(answers_df, "query_name", "row_count") == [
        ("longest_expansions", 3 if area_id == 1 else 0)
    ]


def test_load_yield_files_overwrites_table(spark, tables, location):
    catalog = [(area, area, "yield_curve_prices", "DGS2", 5) for area in (1, 2)]
    initial_files = [
        (area, area, JULY, "DATE,DGS2\n2023-01-02,1\n2023-01-03,1") for area in (1, 2)
    ]
    for files in (initial_files, [(3, 1, JULY, "DATE,DGS2\n2023-01-03,2")]):
        stored_df = groups.load_yield_files(
            spark, tables(series_catalog=catalog, series_files=files), location
        )
    assert rows(stored_df, "area_id", "obs_date", "dgs2") == [(1, day(1), 2)]


def test_incremental_folder_load_upserts_up_to_run_date_without_data_loss(
    spark, tmp_path, location
):
    folders = {
        "first": {
            "1/DGS2": "DATE,DGS2\n2024-05-16,1\n2024-05-17,1\n2999-01-01,9",
            "1/DGS10": "DATE,DGS10\n2024-05-16,4",
            "2/DGS2": "DATE,DGS2\n2024-05-16,7",
        },
        "second": {"1/DGS2": "DATE,DGS2\n2024-05-17,2\n2024-05-18,3", "1/DGS10": ""},
    }
    for folder, files in folders.items():
        for name, text in files.items():
            (file := tmp_path / folder / f"area_id={name}.csv").parent.mkdir(
                parents=True, exist_ok=True
            )
            file.write_text(text)
        stored_df = groups.load_download_folder(spark, str(tmp_path / folder), location)
    expected = [
        (1, day(500), 1, 4),
        (1, day(501), 2, 4),
        (1, day(502), 3, 4),
        (2, day(500), 7, None),
    ]
    assert rows(stored_df, "area_id", "obs_date", "dgs2", "dgs10") == expected
    assert rows(read_table(spark, location, "quarantine/series_files"), "reason") == [
        ("empty",)
    ]


def test_rejected_files_and_malformed_lines_are_quarantined(spark, tables, location):
    # Synthetic malformed downloads.
    contents = [
        "DATE,UNRATE\n2023-01-02,1\n\n2023-02-30,1\n2023-01-03,1,2",
        None,
        "DATE,DGS2\n2023-01-02,1",
    ]
    files = [
        *((file_id, 1, JULY, text) for file_id, text in enumerate(contents)),
        (3, 99, JULY, "DATE,X"),
    ]
    observations_df = groups.read_series(
        spark, tables(series_catalog=CATALOG, series_files=files), location
    )

    assert rows(observations_df, "file_id", "line_no", "value") == [(0, 2, 1)]
    assert rows(
        read_table(spark, location, "quarantine/series_files"),
        "file_id",
        "line_no",
        "reason",
    ) == [
        (0, 4, "bad_date"),
        (0, 5, "bad_field_count"),
        (1, 1, "empty"),
        (2, 1, "bad_header"),
        (3, 1, "unlisted"),
    ]


def test_refresh_recovers_from_interruption_and_detects_late_arriving_data(
    spark, tables, location
):
    initial_changes_df = refresh_changed_groups(
        spark,
        tables(series_catalog=CATALOG, series_observations=make_download_log(4)),
        location,
    )
    assert initial_changes_df.count() == 0

    late_rows = make_download_rows(2, {3: 9}, datetime(2023, 6, 1))
    data_dir = tables(
        series_catalog=CATALOG, series_observations=make_download_log(4) + late_rows
    )
    with stop_before_commit("daily_panel_progress"):
        refresh_changed_groups(spark, data_dir, location)
    assert (
        rows(refresh_changed_groups(spark, data_dir, location), "series_id")
        == [(2,)] * 4
    )
    assert_same_rows(
        StoredPanel(spark, location).read(), prepare_daily_panel(spark, data_dir)
    )

    paths_before = set(Path(location).rglob("*"))
    assert refresh_changed_groups(spark, data_dir, location).count() == 0
    assert set(Path(location).rglob("*")) == paths_before


def test_partition_overwrite_preserves_other_years(spark, tables, location):
    days = [(area, day(n), 1.0) for n in (5, -400, -5, 0, -9) for area in (2, 1)]
    write_date_partitioned(spark, tables(yield_curve_prices=days), location)
    for file in Path(location).rglob("*.parquet"):
        dates = pq.ParquetFile(file).read()["obs_date"].to_pylist()
        assert dates == sorted(dates) and {f"obs_year={d.year}" for d in dates} == {
            file.parent.name
        }

    revised_dir = tables(yield_curve_prices=[(1, day(1), 2.0)])
    result_df = write_date_partitioned(
        spark, revised_dir, location, first=date(2022, 12, 28)
    )
    assert rows(result_df, "obs_date", "area_id", "dgs1mo") == [
        (day(-5), 1, 1),
        (day(-5), 2, 1),
        (day(1), 1, 2),
    ]
