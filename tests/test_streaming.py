"""Test that streaming jobs match batch results regardless of arrival order or where they are interrupted."""

import shutil
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from macroframe import oracles
from macroframe.defaults import TODAY
from macroframe.operators.series import filter_load_range
from macroframe.schemas import INDICATORS
from macroframe.sources import versioned
from macroframe.sources.tables import read_table
from macroframe.streaming import chat, downloads, routes
from macroframe.streaming.replay import read_inbox
from tests.building import (
    timestamp_at,
    day,
    make_download_rows,
    make_message_row,
    rows,
    stop_before_commit,
)
from tests.comparison import assert_same_rows, run_duckdb_query


@pytest.fixture
def streams(spark, awkward):
    """Map each streaming job to its input table, output table and stream writer factory."""
    catalog_df, examples_df = (
        read_table(spark, awkward, name) for name in ("series_catalog", "sql_examples")
    )
    observations_table = "series_observations"
    return {
        "stream_series_files": (
            "series_files",
            "series_values",
            partial(downloads.follow_series_files, catalog=catalog_df),
        ),
        "stream_latest_readings": (
            observations_table,
            "latest_readings",
            partial(downloads.follow_latest_readings, today=TODAY),
        ),
        "stream_indicator_table": (
            observations_table,
            INDICATORS.name,
            partial(
                downloads.follow_daily_table,
                catalog=catalog_df,
                table=INDICATORS,
                today=TODAY,
            ),
        ),
        "stream_download_health": (
            observations_table,
            "download_health",
            partial(downloads.follow_download_health, catalog=catalog_df),
        ),
        "stream_chat_memory": (
            "chat_messages",
            "message_histories",
            chat.follow_chat_memory,
        ),
        "stream_expire_sessions": (
            "chat_messages",
            "chat_histories",
            chat.follow_expiry,
        ),
        "stream_route_questions": (
            "user_questions",
            "routed_questions",
            partial(routes.follow_questions, examples=examples_df),
        ),
    }


@pytest.mark.parametrize(
    "name", [name for name in oracles.names() if name.startswith("stream_")]
)
def test_stream_matches_batch_with_out_of_order_data_restart_and_redelivery(
    spark, awkward, streams, tmp_path, location, name
):
    input_table, output_table, build_writer = streams[name]
    arrow_table = pq.read_table(f"{awkward}/{input_table}.parquet")
    first_batch, second_batch = (
        arrow_table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(1).permutation(len(arrow_table)), 2
        )
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_stream():
        stream_df = read_inbox(spark, str(input_dir), input_table)
        build_writer(stream_df, location=location).trigger(
            availableNow=True
        ).start().awaitTermination()

    pq.write_table(first_batch, input_dir / "first.parquet")
    run_stream()
    pq.write_table(second_batch, input_dir / "second.parquet")
    with stop_before_commit(output_table):
        run_stream()
    run_stream()

    # Delete the completed micro-batch's commit log entry so that Spark reprocesses it.
    for commit_file in Path(location).glob("checkpoints/*/commits/*1*"):
        commit_file.unlink()
    run_stream()

    expected = run_duckdb_query(oracles.statement(name), awkward)
    actual_df = read_table(spark, location, output_table).select(expected.column_names)
    assert_same_rows(
        (
            filter_load_range(actual_df, TODAY)
            if output_table == "series_values"
            else actual_df
        ),
        expected,
    )


def test_interrupted_replay_resumes_and_retraction_restores_previous_reading(
    spark, tables, location
):
    data_dir = tables(
        series_observations=make_download_rows(1, {0: 1, 1: 2})
        + make_download_rows(1, {1: None, 400: 9}, timestamp_at(60))
    )
    with stop_before_commit("latest_readings", skip=1):
        downloads.stream_latest_readings(spark, data_dir, location)
    assert rows(read_table(spark, location, "latest_readings")) == [
        (1, day(1), 2, timestamp_at(0))
    ]
    assert rows(downloads.stream_latest_readings(spark, data_dir, location)) == [
        (1, day(0), 1, timestamp_at(60))
    ]


def test_malformed_file_is_quarantined_once_and_stale_file_does_not_overwrite(
    spark, tables, location
):
    # Synthetic downloads, including malformed files.
    file_contents = [
        "DATE,ICSA\n2023-01-02,1",
        "<html>",
        "DATE,ICSA\n2023-01-02,2\nbad line",
    ]
    files = [(n, 1, timestamp_at(n), text) for n, text in enumerate(file_contents)]
    data_dir = tables(
        series_catalog=[(1, 1, INDICATORS.name, "ICSA", 3)], series_files=files
    )
    with stop_before_commit("series_values", skip=1):
        downloads.stream_series_files(spark, data_dir, location)

    late_data_dir = tables(
        series_files=[(9, 1, timestamp_at(-5), "DATE,ICSA\n2023-01-02,9\n2023-01-03,9")]
    )
    shutil.copy(
        f"{late_data_dir}/series_files.parquet", f"{location}/replay/series_files/inbox"
    )
    values_df = downloads.stream_series_files(spark, data_dir, location)
    assert rows(values_df, "obs_date", "value") == [(day(0), 2), (day(1), 9)]
    quarantined_df = read_table(spark, location, "quarantine/series_stream")
    assert rows(quarantined_df, "file_id", "reason") == [
        (1, "bad_header"),
        (2, "bad_field_count"),
    ]


def test_late_message_merges_two_histories(spark, tables):
    # Synthetic chat messages.
    messages = [
        make_message_row(1, 0, "human", "a"),
        make_message_row(2, 1000, "human", "c"),
        make_message_row(3, 500, "ai", "b", delay=10**6),
    ]
    histories_df = chat.stream_chat_memory(spark, tables(chat_messages=messages))
    assert rows(histories_df, "message_id", "history") == [
        (1, ""),
        (2, "Human: a\nAI: b"),
        (3, "Human: a"),
    ]


@pytest.mark.parametrize(
    ("job", "measure", "later"),
    [
        (downloads.stream_series_files, "value", [(day(0), 1), (day(1), 2)]),
        (downloads.stream_indicator_table, "icsa", [(day(0), 1), (day(1), 2)]),
        (downloads.stream_latest_readings, "value", [(day(1), 2)]),
    ],
)
def test_future_dated_row_appears_once_its_date_is_reached(
    spark, tables, location, job, measure, later
):
    data_dir = tables(
        series_catalog=[(1, 1, INDICATORS.name, "ICSA", 3)],
        series_observations=make_download_rows(1, {0: 1, 1: 2}),
        series_files=[(1, 1, timestamp_at(0), f"DATE,ICSA\n{day(0)},1\n{day(1)},2")],
    )
    assert rows(job(spark, data_dir, location, today=day(0)), "obs_date", measure) == [
        (day(0), 1)
    ]
    assert (
        rows(job(spark, data_dir, location, today=day(1)), "obs_date", measure) == later
    )


def test_next_run_ingests_new_source_rows(spark, tables, location):
    for num_rows in (1, 3):
        data_dir = tables(
            user_questions=[(n, 1, None, timestamp_at(-n)) for n in range(num_rows)]
        )
        routed_df = routes.stream_route_questions(spark, data_dir, location, batches=1)
        assert rows(routed_df, "question_id") == [(n,) for n in range(num_rows)]


def test_micro_batches_update_incrementally_and_clean_up_old_versions(
    spark, tables, tmp_path, location, monkeypatch
):
    # Synthetic chat messages.
    monkeypatch.setattr(versioned, "MAX_UPSERTS", 3)
    initial_batch = [
        make_message_row(n, 0, "ai", "hello", f"s{n}") for n in range(2000)
    ]
    (input_dir := tmp_path / "inbox").mkdir()
    writer = chat.follow_chat_memory(
        read_inbox(spark, str(input_dir), "chat_messages"), location
    )
    state_rows_updated, rows_written = [], []
    for batch_id, batch in enumerate(
        [
            initial_batch,
            *([make_message_row(-n, n, "human", "more", "s7")] for n in range(1, 7)),
        ]
    ):
        shutil.copy(
            f"{tables(chat_messages=batch)}/chat_messages.parquet",
            input_dir / f"{batch_id}.parquet",
        )
        (query := writer.trigger(availableNow=True).start()).awaitTermination()
        state_rows_updated.append(
            {operator.numRowsUpdated for operator in query.lastProgress.stateOperators}
        )
        latest_version_path = versioned.VersionedTable(
            spark, f"{location}/message_histories"
        ).paths[-1]
        rows_written.append(spark.read.parquet(latest_version_path).count())

    assert (
        state_rows_updated == [{2000}] + [{1}] * 6 and rows_written == [2000] + [1] * 6
    )
    assert len(list(Path(location, "message_histories").glob("*/_SUCCESS"))) <= 4
