"""Tests for versioned tables and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from macroframe.session import create_small_df
from macroframe.sources import versioned
from macroframe.sources.scratch import materialize, shared_folder
from macroframe.sources.versioned import VersionedTable
from tests.building import rows, stop_before_commit

SCHEMA = "k int, v string"


@pytest.fixture
def frame(spark):
    return lambda *records: create_small_df(spark, records, SCHEMA)


@pytest.fixture
def table(spark, location):
    return VersionedTable(spark, f"{location}/t", SCHEMA)


def test_upsert_replaces_all_rows_for_key_with_snapshot_isolation(
    spark, location, table, frame
):
    table.append(frame((1, "a"), (1, "b"), (2, "c")), step=1)
    snapshot_df = table.read()
    table.upsert(frame((1, "x"), (3, "y")), by=["k"])
    table.append(frame((3, "z")))

    reopened = VersionedTable(spark, f"{location}/t")
    assert rows(reopened.read()) == [(1, "x"), (2, "c"), (3, "y"), (3, "z")]
    assert reopened.notes == {"step": 1}
    assert rows(snapshot_df) == [(1, "a"), (1, "b"), (2, "c")]


def test_each_upsert_uses_its_own_merge_key(table, frame):
    table.replace(frame((1, "a"), (1, "b"), (2, "a"), (2, "b")))
    table.upsert(frame((1, "a"), (2, "c")), by=["k", "v"])
    table.upsert(frame((2, "d")), by=["k"])
    assert rows(table.read()) == [(1, "a"), (1, "b"), (2, "d")]


def test_quarantine_accumulates_and_deduplicates_rows_across_runs(
    spark, location, frame
):
    versioned.quarantine(frame((1, None), (2, "b")), location, "q")
    versioned.quarantine(frame((1, None), (3, "c")), location, "q")
    assert rows(VersionedTable(spark, f"{location}/quarantine/q").read()) == [
        (1, None),
        (2, "b"),
        (3, "c"),
    ]


def test_write_resolves_columns_by_name(table, frame):
    assert rows(table.replace(frame((1, "a")).select("v", "k"))) == [(1, "a")]
    with pytest.raises(AnalysisException):
        table.replace(frame((1, "a")).drop("v"))


def test_uncommitted_write_is_not_visible(spark, location, table, frame):
    table.replace(frame((1, "old")))
    with stop_before_commit("t"):
        table.replace(frame((1, "lost")))

    reopened = VersionedTable(spark, f"{location}/t")
    reopened.append(frame((2, "new")))
    assert rows(reopened.read()) == [(1, "old"), (2, "new")]


def test_stale_writer_raises_concurrent_write_error(spark, location, table, frame):
    table.append(frame((1, "a")))
    VersionedTable(spark, f"{location}/t").append(frame((2, "b")))
    with pytest.raises(versioned.ConcurrentWriteError):
        table.append(frame((3, "c")))
    assert rows(VersionedTable(spark, f"{location}/t").read()) == [(1, "a"), (2, "b")]


def test_upsert_limit_triggers_compaction(table, frame, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_UPSERTS", 2)
    for step in range(4):
        table.upsert(frame((step % 3, str(step))), by=["k"])
    assert len(table.paths) == 2
    assert rows(table.read()) == [(0, "3"), (1, "1"), (2, "2")]


def test_discard_superseded_deletes_only_files_from_current_run(
    spark, location, table, frame
):
    table.replace(frame((1, "earlier run")))
    reopened = VersionedTable(spark, f"{location}/t")
    reopened.replace(frame((1, "draft")))
    reopened.replace(frame((1, "final")))

    reopened.discard_superseded()
    assert reopened.superseded() == table.paths
    assert sorted(path.name for path in Path(location, "t").iterdir()) == [
        "version=1",
        "version=3",
    ]
    assert rows(reopened.read()) == [(1, "final")]


def test_reading_missing_table_raises_file_not_found(spark, location):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, f"{location}/nothing").read()


def test_long_rows_are_stored_in_small_row_groups(spark):
    (file_uri,) = materialize(
        spark.range(600, numPartitions=1), long_rows=True
    ).inputFiles()
    assert pq.ParquetFile(urlparse(file_uri).path).num_row_groups == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_folder(mock_spark) == "hdfs:///shared"
