"""Track the current values of a download stream in Spark state, keyed by series or area.

A retracted value falls back to the previous one, and a new point changes an entire spline, so all of a key's values
are emitted when it changes. Their count is bounded by the number of dates, however often the series are polled.
"""

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from macroframe.defaults import run_date
from macroframe.sources.files import Folder
from macroframe.sources.versioned import VersionedTable
from macroframe.streaming.replay import for_each_batch

# Each key stores its current cells in state as packed binary records.
_CELL_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("series_id", "<i8"),
        ("obs_date", "<M8[D]"),
        ("fetched_at", "<M8[us]"),
        ("value", "<f8"),
    ]
)
_CELL_ARROW_SCHEMA = pa.schema(
    {name: pa.array(np.empty(0, _CELL_DTYPE[name])).type for name in _CELL_DTYPE.names}
)
_PACKED_SCHEMA = "key bigint, cells binary"
KEYS_PER_BATCH = 64

# Spark buffers a task's output and state in Python until it has a full batch of output rows, regardless of row size.
# To limit memory use, each key emits one row per CHUNK_BYTES of state.
CHUNK_BYTES = 16 * _CELL_DTYPE.itemsize


def current_values_writer(
    cells_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, date], DataFrame],
    output_table: VersionedTable,
    checkpoint_path: str,
    today: date | None,
) -> DataStreamWriter:
    """Return a writer that upserts ``transform(current_cells, today)`` into ``output_table`` by ``key``.

    The state holds all dates. When ``today`` (default: each batch's run date) differs from that of the last write,
    keys with a cell between the two dates are recomputed from state without waiting for a new download.
    """

    def refresh_stale_keys(as_of_date: date) -> None:
        last_as_of_date = date.fromisoformat(
            output_table.notes.get("today", as_of_date.isoformat())
        )
        if last_as_of_date != as_of_date and any(
            map(
                str.isdigit,
                Folder(cells_df.sparkSession, checkpoint_path).names("", "commits"),
            )
        ):
            state_df = cells_df.sparkSession.read.load(
                checkpoint_path, "statestore"
            ).select("value.groupState.cells")
            affected_df = _unpack_cells(
                state_df, key, sorted([last_as_of_date, as_of_date])
            )
            output_table.upsert(
                transform(affected_df, as_of_date),
                by=[key],
                today=as_of_date.isoformat(),
            )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh_stale_keys(as_of_date := today or run_date())
        output_table.upsert(
            transform(_unpack_cells(batch_df, key), as_of_date),
            by=[key],
            today=as_of_date.isoformat(),
        )
        output_table.discard_superseded()

    refresh_stale_keys(today or run_date())
    return for_each_batch(
        _changed_keys(cells_df, col(key)), upsert_batch, checkpoint_path
    )


def _changed_keys(cells_df: DataFrame, key: Column) -> DataFrame:
    """Emit the packed cells of changed keys. Map-side deduplication limits skew from frequently polled series."""
    packed_df = cells_df.select(key.alias("key"), *_CELL_DTYPE.names[1:]).mapInArrow(
        _pack_batches, _PACKED_SCHEMA
    )
    return packed_df.groupBy("key").applyInPandasWithState(
        _merge_state,
        "cells binary",
        "cells binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _latest_cells(cells: np.ndarray) -> np.ndarray:
    cells = cells[
        np.lexsort(
            [cells[name] for name in ("fetched_at", "obs_date", "series_id", "key")]
        )
    ]
    is_latest = np.ones(len(cells), bool)
    is_latest[:-1] = (
        cells[["key", "series_id", "obs_date"]][:-1]
        != cells[["key", "series_id", "obs_date"]][1:]
    )
    return cells[is_latest]


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = _latest_cells(
            np.rec.fromarrays(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                _CELL_DTYPE,
            )
        )
        keys, offsets = np.unique(cells["key"], return_index=True)
        yield pa.record_batch(
            {
                "key": keys,
                "cells": [group.tobytes() for group in np.split(cells, offsets[1:])],
            }
        )


def _merge_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    merged = previous = bytes(state.get[0]) if state.exists else b""
    for pdf in arrivals:
        merged = _latest_cells(
            np.frombuffer(b"".join([merged, *pdf["cells"]]), _CELL_DTYPE)
        ).tobytes()
    if has_changed := merged != previous:
        state.update((merged,))
    payload = merged if has_changed else b""
    yield pd.DataFrame(
        {
            "cells": [
                payload[offset : offset + CHUNK_BYTES]
                for offset in range(0, len(merged), CHUNK_BYTES)
            ]
        }
    )


def _unpack_cells(
    packed_df: DataFrame, key: str, date_range: list[date] | None = None
) -> DataFrame:
    cells_df = packed_df.mapInArrow(
        partial(_unpack_batches, days=date_range),
        from_arrow_schema(_CELL_ARROW_SCHEMA, True),
    )
    return cells_df.withColumn(key, col("key")).drop("key")


def _unpack_batches(
    batches: Iterator[pa.RecordBatch], days: list[date] | None
) -> Iterator[pa.RecordBatch]:
    """Deserialize packed cells. Each input row is a key's full state if ``days`` is set, otherwise a small chunk."""
    for batch in filter(len, batches):
        slice_size = KEYS_PER_BATCH if days else len(batch)
        for offset in range(0, len(batch), slice_size):
            cells = np.frombuffer(
                b"".join(batch["cells"].slice(offset, slice_size).to_pylist()),
                _CELL_DTYPE,
            )
            if days:
                start_date, end_date = map(np.datetime64, days)
                is_in_range = (cells["obs_date"] > start_date) & (
                    cells["obs_date"] <= end_date
                )
                cells = cells[np.isin(cells["key"], cells["key"][is_in_range])]
            yield pa.record_batch(
                [
                    pa.array(cells[name].copy(), from_pandas=True)
                    for name in _CELL_DTYPE.names
                ],
                _CELL_ARROW_SCHEMA,
            )
