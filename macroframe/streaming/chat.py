"""Streaming jobs for the chat log. Late messages are ordered by ``sent_at`` and subsequent results are recomputed."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import accumulate, pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, timestamp_diff
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from macroframe.defaults import HISTORY_TTL_SECONDS
from macroframe.functions.dates import timestamp_ntz_literal, seconds_interval
from macroframe.operators import histories
from macroframe.sources.scratch import job_folder
from macroframe.sources.tables import read_table
from macroframe.sources.versioned import VersionedTable
from macroframe.streaming.replay import DEFAULT_BATCH_COUNT, for_each_batch, replay

TURN_SCHEMA = "message_id bigint, session_id string, role string, history_count bigint, history string"
HISTORY_SCHEMA = (
    "session_id string, first_message_id bigint, started_at timestamp_ntz, last_at timestamp_ntz, "
    "expires_at timestamp_ntz, message_count bigint"
)

# Timestamps are stored in state as microseconds since this epoch.
EPOCH = datetime(1970, 1, 1)
MICROSECONDS_PER_SECOND = 1_000_000
_MESSAGE_FIELDS = "time: bigint, message_id: bigint, role: string, content: string"
_SPAN_FIELDS = "started_at: bigint, first_message_id: bigint, last_at: bigint, message_count: bigint"


def follow_chat_memory(
    logged: DataFrame, location: str, ttl: int = HISTORY_TTL_SECONDS
) -> DataStreamWriter:
    """Maintain ``message_histories``: each message with its chat history as of the time it was sent.

    Each session stores its messages in state and emits the histories with new messages, which are rendered in parallel.
    """
    turns_table = VersionedTable(
        logged.sparkSession,
        f"{location}/message_histories",
        TURN_SCHEMA,
        long_rows=True,
    ).create()
    updates_df = (
        _deduplicated_messages(logged)
        .groupBy("session_id")
        .applyInPandasWithState(
            partial(_update_history_state, ttl=ttl),
            f"session_id string, changed array<struct<{_MESSAGE_FIELDS}, history_no: bigint, is_new: boolean>>",
            f"messages array<struct<{_MESSAGE_FIELDS}>>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        messages_df = batch_df.select("session_id", inline("changed")).withColumn(
            "sent_at", _micros_to_timestamp("time")
        )
        turns_table.upsert(
            histories.with_history_from_first_new_message(messages_df),
            by=["message_id"],
        )
        turns_table.discard_superseded()

    return for_each_batch(
        updates_df, upsert_batch, f"{location}/checkpoints/message_histories"
    )


def follow_expiry(
    logged: DataFrame, location: str, ttl: int = HISTORY_TTL_SECONDS
) -> DataStreamWriter:
    """Maintain ``chat_histories``: each history with its expiry time. A late message may merge two histories.

    Each session stores one time span per history in state.
    """
    table = VersionedTable(
        logged.sparkSession, f"{location}/chat_histories", HISTORY_SCHEMA
    ).create()
    spans_df = (
        _deduplicated_messages(logged)
        .drop("role", "content")
        .groupBy("session_id")
        .applyInPandasWithState(
            partial(_update_span_state, ttl=ttl),
            f"session_id string, spans array<struct<{_SPAN_FIELDS}>>",
            f"spans array<struct<{_SPAN_FIELDS}>>",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        timestamp_cols = {
            name: _micros_to_timestamp(name) for name in ("started_at", "last_at")
        }
        updates_df = batch_df.select("session_id", inline("spans")).withColumns(
            timestamp_cols
        )
        table.upsert(
            updates_df.withColumn("expires_at", col("last_at") + seconds_interval(ttl)),
            by=["session_id"],
        )
        table.discard_superseded()

    return for_each_batch(
        spans_df, upsert_batch, f"{location}/checkpoints/chat_histories"
    )


def stream_chat_memory(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay the chat log as a stream and return each message with its history."""
    location = job_folder(spark, location)
    replay(
        spark,
        data_dir,
        "chat_messages",
        location,
        partial(follow_chat_memory, location=location),
        batches,
    )
    return read_table(spark, location, "message_histories")


def stream_expire_sessions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay the chat log as a stream and return all histories, including those that have not expired."""
    location = job_folder(spark, location)
    replay(
        spark,
        data_dir,
        "chat_messages",
        location,
        partial(follow_expiry, location=location),
        batches,
    )
    return read_table(spark, location, "chat_histories")


def _deduplicated_messages(logged: DataFrame) -> DataFrame:
    """Return valid messages, deduplicated across batches, with ``time`` in epoch microseconds."""
    sent_at_micros = timestamp_diff(
        "MICROSECOND", timestamp_ntz_literal(EPOCH), "sent_at"
    ).alias("time")
    messages_df = histories.valid_messages(
        histories.decode_messages(logged)
    ).dropDuplicates(["message_id"])
    return messages_df.select(
        "session_id", sent_at_micros, "message_id", "role", "content"
    )


def _micros_to_timestamp(col_name: str) -> Column:
    return timestamp_ntz_literal(EPOCH) + expr("interval 1 microsecond") * col(col_name)


def _update_history_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState, ttl: int
) -> Iterator[pd.DataFrame]:
    new_messages = {
        row
        for pdf in arrivals
        for row in zip(pdf["time"], pdf["message_id"], pdf["role"], pdf["content"])
    }
    messages = sorted(
        [*new_messages, *map(tuple, state.get[0] if state.exists else [])]
    )
    state.update((messages,))

    expiry_flags = (
        curr[0] - prev[0] > ttl * MICROSECONDS_PER_SECOND
        for prev, curr in pairwise(messages)
    )
    numbered_messages = list(zip(messages, accumulate(expiry_flags, initial=0)))
    affected_histories = {
        history_no
        for message, history_no in numbered_messages
        if message in new_messages
    }
    updates = [
        (*message, history_no, message in new_messages)
        for message, history_no in numbered_messages
        if history_no in affected_histories
    ]
    yield pd.DataFrame({"session_id": key, "changed": [updates]})


def _update_span_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState, ttl: int
) -> Iterator[pd.DataFrame]:
    """Add a span for each new message, then merge spans that are at most ``ttl`` seconds apart."""
    spans = list(map(tuple, state.get[0] if state.exists else []))
    for pdf in arrivals:
        sorted_spans = sorted(
            [
                *spans,
                *(
                    (time, message_id, time, 1)
                    for time, message_id in zip(pdf["time"], pdf["message_id"])
                ),
            ]
        )
        spans = sorted_spans[:1]
        for span in sorted_spans[1:]:
            (start, first_id, end, count), (next_start, _, next_end, next_count) = (
                spans[-1],
                span,
            )
            if next_start - end > ttl * MICROSECONDS_PER_SECOND:
                spans.append(span)
            else:
                spans[-1] = start, first_id, max(end, next_end), count + next_count
    state.update((spans,))
    yield pd.DataFrame({"session_id": key, "spans": [spans]})
