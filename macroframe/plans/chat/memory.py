"""The chat message log and the TTL-based histories used as model context."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from macroframe.defaults import HISTORY_TTL_SECONDS, NOW
from macroframe.functions.dates import timestamp_ntz_literal
from macroframe.operators import histories
from macroframe.operators.histories import MESSAGE_SCHEMA
from macroframe.parallelism import skew_join
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.tables import read_table
from macroframe.sources.versioned import VersionedTable, quarantine

log = logging.getLogger(__name__)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid, deduplicated chat messages."""
    return histories.valid_messages(
        histories.parse_messages(read_table(spark, data_dir, "chat_messages"))
    )


def message_log(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append new messages to the stored log, quarantine malformed ones and return the log.

    Messages are numbered on read, so late-arriving messages are ordered correctly without rewriting the log.
    """
    location = job_folder(spark, location)
    parsed = materialize(
        histories.parse_messages(read_table(spark, data_dir, "chat_messages"))
    )
    quarantine(histories.invalid_messages(parsed), location, "chat_messages")

    log_table = VersionedTable(spark, f"{location}/message_log", MESSAGE_SCHEMA)
    log_table.append(
        histories.valid_messages(parsed).join(
            log_table.read(), "message_id", "left_anti"
        )
    )
    numbered = histories.number_messages(log_table.read())
    return numbered.select(
        "message_id", "session_id", "message_no", "sent_at", "role", "content"
    )


def expire_sessions(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    ttl: int = HISTORY_TTL_SECONDS,
) -> DataFrame:
    """Summarize each history as of ``now``, including its expiry time and an ``is_live`` flag."""
    messages = read_messages(spark, data_dir).filter(
        col("sent_at") <= timestamp_ntz_literal(now)
    )
    summaries = histories.summarize_histories(messages, ttl).drop("history_no")
    return summaries.withColumn(
        "is_live", col("expires_at") >= timestamp_ntz_literal(now)
    )


def _unexpired_messages(messages: DataFrame, now: datetime, ttl: int) -> DataFrame:
    active_sessions = (
        histories.summarize_histories(messages, ttl)
        .filter(col("expires_at") >= timestamp_ntz_literal(now))
        .groupBy("session_id")
        .agg(F.min("started_at").alias("live_since"))
    )
    return skew_join(messages, active_sessions, "session_id").filter(
        col("sent_at") >= col("live_since")
    )


def purge_expired_messages(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    now: datetime = NOW,
    ttl: int = HISTORY_TTL_SECONDS,
) -> DataFrame:
    """Overwrite the chat memory table with all messages from histories unexpired at ``now``, and return it.

    Expired messages are filtered out before the write and removed in the same commit that stores the unexpired ones.
    An interrupted run therefore cannot lose unexpired messages or restore expired ones, and a rerun writes nothing.
    Files from earlier runs are logged in a warning but not deleted; ``VersionedTable.superseded`` lists them.
    """
    memory_table = VersionedTable(
        spark, f"{job_folder(spark, location)}/chat_memory", MESSAGE_SCHEMA
    )
    messages = read_messages(spark, data_dir).filter(
        col("sent_at") <= timestamp_ntz_literal(now)
    )
    merged = memory_table.read().unionByName(
        messages.join(memory_table.read(), "message_id", "left_anti")
    )
    unexpired = memory_table.replace_if_changed(_unexpired_messages(merged, now, ttl))
    for path in memory_table.superseded():
        log.warning(
            "%s is no longer read; delete it to be rid of the expired messages in it",
            path,
        )
    return unexpired


def chat_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one transcript per session, formatted as Human, AI and System lines."""
    return histories.build_transcripts(read_messages(spark, data_dir))


def turn_history(
    spark: SparkSession, data_dir: str, ttl: int = HISTORY_TTL_SECONDS
) -> DataFrame:
    """Return each message with the chat history as of the time it was sent."""
    return histories.with_message_history(
        materialize(read_messages(spark, data_dir)), ttl
    )


def question_history(
    spark: SparkSession, data_dir: str, ttl: int = HISTORY_TTL_SECONDS
) -> DataFrame:
    """Return each question's unexpired session history as of the time it was asked."""
    questions = read_table(spark, data_dir, "user_questions")
    enriched = histories.with_question_history(
        questions, materialize(read_messages(spark, data_dir)), ttl
    )
    return enriched.select("question_id", "history_count", "history")
