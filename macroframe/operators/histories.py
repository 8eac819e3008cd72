"""Chat memory: parse messages, split sessions into histories and render them as text.

A session's *history* ends when no message follows within the time to live (``ttl``, in seconds). Messages
are bucketed into *slots* one TTL long, so all messages in a slot belong to the same history. Sessions are
split with a window over slots, which are partially aggregated before the shuffle. This avoids a window
over individual messages, whose number per session is unbounded.

Text is collected only where the output needs a single string, so a task's memory use per session stays
close to the size of the largest value it returns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    lag,
    lit,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from macroframe.functions.dates import seconds_interval, time_bucket
from macroframe.functions.messages import (
    ROLE_PREFIXES,
    decode_payload,
    format_transcript_line,
)
from macroframe.functions.text import concat_in_order
from macroframe.operators.ranking import running_total
from macroframe.parallelism import never_broadcast, spread_by
from macroframe.sources.scratch import materialize

MESSAGE_SCHEMA = "message_id bigint, session_id string, sent_at timestamp_ntz, role string, content string"
MESSAGE_ORDER = ["sent_at", "message_id"]
SLOT_KEY = ["session_id", "slot"]
HISTORY_KEY = ["session_id", "history_no"]

# Rendering copies a history for every question or message that uses it, so those rows go into buckets of this size.
QUESTIONS_PER_BUCKET = 64


def parse_messages(raw_messages: DataFrame) -> DataFrame:
    """Deduplicate and decode raw messages."""
    return decode_messages(
        raw_messages.select("message_id", "session_id", "sent_at", "payload").distinct()
    )


def decode_messages(raw_messages: DataFrame) -> DataFrame:
    """Decode each payload into ``role`` and ``content``, with a rejection ``reason`` for invalid messages."""
    # The generator blocks predicate pushdown, which would otherwise parse the payload once per filter.
    decoded = raw_messages.select(
        "*", explode(array(decode_payload(col("payload")))).alias("message")
    )
    reason = (
        when(col("message").isNull(), "not_a_json_object")
        .when(
            col("message.role").isNull() | ~col("message.role").isin(*ROLE_PREFIXES),
            "unknown_type",
        )
        .when(col("message.content").isNull(), "no_text_content")
    )
    return decoded.select(
        "message_id",
        "session_id",
        "sent_at",
        "message.*",
        "payload",
        reason.alias("reason"),
    )


def valid_messages(parsed: DataFrame) -> DataFrame:
    """Return the valid messages, conforming to ``MESSAGE_SCHEMA``."""
    return parsed.filter(col("reason").isNull()).drop("payload", "reason")


def invalid_messages(parsed: DataFrame) -> DataFrame:
    """Return the invalid messages with their payload and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).drop("role", "content")


def number_messages(messages: DataFrame) -> DataFrame:
    """Add ``message_no``, a 1-based sequence number per session that does not reset after inactivity."""
    minute = time_bucket(col("sent_at"), 60)
    return running_total(
        messages, ["session_id"], minute, MESSAGE_ORDER, lit(1), "message_no"
    )


def summarize_histories(messages: DataFrame, ttl: int) -> DataFrame:
    """Return one row per history with its first message id, start, end and expiry times, and message count."""
    return (
        _history_slots(messages, ttl)
        .groupBy(HISTORY_KEY)
        .agg(
            min_by("first_message_id", "slot").alias("first_message_id"),
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            (F.max("last_at") + seconds_interval(ttl)).alias("expires_at"),
            F.sum("message_count").alias("message_count"),
        )
    )


def with_history_no(messages: DataFrame, ttl: int) -> DataFrame:
    """Add ``history_no``, the 1-based sequence number of the history within its session."""
    return _messages_in_slots(messages, _history_slots(messages, ttl), ttl)


def build_transcripts(messages: DataFrame) -> DataFrame:
    """Build one ``transcript`` per session by rendering hourly chunks in parallel and concatenating them."""
    hourly_chunks = messages.groupBy(
        "session_id", time_bucket(col("sent_at"), 3600).alias("hour")
    ).agg(
        F.count("*").alias("message_count"),
        concat_in_order(_format_message_line(), MESSAGE_ORDER, "\n").alias("piece"),
    )
    return hourly_chunks.groupBy("session_id").agg(
        F.sum("message_count").alias("message_count"),
        concat_in_order(col("piece"), ["hour"], "\n").alias("transcript"),
    )


def with_message_history(messages: DataFrame, ttl: int) -> DataFrame:
    """Return each message with ``history``, the text of the ``history_count`` messages before it in its history."""
    return with_history_from_first_new_message(
        with_history_no(messages, ttl).withColumn("is_new", lit(True))
    )


def with_history_from_first_new_message(messages: DataFrame) -> DataFrame:
    """Like ``with_message_history``, but start from the first ``is_new`` message of each history.

    The input must contain complete histories with ``history_no`` already assigned.
    """
    first_new_position = array_position("entries.is_new", True).cast("int")
    bucket_start = explode(
        sequence(first_new_position, size("entries"), lit(QUESTIONS_PER_BUCKET))
    )
    buckets = _collect_history_entries(messages, "role", "is_new").withColumn(
        "lot_start", bucket_start
    )
    sliced = buckets.select(
        *HISTORY_KEY,
        "lot_start",
        F.slice("entries.line", 1, col("lot_start") + QUESTIONS_PER_BUCKET - 2).alias(
            "lines"
        ),
        F.slice(
            arrays_zip("entries.message_id", "entries.role"),
            "lot_start",
            QUESTIONS_PER_BUCKET,
        ).alias("lot"),
    )
    exploded = spread_by(sliced, *HISTORY_KEY, "lot_start").select(
        "*", posexplode("lot").alias("index", "entry")
    )
    prior_count = col("lot_start") + col("index") - 1
    return exploded.select(
        "entry.message_id",
        "session_id",
        "entry.role",
        *_render_history_columns(col("lines"), prior_count),
    )


def with_question_history(
    questions: DataFrame, messages: DataFrame, ttl: int
) -> DataFrame:
    """Add ``history_count`` and ``history``, the session's chat history just before ``asked_at``.

    They are 0 and an empty string if the session is unknown or its history had expired.
    """
    bucketed_questions = materialize(bucket_questions(questions, messages, ttl))
    bucket_entries = collect_entries_by_bucket(bucketed_questions, messages, ttl)

    # Give each question without a history its own bucket, so null session ids do not skew the join.
    assignments = bucketed_questions.select("question_id", "history_no", "lot")
    salted = questions.join(assignments, "question_id", "left").withColumn(
        "lot", coalesce("lot", "question_id")
    )

    # Render the history after the join so the rendered text is never shuffled.
    prior_count = size(
        F.filter("entries.sent_at", lambda sent_at: sent_at < col("asked_at"))
    )
    return (
        salted.join(never_broadcast(bucket_entries), [*HISTORY_KEY, "lot"], "left")
        .withColumn("entries", coalesce("entries", array()))
        .select(
            *questions.columns,
            *_render_history_columns(col("entries.line"), prior_count),
        )
    )


def bucket_questions(questions: DataFrame, messages: DataFrame, ttl: int) -> DataFrame:
    """Return questions that have an active history, with ``history_no`` and a bucket (``lot``) assigned in time order."""
    matched = materialize(_locate(questions, summarize_histories(messages, ttl), ttl))
    minute = time_bucket(col("asked_at"), 60)
    numbered = running_total(
        matched, HISTORY_KEY, minute, ["asked_at", "question_id"], lit(1), "reader_no"
    )
    return numbered.select(
        *matched.columns, ceil(col("reader_no") / QUESTIONS_PER_BUCKET).alias("lot")
    )


def collect_entries_by_bucket(
    bucketed_questions: DataFrame, messages: DataFrame, ttl: int
) -> DataFrame:
    """Return one row per question bucket, with the messages sent before its last question as ``entries``."""
    cutoff = col("until")
    bucket_cutoffs = bucketed_questions.groupBy(*HISTORY_KEY, "lot").agg(
        F.max("asked_at").alias("until")
    )
    history_cutoffs = bucketed_questions.groupBy(HISTORY_KEY).agg(
        F.max("asked_at").alias("until")
    )
    slots = (
        _history_slots(messages, ttl)
        .join(history_cutoffs, HISTORY_KEY)
        .filter(col("started_at") < cutoff)
    )
    histories = never_broadcast(
        _collect_history_entries(_messages_in_slots(messages, slots, ttl))
    )
    prior_entries = F.filter("entries", lambda entry: entry["sent_at"] < cutoff)
    return histories.join(bucket_cutoffs, HISTORY_KEY).select(
        *HISTORY_KEY, "lot", prior_entries.alias("entries")
    )


def _history_slots(messages: DataFrame, ttl: int) -> DataFrame:
    """Aggregate messages by session and slot, and assign each slot its ``history_no``."""
    slots = messages.groupBy(
        "session_id", time_bucket(col("sent_at"), ttl).alias("slot")
    ).agg(
        F.min(struct(*MESSAGE_ORDER))["message_id"].alias("first_message_id"),
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("last_at"),
        F.count("*").alias("message_count"),
    )
    window = Window.partitionBy("session_id").orderBy("slot")
    after_expiry = col("started_at") > lag("last_at").over(window) + seconds_interval(
        ttl
    )
    flagged = slots.withColumn("after_expiry", after_expiry)
    return flagged.withColumn("history_no", count_if("after_expiry").over(window) + 1)


def _messages_in_slots(messages: DataFrame, slots: DataFrame, ttl: int) -> DataFrame:
    """Return the messages in the given slots, with their ``history_no``."""
    with_slot = messages.withColumn("slot", time_bucket(col("sent_at"), ttl))
    return with_slot.join(slots.select(*SLOT_KEY, "history_no"), SLOT_KEY).select(
        *messages.columns, "history_no"
    )


def _locate(questions: DataFrame, histories: DataFrame, ttl: int) -> DataFrame:
    """Match questions to the history active at ``asked_at``, using an inner equi-join on session and slot."""
    active_slots = sequence(
        time_bucket(col("started_at"), ttl), time_bucket(col("expires_at"), ttl)
    )
    asked_at = col("asked_at")
    return (
        questions.select(
            "question_id",
            "session_id",
            "asked_at",
            time_bucket(asked_at, ttl).alias("slot"),
        )
        .join(histories.withColumn("slot", explode(active_slots)), SLOT_KEY)
        .filter((col("started_at") < asked_at) & (asked_at <= col("expires_at")))
        .select("question_id", "asked_at", *HISTORY_KEY)
    )


def _format_message_line() -> Column:
    return format_transcript_line(col("role"), col("content"))


def _collect_history_entries(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect each history's messages into a chronologically sorted ``entries`` array."""
    entry = struct(*MESSAGE_ORDER, _format_message_line().alias("line"), *extra_columns)
    return messages.groupBy(HISTORY_KEY).agg(
        sort_array(collect_list(entry)).alias("entries")
    )


def _render_history_columns(lines: Column, count: Column) -> list[Column]:
    text = concat_ws("\n", F.slice(lines, 1, count))
    return [count.cast("bigint").alias("history_count"), text.alias("history")]
