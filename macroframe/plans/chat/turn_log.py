"""Persistent chat log of answered questions and their replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, posexplode

from macroframe.functions.messages import decode_payload, encode_payload
from macroframe.functions.text import has_text
from macroframe.operators.histories import parse_messages, valid_messages
from macroframe.operators.ranking import number_rows
from macroframe.schemas import SCHEMAS
from macroframe.sources.scratch import materialize
from macroframe.sources.versioned import VersionedTable

GENERATED_ID_OFFSET = 1 << 62


class TurnLog:
    """A ``chat_messages`` table under ``location`` that also records a ``question_id`` for generated messages.

    Initialization appends any ``source_messages`` not yet in the table. Generated messages get IDs above
    ``GENERATED_ID_OFFSET`` to avoid collisions with source messages logged later.
    """

    def __init__(self, spark: SparkSession, location: str, source_messages: DataFrame):
        schema = f"{SCHEMAS['chat_messages']}, question_id bigint"
        self._table = VersionedTable(spark, f"{location}/chat_messages", schema)
        existing = self._table.read().filter(col("question_id").isNull())
        self._table.append(
            source_messages.join(existing, "message_id", "left_anti").withColumn(
                "question_id", lit(None)
            )
        )

    def messages(self) -> DataFrame:
        """Return a snapshot of the parsed, valid messages in the log."""
        return materialize(valid_messages(parse_messages(self._table.read())))

    def open_turns(self, questions: DataFrame) -> DataFrame:
        """Return the unanswered questions that have a session ID and non-blank text."""
        turns = questions.filter(
            col("session_id").isNotNull() & has_text(col("question"))
        )
        return turns.join(self._table.read(), "question_id", "left_anti")

    def remember(self, turns: DataFrame) -> None:
        """Append each ``question`` followed by its ``reply`` in one atomic commit, so no turn is partially written."""
        last_id = (
            self._table.read()
            .select(greatest(F.max("message_id"), lit(GENERATED_ID_OFFSET)))
            .scalar()
        )
        answered_turns = turns.select(
            "question_id", "session_id", "asked_at", "question", "reply"
        )
        payloads = array(
            encode_payload(lit("human"), col("question")),
            encode_payload(lit("ai"), col("reply")),
        )
        messages = number_rows(answered_turns, ["question_id"], "turn_no").select(
            "*", posexplode(payloads).alias("index", "payload")
        )
        message_id = last_id + 2 * col("turn_no") - 1 + col("index")
        asked_at = col("asked_at")
        self._table.append(
            messages.withColumns(
                {"message_id": message_id, "sent_at": asked_at, "logged_at": asked_at}
            )
        )

    def remembered(self) -> DataFrame:
        """Return the decoded question and reply messages for each answered question."""
        generated = self._table.read().filter(col("question_id").isNotNull())
        decoded = generated.withColumn("message", decode_payload(col("payload")))
        return decoded.select(
            "question_id", "message.role", "session_id", "sent_at", "message.content"
        )
