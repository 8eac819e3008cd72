"""Answer pending chat turns with a tool-calling agent and save the replies to the chat history.

Each turn depends on the replies before it, so turns are processed in rounds. Round n handles the n-th pending turn
of every history at once. The number of rounds depends on the longest run of unanswered turns, not on total volume.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    count,
    lit,
    nullif,
    when,
)

from macroframe.defaults import HISTORY_TTL_SECONDS
from macroframe.functions.dates import time_bucket
from macroframe.functions.messages import format_transcript_line
from macroframe.functions.text import fill_template, concat_in_order
from macroframe.offline_models import scripted_chat_agent
from macroframe.operators.agent import ANSWERED, build_instructions, run_agent
from macroframe.operators.embedding import EmbeddingModel
from macroframe.operators.histories import HISTORY_KEY, MESSAGE_ORDER, with_history_no
from macroframe.operators.inference import CallPolicy, Completer, Model
from macroframe.operators.ranking import running_total
from macroframe.operators.reshape import union_all
from macroframe.plans.assistant.tools import example_tool, search_tool
from macroframe.plans.chat.prompts import TEMPLATE
from macroframe.plans.chat.turn_log import TurnLog
from macroframe.plans.retrieval.similarity import read_documents
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.tables import read_table
from macroframe.sources.versioned import VersionedTable

TASK_PROMPT = "You are chatting with a person about economics and markets. You may use the tools below."

TURN_SCHEMA = (
    "question_id bigint, session_id string, asked_at timestamp_ntz, question string, status string, tools string, "
    "history_count bigint, reply string, error string"
)
TURN_KEY = [*HISTORY_KEY, "turn_no"]


def chat_agent_tool_use(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    model: Model = scripted_chat_agent,
    temperature: float = 0.0,
    policy: CallPolicy = CallPolicy(),
    embedder: EmbeddingModel | None = None,
    max_steps: int = 15,
) -> DataFrame:
    """Reply to each session's pending questions, with article search and example lookup as tools.

    Answered turns are appended to the chat log at ``location``. Unanswered turns keep their history from expiring
    but are not added to it, and stay pending for the next run. A restart does not repeat completed model calls.
    Returns every turn so far with its ``status``, the ``tools`` used, its history message count and the ``reply``.
    """
    location = job_folder(spark, location)
    turn_log = TurnLog(spark, location, read_table(spark, data_dir, "chat_messages"))
    questions = turn_log.open_turns(read_table(spark, data_dir, "user_questions")).drop(
        "reviewed_query"
    )
    turns = materialize(
        _number_turns(questions, turn_log.messages()).sortWithinPartitions("turn_no"),
        long_rows=True,
    )
    completer = Completer(spark, location, model, temperature, policy)
    tools = [
        search_tool("Search", read_table(spark, data_dir, "finance_articles")),
        example_tool("SQL", read_documents(spark, data_dir), embedder),
    ]
    fields = {
        "history": col("history"),
        "question": col("question"),
        "context": lit(""),
    }
    initial_prompt = fill_template(
        TEMPLATE, header=lit(build_instructions(TASK_PROMPT, tools)), **fields
    )

    round_results = []
    for turn_no in range(1, (turns.agg(F.max("turn_no")).first()[0] or 0) + 1):
        current_turns = turns.filter(col("turn_no") == turn_no)
        with_history = (
            _prepend_previous_history(round_results[-1], current_turns)
            if round_results
            else current_turns
        )
        round_results.append(
            run_agent(with_history, initial_prompt, completer, tools, max_steps)
        )

    turns_table = VersionedTable(spark, f"{location}/chat_turns", TURN_SCHEMA)
    if round_results:
        replies = union_all(round_results).withColumnRenamed("answer", "reply")
        outcomes = replies.withColumn("tools", array_join("steps.tool", ", "))
        turn_log.remember(
            turns_table.upsert(outcomes, by=["question_id"]).filter(
                col("status") == ANSWERED
            )
        )
    return turns_table.read().drop("question")


def _number_turns(questions: DataFrame, messages: DataFrame) -> DataFrame:
    """Add each question's ``turn_no`` within its history, and the messages since the previous turn as ``history``."""
    question_events = questions.select(
        "question_id",
        "session_id",
        col("asked_at").alias("sent_at"),
        col("question_id").alias("message_id"),
    )
    timeline = materialize(
        with_history_no(union_all([messages, question_events]), HISTORY_TTL_SECONDS)
    )
    is_turn = col("question_id").isNotNull()
    minute = time_bucket(col("sent_at"), 60)
    order_by = ["sent_at", ~is_turn, "message_id"]
    with_turn_no = materialize(
        running_total(
            timeline, HISTORY_KEY, minute, order_by, is_turn.cast("int"), "turn_no"
        )
    )

    turn_numbers = with_turn_no.filter(is_turn).select("question_id", *TURN_KEY)
    prior_messages = (
        with_turn_no.filter(~is_turn)
        .withColumn("turn_no", col("turn_no") + 1)
        .join(turn_numbers.withColumnRenamed("question_id", "reader"), TURN_KEY)
        .groupBy(col("reader").alias("question_id"))
        .agg(
            count("*").alias("history_count"),
            concat_in_order(
                format_transcript_line(col("role"), col("content")), MESSAGE_ORDER, "\n"
            ).alias("history"),
        )
    )
    numbered_questions = questions.join(turn_numbers.drop("session_id"), "question_id")
    return numbered_questions.join(prior_messages, "question_id", "left").fillna(
        {"history_count": 0}
    )


def _prepend_previous_history(previous_turns: DataFrame, turns: DataFrame) -> DataFrame:
    """Prepend the previous turn's history, plus its question and reply if answered, to each turn's ``history``."""
    was_answered = col("status") == ANSWERED
    lines = (
        format_transcript_line(lit(role), col(column))
        for role, column in (("human", "question"), ("ai", "answer"))
    )
    previous_history = previous_turns.select(
        *HISTORY_KEY,
        array("history", *(when(was_answered, line) for line in lines)).alias(
            "earlier_lines"
        ),
        (col("history_count") + 2 * was_answered.cast("int")).alias("earlier_count"),
    )
    merged_columns = {
        "history": nullif(concat_ws("\n", "earlier_lines", "history"), lit("")),
        "history_count": col("earlier_count") + col("history_count"),
    }
    return (
        turns.join(previous_history, HISTORY_KEY)
        .withColumns(merged_columns)
        .select(turns.columns)
    )
