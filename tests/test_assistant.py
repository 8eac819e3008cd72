"""Tests for question answering. All questions, chat turns and model replies are synthetic test data."""

import json
import uuid

import pytest
from macroframe.offline_models import QUERIES_BY_KEYWORDS
from macroframe.operators.embedding import hashed_token_model
from macroframe.plans.assistant.chat_agent import chat_agent_tool_use
from macroframe.plans.assistant.routing import answer_questions
from macroframe.plans.assistant.sql_agent import sql_agent_answers
from macroframe.plans.assistant.text_to_sql import text_to_sql_answers
from macroframe.plans.chat.memory import chat_transcript
from macroframe.plans.reports.named import peak_unemployment
from macroframe.plans.retrieval.starters import seed_examples
from tests.building import (
    timestamp_at,
    axis,
    day,
    make_message_row,
    rows,
    stop_before_commit,
    count_by,
)
from tests.comparison import run_duckdb_query

INDICATORS = [
    (area, day(n), float(100 * area + n)) for area in (1, 2, 3) for n in range(12)
]


def test_model_generates_sql_from_schema_descriptions_and_summarizes_result(
    spark, tables
):
    def model(prompt, temperature):
        if prompt.endswith("Answer:"):
            return " It is " + prompt.splitlines()[-2].removeprefix("Result: ")
        assert "unrate double, such as 100.0, 101.0, 102.0" in prompt
        sql_reply = "Here:\n```sql\nSELECT area_id, max(unrate) AS top FROM economic_indicators GROUP BY 1;\n```"
        return {"top": sql_reply, "drop": "DROP TABLE business_cycles", "poem": ""}[
            prompt.split()[-2]
        ]

    cases = [(1, "top"), (2, "top"), (1, "drop"), (1, "poem"), (1, "crash"), (1, None)]
    questions = [
        (n, area, None, timestamp_at(0), text) for n, (area, text) in enumerate(cases)
    ]
    answers_df = text_to_sql_answers(
        spark,
        tables(economic_indicators=INDICATORS, user_questions=questions),
        model=model,
    )
    assert rows(answers_df, "question_id", "status", "answer") == [
        (0, "answered", 'It is [{"area_id":1,"top":111.0}]'),
        (1, "answered", 'It is [{"area_id":2,"top":211.0}]'),
        (2, "sql_failed", None),
        (3, "declined", None),
        (4, "model_failed", None),
        (5, "skipped", None),
    ]


def test_sql_agent_repairs_invalid_example_query(spark, tables):
    def model(prompt, temperature):
        question, *steps = prompt.rpartition("Question: ")[2].split("\nObservation: ")
        if question.startswith("endless"):
            return (
                "Action: guess\nAction Input: 1\nObservation: made up\nFinal Answer: 1"
            )
        if question.startswith("crash"):
            raise TimeoutError
        if not steps:
            return "Action: similar_examples\nAction Input: highest rate"
        if steps[-1].startswith("highest rate"):
            return f"Action: check_query\nAction Input: {steps[-1].splitlines()[1]}"
        if steps[-1].startswith("Error") and "`jobless`" in steps[-1]:
            return "Action: run_query\nAction Input: SELECT max(unrate) AS top\nFROM economic_indicators"
        return f"I know it now.\nFinal Answer: {steps[-1]}"

    data_dir = tables(
        economic_indicators=INDICATORS,
        user_questions=[
            (n, 2, None, timestamp_at(0), text)
            for n, text in enumerate(["top", "endless", "crash", ""])
        ],
        sql_examples=[
            (1, 2, timestamp_at(0), "oil output", "SELECT 1"),
            (
                2,
                2,
                timestamp_at(0),
                "highest rate",
                "SELECT max(jobless) FROM economic_indicators",
            ),
        ],
    )
    answers_df = sql_agent_answers(
        spark, data_dir, model=model, embedder=hashed_token_model(), max_steps=4
    )
    assert rows(answers_df, "question_id", "status", "tools", "answer") == [
        (0, "answered", "similar_examples, check_query, run_query", '[{"top":211.0}]'),
        (1, "out_of_steps", "guess, guess, guess", None),
        (2, "model_failed", "", None),
        (3, "skipped", None, None),
    ]


@pytest.mark.parametrize("job", [text_to_sql_answers, sql_agent_answers])
def test_offline_model_answers_match_named_report(spark, small_sample, job):
    answers_df = job(spark, small_sample)
    status_counts = count_by(answers_df, "status")
    assert (
        status_counts.keys() <= {"answered", "declined", "skipped"}
        and status_counts["answered"] > 0.7 * status_counts.total()
    )

    peaks_by_area = dict(rows(peak_unemployment(spark, small_sample)))
    peak_answers = rows(
        answers_df.filter(
            answers_df.sql == QUERIES_BY_KEYWORDS["unemployment|jobless"]
        ),
        "area_id",
        "result",
    )
    assert peak_answers
    for area_id, result in peak_answers:
        assert next(
            (row["peak"] for row in json.loads(result)), None
        ) == peaks_by_area.get(area_id)


def test_chat_turns_use_tools_and_conversation_history(spark, tables, location):
    def model(prompt, temperature):
        history, _, turn = prompt.rpartition("\nQuestion: ")
        question, _, steps = turn.partition("\n ")
        if not steps:
            return f"Action: {'Search' if question == 'oil' else 'SQL'}\nAction Input: {question}"
        observation = steps.partition("Observation: ")[2].splitlines()[0]
        return f"Final Answer: {observation} after {history.count('AI: ')}"

    questions = [
        ("s", 100, "oil"),
        ("s", 650, "rate"),
        ("s", 1200, "oil"),
        ("s", 1801, "rate"),
        (None, 0, "oil"),
    ]
    data_dir = tables(
        user_questions=[
            (n, 1, session, timestamp_at(second), text, axis(0))
            for n, (session, second, text) in enumerate(questions)
        ],
        chat_messages=[make_message_row(1, 0, "ai", "welcome")],
        sql_examples=[(1, 1, timestamp_at(0), "top rate", "SELECT 1", None, axis(0))],
        finance_articles=[
            (1, "https://a.example", None, "bonds fell"),
            (2, "https://b.example", None, "oil rose"),
        ],
    )
    for _ in range(2):
        turns_df = chat_agent_tool_use(spark, data_dir, location, model)
        assert rows(turns_df, "question_id", "tools", "history_count", "reply") == [
            (0, "Search", 1, "https://b.example after 1"),
            (1, "SQL", 3, "top rate after 2"),
            (2, "Search", 5, "https://b.example after 3"),
            (3, "SQL", 0, "top rate after 0"),
        ]
    assert rows(chat_transcript(spark, location), "session_id", "message_count") == [
        ("s", 9)
    ]


def test_offline_chat_agent_answers_all_edge_case_turns(spark, awkward):
    expected = run_duckdb_query(
        "SELECT * FROM user_questions WHERE session_id IS NOT NULL AND question <> ''",
        awkward,
    )
    turns_df = chat_agent_tool_use(spark, awkward)
    assert count_by(turns_df, "status") == {"answered": expected.num_rows}
    assert count_by(turns_df, "tools").keys() == {"Search", "SQL"}


def test_follow_up_selects_tool_from_previous_reply_and_restart_does_not_repeat_calls(
    spark, tables, tmp_path
):
    (calls_dir := tmp_path / "calls").mkdir()

    def model(prompt, temperature):
        (calls_dir / uuid.uuid4().hex).touch()
        if "Observation:" in prompt:
            return "Final Answer: try the examples"
        return f"Action: {'SQL' if 'AI: try the examples' in prompt else 'Search'}\nAction Input: oil"

    data_dir = tables(
        user_questions=[(n, 1, "s", timestamp_at(n), "oil") for n in (1, 2)]
    )
    location = f"{tmp_path}/location"
    with stop_before_commit("chat_turns"):
        chat_agent_tool_use(spark, data_dir, location, model)
    turns_df = chat_agent_tool_use(spark, data_dir, location, model)
    assert rows(turns_df, "question_id", "tools") == [(1, "Search"), (2, "SQL")]
    assert len(list(calls_dir.iterdir())) == 4
