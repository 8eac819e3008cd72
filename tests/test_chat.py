"""Tests for chat memory, prompts and completions. All chat turns are synthetic."""

import uuid
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from macroframe import oracles
from macroframe.operators import histories
from macroframe.operators.inference import CallPolicy, NamedModel
from macroframe.plans.chat import memory, prompts
from macroframe.sources.tables import read_table
from macroframe.sources.versioned import VersionedTable
from tests.building import (
    timestamp_at,
    axis,
    make_message_row,
    rows,
    stop_before_commit,
)
from tests.comparison import assert_same_rows, run_duckdb_query


@pytest.fixture
def calls(tmp_path):
    """Return a stub model that records each prompt to a file, and a function that lists the recorded prompts."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def model(prompt, temperature):
        (calls_dir / uuid.uuid4().hex).write_text(prompt)
        if "fail" in prompt:
            raise TimeoutError("no reply")
        return f"{prompt} at {temperature}"

    return model, lambda: sorted(file.read_text() for file in calls_dir.iterdir())


def make_question_rows(*texts):
    return [(n, 1, "s", timestamp_at(n), text) for n, text in enumerate(texts, 1)]


def test_session_expires_only_after_ttl_is_exceeded(spark, tables):
    data_dir = tables(
        chat_messages=[
            make_message_row(n, second, "human", "")
            for n, second in enumerate([0, 600, 1201])
        ]
    )
    summary_df = memory.expire_sessions(spark, data_dir, now=timestamp_at(1801))
    assert rows(summary_df, "first_message_id", "message_count", "is_live") == [
        (0, 2, False),
        (2, 1, True),
    ]


@pytest.mark.parametrize(
    "job", [memory.turn_history, memory.question_history, memory.chat_transcript]
)
def test_long_history_with_many_questions_matches_oracle(spark, tables, job):
    data_dir = tables(
        chat_messages=[
            make_message_row(-n, n // 2 * 50, "ai", f"turn {n}") for n in range(300)
        ],
        user_questions=[(n, 1, "s", timestamp_at(n * 25)) for n in range(340)],
    )
    assert_same_rows(
        job(spark, data_dir),
        run_duckdb_query(oracles.statement(job.__name__), data_dir),
    )


def test_bucket_collects_only_messages_before_its_last_question(spark, tables):
    data_dir = tables(
        chat_messages=[
            make_message_row(n, 10 * n, "ai", f"turn {n}") for n in range(200)
        ],
        user_questions=[(-n, 1, "s", timestamp_at(10 * n + 5)) for n in range(150)],
    )
    messages_df = memory.read_messages(spark, data_dir)
    bucketed_df = histories.bucket_questions(
        read_table(spark, data_dir, "user_questions"), messages_df, ttl=600
    )
    entries_df = histories.collect_entries_by_bucket(bucketed_df, messages_df, ttl=600)
    assert rows(entries_df.selectExpr("lot", "size(entries) AS messages")) == [
        (1, 64),
        (2, 128),
        (3, 150),
    ]


def test_message_log_deduplicates_and_orders_late_arrivals(spark, tables, location):
    first_batch = [
        make_message_row(1, 10, "ai", "b"),
        make_message_row(2, 11, "tool", "x"),
        (3, "s", timestamp_at(12), timestamp_at(12), "{"),
    ]
    memory.message_log(spark, tables(chat_messages=first_batch), location)
    log_df = memory.message_log(
        spark,
        tables(chat_messages=[*first_batch, make_message_row(4, 0, "human", "a")]),
        location,
    )

    assert rows(log_df, "message_no", "content") == [(1, "a"), (2, "b")]
    quarantined_df = read_table(spark, location, "quarantine/chat_messages")
    assert rows(quarantined_df, "message_id", "reason") == [
        (2, "unknown_type"),
        (3, "not_a_json_object"),
    ]


def test_purge_is_idempotent_and_never_writes_expired_messages(spark, tables, location):
    def read_stored_contents():
        files = Path(location).rglob("*.parquet")
        return sorted(
            text
            for file in files
            for text in pq.ParquetFile(file).read()["content"].to_pylist()
        )

    turns = [
        make_message_row(1, 0, "ai", "old"),
        make_message_row(2, 700, "ai", "a"),
        make_message_row(3, 1300, "ai", "b"),
    ]
    data_dir = tables(chat_messages=[*turns, make_message_row(4, 1901, "ai", "new")])
    for _ in range(2):
        live_df = memory.purge_expired_messages(
            spark, data_dir, location, now=timestamp_at(1900)
        )
        assert read_stored_contents() == ["a", "b"]

    with stop_before_commit("chat_memory"):
        memory.purge_expired_messages(spark, data_dir, location, now=timestamp_at(1901))
    assert (
        rows(read_table(spark, location, "chat_memory"), "content")
        == rows(live_df, "content")
        == [("a",), ("b",)]
    )
    assert rows(
        memory.purge_expired_messages(
            spark, data_dir, location, now=timestamp_at(1901)
        ),
        "content",
    ) == [("new",)]
    superseded_paths = VersionedTable(spark, f"{location}/chat_memory").superseded()
    assert [Path(path).name for path in superseded_paths] == ["version=2", "version=1"]


def test_header_and_template_are_configurable(spark, tables):
    data_dir = tables(
        user_questions=[(1, 1, "s", timestamp_at(5), "{history} 100%", axis(0))],
        sql_examples=[(1, 1, timestamp_at(0), "like it", "SELECT 1", None, axis(0))],
        chat_messages=[
            make_message_row(1, 0, "human", "a"),
            make_message_row(2, 1, "ai", "b"),
            make_message_row(3, 5, "ai", "too late"),
        ],
    )
    prompts_df = prompts.assemble_prompts(
        spark, data_dir, "{H}", "{header}|{history}|{question}|{context_with_sql}"
    )
    assert rows(prompts_df, "prompt") == [
        ("{H}|Human: a\nAI: b|{history} 100%|like it\nSELECT 1",)
    ]


def test_prompts_are_deduplicated_and_only_failures_are_retried(
    spark, tables, location, calls
):
    model, get_sent_prompts = calls
    data_dir = tables(user_questions=make_question_rows("a", "a", "fail", "", None))
    for expected_failures in (2, 4):
        policy = CallPolicy(concurrency=2, attempts=2, backoff_seconds=0)
        assert rows(
            prompts.complete_prompts(spark, data_dir, location, model, 0.5, policy)
        ) == [
            (1, "ok", "a at 0.5", None),
            (2, "ok", "a at 0.5", None),
            (3, "failed", None, "TimeoutError: no reply"),
            (4, "skipped", None, None),
            (5, "skipped", None, None),
        ]
        assert get_sent_prompts() == ["a"] + ["fail"] * expected_failures
    assert ("a at 0.0",) in rows(
        prompts.complete_prompts(spark, data_dir, location, model), "completion"
    )


def test_restart_resends_only_uncommitted_prompts(spark, tables, location, calls):
    model, get_sent_prompts = calls
    data_dir = tables(user_questions=make_question_rows(*map(str, range(30))))
    policy = CallPolicy(prompts_per_commit=10)
    with stop_before_commit("completions", skip=2):
        prompts.complete_prompts(spark, data_dir, location, model, policy=policy)
    committed_count = read_table(spark, location, "completions").count()

    assert (
        rows(
            prompts.complete_prompts(spark, data_dir, location, model, policy=policy),
            "status",
        )
        == [("ok",)] * 30
    )
    assert committed_count > 0 and len(get_sent_prompts()) == 60 - committed_count


def test_turn_is_answered_once_and_logged_atomically(spark, tables, location, calls):
    model, get_sent_prompts = calls
    data_dir = tables(
        user_questions=make_question_rows("one", "fail", "two"),
        chat_messages=[make_message_row(70, 0, "system", "hello")],
    )
    with stop_before_commit("chat_messages", skip=1):
        prompts.answer_chat_turns(
            spark, data_dir, location, model, template="{question}"
        )
    for _ in range(2):
        prompts.answer_chat_turns(
            spark, data_dir, location, model, template="{question}"
        )

    assert get_sent_prompts() == ["fail"] * 3 + ["one", "two"]
    assert rows(memory.chat_transcript(spark, location), "transcript") == [
        ("System: hello\nHuman: one\nAI: one at 0.0\nHuman: two\nAI: two at 0.0",)
    ]


def test_completions_are_cached_per_model(spark, tables, location):
    def model(prompt, temperature, reply):
        return reply

    def get_completion(model_fn):
        return (
            prompts.complete_prompts(spark, data_dir, location, model_fn)
            .first()
            .completion
        )

    data_dir = tables(user_questions=make_question_rows("a"))
    assert [get_completion(partial(model, reply=reply)) for reply in "AB"] == ["A", "B"]
    assert [
        get_completion(NamedModel("v1", partial(model, reply=reply))) for reply in "CD"
    ] == ["C", "C"]


def test_turn_history_includes_late_messages_but_not_generated_turns(
    spark, tables, location
):
    def echo(prompt, temperature):
        return prompt

    first_batch = [make_message_row(1, 0, "system", "hello")]
    prompts.answer_chat_turns(
        spark,
        tables(user_questions=make_question_rows("one"), chat_messages=first_batch),
        location,
        echo,
    )
    data_dir = tables(
        user_questions=make_question_rows("one", "two"),
        chat_messages=[*first_batch, make_message_row(2, 1.5, "ai", "late")],
    )
    log_df = prompts.answer_chat_turns(spark, data_dir, location, echo)

    expected = (
        "Tools: Search, SQL\n\nBegin!\n\nSystem: hello\nAI: late\nQuestion: two\n "
    )
    assert rows(log_df.filter("question_id = 2 AND role = 'ai'"), "content") == [
        (expected,)
    ]
    assert rows(prompts.assemble_prompts(spark, data_dir))[1] == (2, expected)
    assert rows(memory.chat_transcript(spark, location), "message_count") == [(6,)]
