"""Run a tool-calling agent (Yao et al., *ReAct*, 2023) over a DataFrame of questions.

All pending questions advance together. Each step runs one batch of model calls, then one Spark job per
tool called, so the job count scales with the number of steps rather than questions. Only each step's
decisions are retained; its other intermediate tables are discarded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    regexp_extract,
    struct,
    substring_index,
    transform,
    when,
)

from macroframe.functions.text import strip
from macroframe.operators.inference import Completer
from macroframe.operators.reshape import union_all
from macroframe.sources.scratch import materialize_result

ANSWERED = "answered"
FINAL_ANSWER = "Final Answer:"
OBSERVATION = "\nObservation:"
STEP_FIELDS = "text: string, tool: string, input: string, observation: string"

TOOL_USE_PROMPT = (
    "To use a tool, write these two lines and stop:\n"
    "Action: <the tool's name>\n"
    "Action Input: <its input>\n"
    "The tool's output then follows as an observation. When you can answer, write:\n"
    f"{FINAL_ANSWER} <the answer>"
)


@dataclass(frozen=True)
class Tool:
    """An agent tool. ``run`` maps question rows with a ``tool_input`` to ``question_id`` and ``observation``."""

    name: str
    description: str
    run: Callable[[DataFrame], DataFrame]


def build_instructions(task: str, tools: Sequence[Tool]) -> str:
    """Build the prompt header from the task, tool descriptions and tool call format."""
    return "\n\n".join(
        [
            task,
            "\n".join(f"{tool.name}: {tool.description}" for tool in tools),
            TOOL_USE_PROMPT,
        ]
    )


def run_agent(
    questions: DataFrame,
    prompt_prefix: Column,
    completer: Completer,
    tools: Sequence[Tool],
    max_steps: int,
) -> DataFrame:
    """Run the agent on each question for up to ``max_steps`` steps. Every prompt starts with ``prompt_prefix``.

    Adds ``status`` (answered, model_failed or out_of_steps), ``answer``, ``error`` and ``steps`` (the tool
    calls and their observations). Calling an unknown tool produces an error observation so the model can retry.
    """
    initial_state = questions.withColumn(
        "steps", array().cast(f"array<struct<{STEP_FIELDS}>>")
    )

    def call_model(state: DataFrame) -> DataFrame:
        prompts = state.select(
            *initial_state.columns,
            concat(prompt_prefix, format_scratchpad(col("steps"))).alias("prompt"),
        )
        return _parse_completion(completer.complete(prompts))

    def run_tools_and_call_model(
        calls: DataFrame, called_tools: Sequence[Tool]
    ) -> DataFrame:
        return call_model(_run_tools(calls, called_tools, tools))

    next_step = partial(call_model, initial_state)
    finished_dfs = []
    for step in range(1, max_steps + 1):
        decisions = materialize_result(next_step, long_rows=True)
        if step == max_steps:
            decisions = decisions.fillna({"status": "out_of_steps"})
        finished_dfs.append(decisions.filter(col("status").isNotNull()))

        calls = decisions.filter(col("status").isNull())
        pending_count, *call_counts = calls.select(
            count("*"), *(count_if(_is_call_to(tool)) for tool in tools)
        ).first()
        if not pending_count:
            break
        next_step = partial(
            run_tools_and_call_model, calls, list(compress(tools, call_counts))
        )
    return union_all(finished_dfs).select(
        *questions.columns, "status", "answer", "error", "steps"
    )


def format_scratchpad(steps: Column) -> Column:
    """Format previous steps as the scratchpad text that follows the prompt prefix."""

    def format_step(step: Column) -> Column:
        return concat(
            step["text"], lit(f"{OBSERVATION} "), step["observation"], lit("\n")
        )

    return concat_ws("", transform(steps, format_step))


def _is_call_to(tool: Tool) -> Column:
    return col("tool") == tool.name


def _parse_completion(completions: DataFrame) -> DataFrame:
    """Parse each completion into a final answer or a tool call, truncating at any hallucinated observation."""
    text = col("text")
    has_answer = text.contains(FINAL_ANSWER)
    return completions.withColumn(
        "text", strip(substring_index("completion", OBSERVATION, 1))
    ).withColumns(
        {
            "status": when(text.isNull(), "model_failed").when(has_answer, ANSWERED),
            "answer": when(has_answer, strip(substring_index(text, FINAL_ANSWER, -1))),
            "tool": strip(regexp_extract(text, r"Action:(.*)", 1)),
            "tool_input": strip(regexp_extract(text, r"(?s)Action Input:(.*)", 1)),
        }
    )


def _run_tools(
    calls: DataFrame, called_tools: Sequence[Tool], tools: Sequence[Tool]
) -> DataFrame:
    tool_names = [tool.name for tool in tools]
    retry_hint = lit(
        f"Name one of these tools, or give a final answer: {', '.join(tool_names)}."
    )
    invalid_calls = calls.filter(~col("tool").isin(tool_names)).select(
        "question_id", retry_hint.alias("observation")
    )
    outputs = union_all(
        [
            invalid_calls,
            *(tool.run(calls.filter(_is_call_to(tool))) for tool in called_tools),
        ]
    )

    observation = coalesce(nullif("observation", lit("")), lit("Nothing was found."))
    step = struct(
        "text",
        "tool",
        col("tool_input").alias("input"),
        observation.alias("observation"),
    )
    return calls.join(outputs, "question_id", "left").withColumn(
        "steps", concat("steps", array(step))
    )
