"""Answer questions with a multi-step agent that inspects tables and examples, then validates, runs and fixes SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, try_element_at

from macroframe.defaults import TODAY
from macroframe.functions.text import fill_template, has_text
from macroframe.offline_models import scripted_sql_agent
from macroframe.operators.agent import build_instructions, run_agent
from macroframe.operators.area_sql import StatementRunner
from macroframe.operators.embedding import EmbeddingModel
from macroframe.operators.inference import CallPolicy, Completer, Model
from macroframe.plans.assistant.text_to_sql import (
    SQL_RULES,
    SQL_TEMPERATURE,
    table_descriptions,
)
from macroframe.plans.assistant.tools import (
    RUN_QUERY,
    example_tool,
    query_tools,
    schema_tools,
)
from macroframe.plans.retrieval.similarity import read_documents
from macroframe.sources.scratch import job_folder
from macroframe.sources.tables import queryable_tables, read_table
from macroframe.sources.versioned import overwrite_table

TASK_PROMPT = f"Answer the question from a database of economic series, using the tools below. {SQL_RULES}"


def sql_agent_answers(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    model: Model = scripted_sql_agent,
    temperature: float = SQL_TEMPERATURE,
    policy: CallPolicy = CallPolicy(),
    embedder: EmbeddingModel | None = None,
    today: date = TODAY,
    max_steps: int = 15,
    cap: int | None = None,
) -> DataFrame:
    """Write each question with the agent's answer, the ``tools`` it called, and its last query and result.

    ``status`` is answered, skipped (no text), model_failed or out_of_steps. A restart at the same location
    replays cached completions instead of calling the model again. The model receives every result row or, if
    ``cap`` is set, the first ``cap`` rows and the total row count.
    """
    location = job_folder(spark, location)
    tools = [
        *schema_tools(table_descriptions(spark, data_dir)),
        example_tool("similar_examples", read_documents(spark, data_dir), embedder),
        *query_tools(
            StatementRunner(spark, queryable_tables(spark, data_dir), today, cap)
        ),
    ]
    questions = read_table(spark, data_dir, "user_questions")
    header = lit(build_instructions(TASK_PROMPT, tools))
    question = col("question")
    prompt = fill_template(
        "{header}\n\nQuestion: {question}\n", header=header, question=question
    )
    inputs = questions.filter(has_text(question)).select(
        "question_id", "area_id", "question", "embedding"
    )

    outcomes = run_agent(
        inputs,
        prompt,
        Completer(spark, location, model, temperature, policy),
        tools,
        max_steps,
    )
    last_query = try_element_at(
        F.filter("steps", lambda step: step["tool"] == RUN_QUERY), lit(-1)
    )
    processed = outcomes.select(
        "question_id",
        "area_id",
        "status",
        array_join("steps.tool", ", ").alias("tools"),
        last_query["input"].alias("sql"),
        last_query["observation"].alias("result"),
        "answer",
        "error",
    )
    skipped = questions.filter(~has_text(question)).select(
        "question_id", "area_id", lit("skipped").alias("status")
    )
    return overwrite_table(
        processed.unionByName(skipped, allowMissingColumns=True),
        location,
        "agent_answers",
    )
