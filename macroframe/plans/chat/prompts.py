"""Build prompts from chat history and retrieved examples, and generate model completions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from macroframe.defaults import HISTORY_TTL_SECONDS
from macroframe.functions.text import fill_template, has_text
from macroframe.offline_models import digest_model, short_prompt_model
from macroframe.operators.embedding import EmbeddingModel
from macroframe.operators.examples import (
    embedding_dimensions,
    with_question_embeddings,
    with_context,
)
from macroframe.operators.histories import with_question_history
from macroframe.operators.inference import CallPolicy, Completer, Model
from macroframe.plans.chat.memory import read_messages
from macroframe.plans.chat.turn_log import TurnLog
from macroframe.plans.retrieval.similarity import read_documents
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.tables import read_table

HEADER = "Tools: Search, SQL"

# Default chat prompt template.
TEMPLATE = "{header}\n\nBegin!\n\n{history}\nQuestion: {question}\n {context}"


def build_chat_prompts(
    questions: DataFrame,
    documents: DataFrame,
    messages: DataFrame,
    header: str,
    template: str,
    embedder: EmbeddingModel | None = None,
) -> DataFrame:
    """Return ``question_id`` and ``prompt`` for each non-blank question.

    The template may use ``{header}``, ``{history}``, ``{question}``, ``{context}`` and ``{context_with_sql}``.
    If ``embedder`` is given, example retrieval embeds the text instead of using the precomputed embeddings.
    """
    questions = with_question_embeddings(
        questions.filter(has_text(col("question"))), embedder
    )
    enriched = with_context(
        questions,
        with_question_embeddings(documents, embedder),
        dimensions=embedding_dimensions(embedder),
    )
    fields = {
        name: col(name)
        for name in ("history", "question", "context", "context_with_sql")
    }
    prompt = fill_template(template, header=lit(header), **fields)
    return with_question_history(enriched, messages, HISTORY_TTL_SECONDS).select(
        "question_id", prompt.alias("prompt")
    )


def assemble_prompts(
    spark: SparkSession,
    data_dir: str,
    header: str = HEADER,
    template: str = TEMPLATE,
    embedder: EmbeddingModel | None = None,
) -> DataFrame:
    """Build each question's chat prompt from the header, unexpired history, question text and similar examples."""
    questions = read_table(spark, data_dir, "user_questions")
    messages = materialize(read_messages(spark, data_dir))
    return build_chat_prompts(
        questions, read_documents(spark, data_dir), messages, header, template, embedder
    )


def complete_prompts(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    model: Model = short_prompt_model,
    temperature: float = 0.0,
    policy: CallPolicy = CallPolicy(),
) -> DataFrame:
    """Generate a completion for each question's text, with a ``status`` of ok, failed or skipped."""
    prompts = read_table(spark, data_dir, "user_questions").select(
        "question_id", col("question").alias("prompt")
    )
    completions = Completer(
        spark, job_folder(spark, location), model, temperature, policy
    ).complete(prompts)
    status = (
        when(col("completion").isNotNull(), "ok")
        .when(col("error").isNotNull(), "failed")
        .otherwise("skipped")
    )
    return completions.select(
        "question_id", status.alias("status"), "completion", "error"
    )


def answer_chat_turns(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    model: Model = digest_model,
    temperature: float = 0.0,
    policy: CallPolicy = CallPolicy(),
    header: str = HEADER,
    template: str = TEMPLATE,
    embedder: EmbeddingModel | None = None,
) -> DataFrame:
    """Answer each pending question that has a session, log the question and reply, and return the logged turns.

    Prompts match ``assemble_prompts``: their history includes the input messages but not turns answered by this job.
    Turns whose model call fails are retried on the next run; answered turns are never reprocessed.
    """
    location = job_folder(spark, location)
    turn_log = TurnLog(spark, location, read_table(spark, data_dir, "chat_messages"))
    pending_turns = turn_log.open_turns(read_table(spark, data_dir, "user_questions"))

    messages = materialize(read_messages(spark, data_dir))
    prompts = build_chat_prompts(
        pending_turns,
        read_documents(spark, data_dir),
        messages,
        header,
        template,
        embedder,
    )
    completions = Completer(spark, location, model, temperature, policy).complete(
        prompts
    )
    replies = completions.select(
        "question_id", col("completion").alias("reply")
    ).dropna()
    turn_log.remember(pending_turns.join(replies, "question_id"))
    return turn_log.remembered()
