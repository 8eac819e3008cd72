"""Agent tools. Each tool processes all calls from one agent step as a single Spark job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, lower, when

from macroframe.operators.agent import Tool
from macroframe.operators.area_sql import StatementRunner
from macroframe.operators.embedding import EmbeddingModel
from macroframe.operators.examples import (
    embedding_dimensions,
    with_question_embeddings,
    with_context,
)
from macroframe.plans.assistant.text_to_sql import format_result_for_prompt, extract_sql
from macroframe.plans.retrieval.keyword_search import article_corpus
from macroframe.sources.scratch import materialize

RUN_QUERY = "run_query"


def schema_tools(descriptions: dict[str, str]) -> list[Tool]:
    """Build tools that list the available tables and describe those named in the tool input."""
    matches = (
        when(lower("tool_input").contains(name), text)
        for name, text in descriptions.items()
    )
    schema_text = concat_ws("\n\n", *matches)
    return [
        Tool(
            "list_tables",
            "Lists the tables.",
            lambda calls: _select_observation(calls, lit(", ".join(descriptions))),
        ),
        Tool(
            "describe_tables",
            "Gives the columns, types and sample values of the tables named in the input.",
            lambda calls: _select_observation(calls, schema_text),
        ),
    ]


def query_tools(runner: StatementRunner) -> list[Tool]:
    """Build tools that validate and run SQL. Errors are returned as observations so the model can fix its query."""

    def build_requests(calls: DataFrame) -> DataFrame:
        return calls.select(
            "question_id", "area_id", extract_sql(col("tool_input")).alias("sql")
        )

    error = concat(lit("Error: "), "sql_error")
    return [
        Tool(
            "check_query",
            "Tells whether the input is a valid query, without running it.",
            lambda calls: _select_observation(
                runner.check(build_requests(calls)),
                coalesce(error, lit("The query is valid.")),
            ),
        ),
        Tool(
            RUN_QUERY,
            "Runs the query in the input and gives its rows for the asking area, or its error.",
            lambda calls: _select_observation(
                runner.run(build_requests(calls)),
                coalesce(error, format_result_for_prompt(runner.cap)),
            ),
        ),
    ]


def example_tool(
    name: str, documents: DataFrame, embedder: EmbeddingModel | None
) -> Tool:
    """Build a tool that retrieves the most similar examples for the question's area, along with their SQL.

    If ``embedder`` is given, it embeds the examples and the tool input. Otherwise the precomputed embeddings of the
    question and the examples are used.
    """
    documents = with_question_embeddings(materialize(documents), embedder)

    def retrieve_examples(calls: DataFrame) -> DataFrame:
        questions = calls.select(
            "question_id", "area_id", "embedding", col("tool_input").alias("question")
        )
        matches = with_context(
            with_question_embeddings(questions, embedder),
            documents,
            dimensions=embedding_dimensions(embedder),
        )
        return _select_observation(matches, col("context_with_sql"))

    return Tool(
        name,
        "Gives stored questions like the input, each with the SQL that answers it.",
        retrieve_examples,
    )


def search_tool(name: str, articles: DataFrame) -> Tool:
    """Build a tool that returns the URL, headline and text of the article that best matches the tool input."""
    corpus = article_corpus(articles)

    def search(calls: DataFrame) -> DataFrame:
        queries = calls.select(
            col("question_id").alias("query_id"), col("tool_input").alias("text")
        )
        top_hits = corpus.search(queries, k=1).withColumnsRenamed(
            {"query_id": "question_id", "doc_id": "article_id"}
        )
        return _select_observation(
            top_hits.join(articles, "article_id"),
            concat_ws("\n", "page_url", "headline", "article_text"),
        )

    return Tool(
        name,
        "Searches articles on yields, finance and economics for the words of the input.",
        search,
    )


def _select_observation(calls: DataFrame, observation: Column) -> DataFrame:
    return calls.select("question_id", observation.alias("observation"))
