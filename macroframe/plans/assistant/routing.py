"""Answer questions without an LLM by routing each to the report associated with its nearest example."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from macroframe.defaults import MAX_RESULT_ROWS, TODAY
from macroframe.operators.embedding import EmbeddingModel
from macroframe.operators.examples import (
    embedding_dimensions,
    with_question_embeddings,
    route_to_nearest_example,
)
from macroframe.operators.keys import bloom_filter_rows
from macroframe.operators.reshape import union_all
from macroframe.plans.reports.named import named_reports
from macroframe.plans.retrieval.similarity import read_documents
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.tables import read_table
from macroframe.sources.versioned import overwrite_table


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    today: date = TODAY,
    questions: DataFrame | None = None,
    embedder: EmbeddingModel | None = None,
) -> DataFrame:
    """Write each question with its report's result for its area: the ``row_count`` and the first rows as JSON.

    Each report runs once, for the areas whose questions are routed to it. Questions that match no example,
    or one without a known report, stay in the output unanswered. ``questions`` defaults to ``user_questions``.
    With an ``embedder``, questions are routed by their text and need no precomputed embeddings.
    """
    if questions is None:
        questions = read_table(spark, data_dir, "user_questions")
    documents = with_question_embeddings(read_documents(spark, data_dir), embedder)
    routed = materialize(
        route_to_nearest_example(
            with_question_embeddings(questions, embedder),
            documents,
            dimensions=embedding_dimensions(embedder),
        )
    )
    reports = named_reports(spark, data_dir, today)

    def filter_areas(name: str, df: DataFrame) -> DataFrame:
        return bloom_filter_rows(
            df, routed.filter(col("query_name") == name), "area_id"
        )

    results = union_all(
        _result_per_area(name, filter_areas(name, df), order)
        for name, (df, order) in reports.items()
    )
    has_report = col("query_name").isin(*reports)
    answers = routed.join(results, ["query_name", "area_id"], "left").select(
        "question_id",
        "example_id",
        "query_name",
        when(has_report, coalesce("row_count", lit(0))).alias("row_count"),
        when(has_report, coalesce("answer", lit("[]"))).alias("answer"),
    )
    return overwrite_table(answers, job_folder(spark, location), "answers")


def _result_per_area(name: str, report: DataFrame, order_by: str) -> DataFrame:
    """Aggregate a report to one row per area. Reports have at most one row per area and day, which bounds the array."""
    sorted_rows = sort_array(collect_list(struct(order_by, struct("*").alias("row"))))[
        "row"
    ]
    return report.groupBy("area_id").agg(
        lit(name).alias("query_name"),
        count("*").alias("row_count"),
        to_json(
            F.slice(sorted_rows, 1, MAX_RESULT_ROWS), {"ignoreNullFields": "false"}
        ).alias("answer"),
    )
