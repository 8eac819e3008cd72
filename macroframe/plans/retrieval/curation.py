"""Curation reports for the stored examples: usage, SQL validation and coverage gaps."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from macroframe.defaults import EXAMPLES_PER_QUESTION, TODAY
from macroframe.operators import examples
from macroframe.operators.area_sql import StatementRunner
from macroframe.plans.retrieval.similarity import read_documents
from macroframe.sources.tables import queryable_tables, read_table

# The label of a question that none of the named reports answers.
OFF_TOPIC = "other"


def example_usage(
    spark: SparkSession, data_dir: str, k: int = EXAMPLES_PER_QUESTION
) -> DataFrame:
    """Count how often each example is retrieved, ranks first, and matches the question's label when ranked first."""
    questions = read_table(spark, data_dir, "user_questions")
    documents = read_documents(spark, data_dir)
    is_top_hit = col("hit_no") == 1
    counts_by_label = (
        examples.find_similar_examples(questions, documents, k)
        .join(questions.select("question_id", "reviewed_query"), "question_id")
        .groupBy("example_id", "reviewed_query")
        .agg(count("*").alias("hits"), count_if(is_top_hit).alias("tops"))
    )
    label = col("reviewed_query")
    top_hit_count = col("tops")
    return (
        documents.join(counts_by_label, "example_id", "left")
        .groupBy("example_id", "area_id")
        .agg(
            F.sum("hits").alias("hit_count"),
            F.sum(top_hit_count).alias("top_count"),
            F.sum(when(label.isNotNull(), top_hit_count)).alias("reviewed_count"),
            F.sum(when(label == col("query_name"), top_hit_count)).alias(
                "agreed_count"
            ),
        )
        .fillna(0)
    )


def check_example_sql(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Run each current example's SQL on its area's rows and report ``status`` as valid, invalid or missing.

    Examples are shown to a model but otherwise never run, so a wrong SQL dialect, a renamed column or a
    ``row_count`` that has dropped to 0 would go unnoticed. Each distinct statement runs once for all its areas.
    """
    statements = read_documents(spark, data_dir).select(
        "example_id", "area_id", col("sql_query").alias("sql")
    )
    results = StatementRunner(
        spark, queryable_tables(spark, data_dir), today, cap=0
    ).run(statements)
    status = (
        when(col("sql").isNull(), "missing")
        .when(col("sql_error").isNull(), "valid")
        .otherwise("invalid")
    )
    error = col("sql_error").alias("error")
    return results.select(
        "example_id", "area_id", status.alias("status"), error, "row_count"
    )


def missing_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routing failures among labelled questions per area and report, to show where examples are needed.

    A failure is a question that matched no example or was not routed to its labelled report.
    """
    questions = read_table(spark, data_dir, "user_questions").filter(
        col("reviewed_query") != OFF_TOPIC
    )
    is_matched = col("example_id").isNotNull()
    is_misrouted = is_matched & ~col("query_name").eqNullSafe(col("reviewed_query"))
    return (
        examples.route_to_nearest_example(questions, read_documents(spark, data_dir))
        .join(questions.select("question_id", "reviewed_query"), "question_id")
        .groupBy("area_id", "reviewed_query")
        .agg(
            count("*").alias("question_count"),
            count_if(~is_matched).alias("unmatched_count"),
            count_if(is_misrouted).alias("misrouted_count"),
        )
        .filter(col("unmatched_count") + col("misrouted_count") > 0)
    )
