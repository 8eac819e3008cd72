"""Streaming job that routes incoming questions to their nearest SQL example."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from macroframe.operators.examples import (
    latest_example_documents,
    route_to_nearest_example,
)
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.tables import read_table
from macroframe.sources.versioned import VersionedTable
from macroframe.streaming.replay import DEFAULT_BATCH_COUNT, for_each_batch, replay

ROUTE_SCHEMA = "question_id bigint, example_id bigint, query_name string, sql_query string, distance double"


def follow_questions(
    questions: DataFrame, examples: DataFrame, location: str
) -> DataStreamWriter:
    """Append each question to ``routed_questions``, with the report name and SQL of its nearest example.

    The batch ID is committed atomically with the rows, so a redelivered batch is skipped.
    """
    documents_df = materialize(latest_example_documents(examples))
    routes_table = VersionedTable(
        questions.sparkSession, f"{location}/routed_questions", ROUTE_SCHEMA
    ).create()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if routes_table.notes.get("batch_id") != batch_id:
            routes_table.append(
                route_to_nearest_example(batch_df, documents_df), batch_id=batch_id
            )

    return for_each_batch(
        questions, append_batch, f"{location}/checkpoints/routed_questions"
    )


def stream_route_questions(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    batches: int = DEFAULT_BATCH_COUNT,
) -> DataFrame:
    """Replay the questions as a stream and return each with its route, or with nulls if unmatched."""
    location = job_folder(spark, location)
    build_writer = partial(
        follow_questions,
        examples=read_table(spark, data_dir, "sql_examples"),
        location=location,
    )
    replay(spark, data_dir, "user_questions", location, build_writer, batches)
    return read_table(spark, location, "routed_questions")
