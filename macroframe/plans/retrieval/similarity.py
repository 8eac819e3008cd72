"""Vector search for matching questions to stored examples and finding neighbours within one large collection."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macroframe.defaults import EXAMPLES_PER_QUESTION, QUESTION_DIMENSIONS
from macroframe.functions.vectors import is_vector
from macroframe.operators import examples
from macroframe.operators.embedding import EmbeddingModel
from macroframe.operators.neighbours import nearest_in_collection
from macroframe.sources.tables import read_table

# A neighbour at distance r is about r / sqrt(dimensions) away along any one direction. Probing across
# cell boundaries by this multiple of that offset finds nearly all neighbours.
BORDER_DEVIATIONS = 2.0

# Exact search probes many cells and replicates the query for each one, so it uses larger cells.
EXACT_CELL_ROWS = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current examples: the latest record for each area and question."""
    return examples.latest_example_documents(
        read_table(spark, data_dir, "sql_examples")
    )


def knn_join(
    spark: SparkSession, data_dir: str, k: int = EXAMPLES_PER_QUESTION
) -> DataFrame:
    """Find the exact ``k`` nearest examples for each question within its own area."""
    questions = read_table(spark, data_dir, "user_questions")
    return examples.find_similar_examples(questions, read_documents(spark, data_dir), k)


def knn_join_approx(
    spark: SparkSession,
    data_dir: str,
    k: int = EXAMPLES_PER_QUESTION,
    reach: float = BORDER_DEVIATIONS / math.sqrt(QUESTION_DIMENSIONS),
) -> DataFrame:
    """Find the approximate ``k`` nearest examples for each question across all areas.

    A ``reach`` closer to 1 improves recall.
    """
    questions = read_table(spark, data_dir, "user_questions")
    documents = read_documents(spark, data_dir)
    hits = nearest_in_collection(
        examples.prepare_search_vectors(
            questions, "question_id", "query_id", QUESTION_DIMENSIONS
        ),
        examples.prepare_search_vectors(
            documents, "example_id", "candidate_id", QUESTION_DIMENSIONS
        ),
        k,
        QUESTION_DIMENSIONS,
        reach,
    )
    return examples.as_example_hits(hits)


def knn_one_collection(
    spark: SparkSession, data_dir: str, k: int = 4, dimensions: int = 64
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each vector in the ``embeddings`` table, including itself."""
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_vector(col("embedding"), dimensions)
    )
    queries, candidates = (
        vectors.withColumnRenamed("vec_id", name)
        for name in ("query_id", "candidate_id")
    )
    return nearest_in_collection(
        queries, candidates, k, dimensions, cell_rows=EXACT_CELL_ROWS, mutual=True
    ).select(
        col("query_id").alias("vec_id"),
        "hit_no",
        col("candidate_id").alias("neighbor_id"),
        "distance",
    )


def retrieve_context(
    spark: SparkSession,
    data_dir: str,
    k: int = EXAMPLES_PER_QUESTION,
    embedder: EmbeddingModel | None = None,
) -> DataFrame:
    """Concatenate each question's similar examples into a context string, both with and without their SQL.

    If ``embedder`` is given, embeddings are computed from the text and used instead of the stored vectors.
    """
    questions = examples.with_question_embeddings(
        read_table(spark, data_dir, "user_questions"), embedder
    )
    documents = examples.with_question_embeddings(
        read_documents(spark, data_dir), embedder
    )
    contexts = examples.with_context(
        questions, documents, k, examples.embedding_dimensions(embedder)
    )
    return contexts.select("question_id", "hit_count", "context", "context_with_sql")
