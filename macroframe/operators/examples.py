"""Similarity search over stored examples (question and SQL pairs).

Examples are scoped by area. When a question is entered more than once, only its latest entry is kept.
This deduplicated entry is called a *document*.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count

from macroframe.defaults import (
    EXAMPLES_PER_QUESTION,
    MAX_ROUTING_DISTANCE,
    QUESTION_DIMENSIONS,
)
from macroframe.functions.text import has_text, concat_in_order
from macroframe.functions.vectors import is_vector
from macroframe.operators.embedding import EmbeddingModel
from macroframe.operators.neighbours import nearest_within
from macroframe.operators.ranking import latest_by_key
from macroframe.sources.scratch import materialize

DOCUMENT_KEY = ["area_id", "question"]


def latest_example_documents(examples: DataFrame) -> DataFrame:
    """Return the latest example for each area and exact question text, ignoring empty questions."""
    return latest_by_key(
        examples.filter(has_text(col("question"))), DOCUMENT_KEY, ["example_id"]
    )


def with_question_embeddings(
    df: DataFrame, embedder: EmbeddingModel | None
) -> DataFrame:
    """Compute ``embedding`` from ``question``, or keep the existing embeddings if no embedder is given."""
    return (
        materialize(df.withColumn("embedding", embedder.embed(col("question"))))
        if embedder
        else df
    )


def embedding_dimensions(embedder: EmbeddingModel | None) -> int:
    return embedder.dimensions if embedder else QUESTION_DIMENSIONS


def prepare_search_vectors(
    df: DataFrame, id_column: str, id_alias: str, dimensions: int
) -> DataFrame:
    """Select rows with a valid embedding as the queries or candidates of a nearest neighbour search."""
    valid = df.filter(is_vector(col("embedding"), dimensions))
    return valid.select("area_id", col(id_column).alias(id_alias), "embedding")


def as_example_hits(hits: DataFrame) -> DataFrame:
    """Rename the query and candidate ids of search hits to ``question_id`` and ``example_id``."""
    renamed = hits.withColumnsRenamed(
        {"query_id": "question_id", "candidate_id": "example_id"}
    )
    return renamed.select("question_id", "hit_no", "example_id", "distance")


def find_similar_examples(
    questions: DataFrame,
    documents: DataFrame,
    k: int = EXAMPLES_PER_QUESTION,
    dimensions: int = QUESTION_DIMENSIONS,
) -> DataFrame:
    """Return each question's ``k`` nearest documents in the same area."""
    queries = prepare_search_vectors(questions, "question_id", "query_id", dimensions)
    candidates = prepare_search_vectors(
        documents, "example_id", "candidate_id", dimensions
    )
    return as_example_hits(nearest_within(queries, candidates, ["area_id"], k))


def with_context(
    questions: DataFrame,
    documents: DataFrame,
    k: int = EXAMPLES_PER_QUESTION,
    dimensions: int = QUESTION_DIMENSIONS,
) -> DataFrame:
    """Add prompt context built from similar examples: ``hit_count``, ``context`` and ``context_with_sql``."""
    hits = find_similar_examples(questions, documents, k, dimensions).join(
        documents, "example_id"
    )
    contexts = hits.groupBy("question_id").agg(
        count("*").cast("int").alias("hit_count"),
        concat_in_order(col("question"), ["hit_no"], "\n\n").alias("context"),
        concat_in_order(
            concat_ws("\n", "question", "sql_query"), ["hit_no"], "\n\n"
        ).alias("context_with_sql"),
    )
    no_hit_defaults = {"hit_count": 0, "context": "", "context_with_sql": ""}
    return questions.join(contexts, "question_id", "left").fillna(no_hit_defaults)


def route_to_nearest_example(
    questions: DataFrame,
    documents: DataFrame,
    max_distance: float = MAX_ROUTING_DISTANCE,
    dimensions: int = QUESTION_DIMENSIONS,
) -> DataFrame:
    """Return each question with its nearest document's report name and SQL; null if none is within ``max_distance``."""
    nearest = find_similar_examples(questions, documents, 1, dimensions).filter(
        col("distance") <= max_distance
    )
    routes = nearest.join(documents, "example_id").select(
        "question_id", "example_id", "query_name", "sql_query", "distance"
    )
    return questions.select("question_id", "area_id").join(
        routes, "question_id", "left"
    )
