"""Text embedding jobs and the vector table used to retrieve SQL examples."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    create_map,
    lit,
    raise_error,
    size,
    when,
)

from macroframe.defaults import EXAMPLES_PER_QUESTION, QUESTION_DIMENSIONS
from macroframe.functions.dates import timestamp_ntz_literal
from macroframe.functions.text import has_text, tokens
from macroframe.functions.vectors import is_vector
from macroframe.operators.embedding import EmbeddingModel, hashed_token_model
from macroframe.operators.examples import (
    DOCUMENT_KEY,
    as_example_hits,
    latest_example_documents,
    prepare_search_vectors,
)
from macroframe.operators.neighbours import nearest_within
from macroframe.operators.reshape import union_all
from macroframe.parallelism import spread
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.tables import read_table
from macroframe.sources.versioned import VersionedTable, quarantine, overwrite_table

PRECOMPUTED_VECTORS_SCHEMA = "example_id bigint, area_id bigint, question string, sql_query string, embedding array<float>"

# Token-count vectors give many distances that differ only by floating-point error. Round them so they compare as ties.
DISTANCE_DECIMALS = 6


def embed_texts(
    spark: SparkSession,
    data_dir: str,
    model: EmbeddingModel | None = None,
    dimensions: int = 64,
) -> DataFrame:
    """Compute an embedding for each text in the ``documents`` table.

    By default, tokens are hashed into ``dimensions`` buckets. If ``model`` is given, its own dimensions apply.
    """
    model = model or hashed_token_model(dimensions)
    text = col("text")
    embedding = col("embedding")
    embedded = spread(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size(tokens(text)).cast("bigint").alias("token_count"),
        model.embed(text).alias("embedding"),
    )
    dimension_error = raise_error(
        f"the model returned a vector whose length is not {model.dimensions}"
    )
    has_wrong_dimensions = array_size(embedding) != model.dimensions
    return embedded.withColumn(
        "embedding", when(has_wrong_dimensions, dimension_error).otherwise(embedding)
    )


def build_vector_table(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    model: EmbeddingModel = hashed_token_model(),
) -> DataFrame:
    """Embed each example's question and store it with its SQL as metadata, overwriting any existing table.

    Examples without text, or without a valid embedding of the model's declared dimensions, are quarantined.
    """
    return store_vector_table(
        read_table(spark, data_dir, "sql_examples"), job_folder(spark, location), model
    )


def store_vector_table(
    examples: DataFrame, location: str, model: EmbeddingModel
) -> DataFrame:
    """Build and store the vector table from a DataFrame of examples. See ``build_vector_table``."""
    examples = examples.select("example_id", *DOCUMENT_KEY, "sql_query")
    embedded = latest_example_documents(examples).withColumn(
        "embedding", model.embed(col("question"))
    )
    to_validate = materialize(
        union_all([embedded, examples.filter(~has_text(col("question")))])
    )
    valid_examples = _quarantine_invalid_examples(
        to_validate, model.dimensions, location, "vector_table"
    )

    metadata = create_map(lit("sql_query"), "sql_query").alias("metadata")
    documents = valid_examples.select(
        "example_id", "area_id", col("question").alias("text"), metadata, "embedding"
    )
    return overwrite_table(documents, location, "vector_table")


def search_by_text(
    questions: DataFrame,
    vector_table: DataFrame,
    model: EmbeddingModel,
    k: int = EXAMPLES_PER_QUESTION,
) -> DataFrame:
    """Return the ``k`` nearest documents in the same area for each (``question_id``, ``area_id``, ``question``) row.

    A question with no embedding, or no documents in its area, yields one row with ``hit_no`` 0. Raises
    ``ValueError`` if the model's dimensions differ from the stored vectors', since it would silently match nothing.
    """
    size_row = vector_table.select(size("embedding")).first()
    if size_row and size_row[0] != model.dimensions:
        raise ValueError(
            f"the stored vectors have {size_row[0]} numbers, but those of the model {model.dimensions}"
        )

    embedded = questions.select(
        "question_id", "area_id", model.embed(col("question")).alias("embedding")
    )
    queries = prepare_search_vectors(
        materialize(embedded), "question_id", "query_id", model.dimensions
    )
    candidates = prepare_search_vectors(
        vector_table, "example_id", "candidate_id", model.dimensions
    )
    hits = as_example_hits(
        nearest_within(queries, candidates, ["area_id"], k, decimals=DISTANCE_DECIMALS)
    )
    documents = vector_table.select(
        "example_id", "text", col("metadata")["sql_query"].alias("sql_query")
    )
    matches = hits.join(documents, "example_id").select(
        *hits.columns, "text", "sql_query"
    )
    return (
        questions.select("question_id")
        .join(matches, "question_id", "left")
        .fillna({"hit_no": 0})
    )


def search_vector_table(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    model: EmbeddingModel = hashed_token_model(),
    k: int = EXAMPLES_PER_QUESTION,
    rebuild: bool = True,
) -> DataFrame:
    """Build the vector table and retrieve the ``k`` examples most similar to each question's text.

    If ``rebuild`` is false, search the existing table at ``location``.
    """
    location = job_folder(spark, location)
    if rebuild:
        build_vector_table(spark, data_dir, location, model)
    questions = spread(read_table(spark, data_dir, "user_questions"))
    return search_by_text(
        questions, read_table(spark, location, "vector_table"), model, k
    )


def upsert_examples(table: VersionedTable, examples: DataFrame) -> None:
    """Upsert examples that are missing from the table or newer than the stored record for their question."""
    existing = table.read().select(*DOCUMENT_KEY, col("example_id").alias("stored_id"))
    incoming = latest_example_documents(examples).join(existing, DOCUMENT_KEY, "left")
    is_newer = col("stored_id").isNull() | (col("example_id") > col("stored_id"))
    table.upsert(incoming.filter(is_newer), by=DOCUMENT_KEY)


def upsert_vector_table(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    since: datetime = datetime(2023, 7, 1),
) -> DataFrame:
    """Upsert examples added at or after ``since`` into the vector table, using their precomputed embeddings.

    If the table does not exist, it is initialized from the earlier examples. Returns the merged table with the
    ``action`` taken on each row: inserted, updated or kept. Invalid examples are quarantined.
    """
    location = job_folder(spark, location)
    examples = read_table(spark, data_dir, "sql_examples")
    valid_examples = _quarantine_invalid_examples(
        examples, QUESTION_DIMENSIONS, location, "example_vectors"
    )
    is_recent = col("added_at") >= timestamp_ntz_literal(since)

    table = VersionedTable(
        spark, f"{location}/example_vectors", PRECOMPUTED_VECTORS_SCHEMA
    )
    if not table.exists:
        upsert_examples(table, valid_examples.filter(~is_recent))
    before = table.read().select(*DOCUMENT_KEY, col("example_id").alias("old_id"))
    upsert_examples(table, valid_examples.filter(is_recent))

    old_id = col("old_id")
    action = (
        when(old_id.isNull(), "inserted")
        .when(old_id != col("example_id"), "updated")
        .otherwise("kept")
    )
    after = table.read()
    return after.join(before, DOCUMENT_KEY, "left").select(
        *after.columns, action.alias("action")
    )


def _quarantine_invalid_examples(
    examples: DataFrame, dimensions: int, location: str, table_name: str
) -> DataFrame:
    validated = examples.withColumn("reason", _rejection_reason(dimensions))
    quarantine(validated.filter(col("reason").isNotNull()), location, table_name)
    return validated.filter(col("reason").isNull()).drop("reason")


def _rejection_reason(dimensions: int) -> Column:
    embedding = col("embedding")
    return (
        when(~has_text(col("question")), "no_text")
        .when(embedding.isNull(), "no_vector")
        .when(size(embedding) != dimensions, "wrong_length")
        .when(~is_vector(embedding, dimensions), "not_finite")
    )
