"""Cluster user questions by topic and train a classifier that routes new questions to reports."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    Normalizer,
    StringIndexer,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    broadcast,
    col,
    count,
    lit,
    when,
)

from macroframe.defaults import QUESTION_DIMENSIONS
from macroframe.functions.dates import timestamp_ntz_literal
from macroframe.functions.text import tokens
from macroframe.functions.vectors import is_vector, squared_distance
from macroframe.operators.clustering import nearest_centre, fit_centres
from macroframe.parallelism import spread_by
from macroframe.plans.learning.saved_models import load_model, save_model
from macroframe.sources.scratch import job_folder, materialize
from macroframe.sources.tables import read_table
from macroframe.sources.versioned import overwrite_table

WORD_BUCKETS = 2048


def cluster_questions(
    spark: SparkSession, data_dir: str, location: str | None = None, k: int = 16
) -> DataFrame:
    """Cluster the questions into ``k`` topics by embedding, and store each cluster's centroid and size."""
    embedding = col("embedding")
    questions = read_table(spark, data_dir, "user_questions").filter(
        is_vector(embedding, QUESTION_DIMENSIONS)
    )
    cluster_no = nearest_centre(embedding, fit_centres(questions, k))["index"]
    assignments = materialize(
        questions.select("question_id", "embedding", cluster_no.alias("cluster_no"))
    )

    centroid = vector_to_array(Summarizer.mean(array_to_vector(embedding)))
    centroids = assignments.groupBy("cluster_no").agg(
        count("*").alias("question_count"), centroid.alias("mean")
    )
    centroids = overwrite_table(
        centroids, job_folder(spark, location), "question_clusters"
    )
    distance = squared_distance(embedding, col("mean")).alias("distance")
    return assignments.join(broadcast(centroids), "cluster_no").select(
        "question_id", "cluster_no", distance
    )


def train_router(training_df: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression that predicts ``query_name`` from ``question`` and ``embedding``."""
    stages = [
        StringIndexer(
            inputCol="query_name", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="words",
            outputCol="word_counts",
            numFeatures=WORD_BUCKETS,
            binary=True,
        ),
        Normalizer(inputCol="word_counts", outputCol="word_vector"),
        VectorSizeHint(
            inputCol="given_vector",
            size=QUESTION_DIMENSIONS,
            handleInvalid="optimistic",
        ),
        VectorAssembler(
            inputCols=["given_vector", "word_vector"], outputCol="features"
        ),
        LogisticRegression(
            family="multinomial",
            regParam=0.001,
            standardization=False,
            maxIter=25,
            tol=1e-3,
        ),
    ]
    inputs = _with_model_inputs(training_df).select(
        "query_name", "words", "given_vector"
    )
    return Pipeline(stages=stages).fit(materialize(spread_by(inputs)))


def apply_router(router: PipelineModel, questions: DataFrame) -> DataFrame:
    """Add the ``predicted_query`` column and its ``confidence`` score."""
    indexer, *scoring_stages = router.stages
    return (
        PipelineModel(scoring_stages)
        .transform(_with_model_inputs(questions))
        .select(
            *questions.columns,
            lit(indexer.labels)[col("prediction").cast("int")].alias("predicted_query"),
            array_max(vector_to_array("probability")).alias("confidence"),
        )
    )


def train_question_router(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    train_before: datetime = datetime(2023, 7, 30),
) -> DataFrame:
    """Train on examples and labelled questions before ``train_before``, save the model, and route later questions."""
    questions = read_table(spark, data_dir, "user_questions")
    is_before_cutoff = col("asked_at") < timestamp_ntz_literal(train_before)
    examples = read_table(spark, data_dir, "sql_examples").select(
        "question", "embedding", "query_name"
    )
    reviewed = questions.filter(is_before_cutoff).withColumnRenamed(
        "reviewed_query", "query_name"
    )
    training_df = examples.union(reviewed.select(examples.columns)).filter(
        col("query_name").isNotNull()
    )

    holdout_df = questions.filter(~is_before_cutoff)
    if training_df.isEmpty():
        null_predictions = {
            "predicted_query": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        predictions = holdout_df.withColumns(null_predictions)
    else:
        path = f"{job_folder(spark, location)}/question_router"
        save_model(spark, train_router(training_df), path)
        predictions = apply_router(load_model(spark, path), holdout_df)
    return predictions.select(
        "question_id", "reviewed_query", "predicted_query", "confidence"
    )


def _with_model_inputs(df: DataFrame) -> DataFrame:
    """Add token and embedding features, so the model can fall back on one when the other is missing."""
    embedding = col("embedding")
    zeros = array_repeat(lit(0.0), QUESTION_DIMENSIONS)
    vector = when(is_vector(embedding, QUESTION_DIMENSIONS), embedding).otherwise(zeros)
    return df.withColumns(
        {"words": tokens(col("question")), "given_vector": array_to_vector(vector)}
    )
