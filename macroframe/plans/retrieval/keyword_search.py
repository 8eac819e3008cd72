"""BM25 keyword search over text tables, used as the assistant's search tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from macroframe.operators.bm25 import Corpus
from macroframe.sources.tables import read_table


def article_corpus(articles: DataFrame) -> Corpus:
    """Build a searchable corpus from the text of the finance articles."""
    return Corpus.of(
        articles.select(
            col("article_id").alias("doc_id"), col("article_text").alias("text")
        )
    )


def search_documents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` matches in the ``documents`` table for each text in the ``benchmark`` table."""
    queries = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    hits = Corpus.of(read_table(spark, data_dir, "documents")).search(queries, k)
    return hits.withColumnRenamed("query_id", "item_id")


def search_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching finance article for each question, or nulls if no article shares a term with it."""
    questions, articles = (
        read_table(spark, data_dir, name)
        for name in ("user_questions", "finance_articles")
    )
    queries = questions.select(
        col("question_id").alias("query_id"), col("question").alias("text")
    )
    top_hits = (
        article_corpus(articles)
        .search(queries, k=1)
        .withColumnsRenamed({"query_id": "question_id", "doc_id": "article_id"})
        .join(articles, "article_id")
        .select("question_id", "article_id", "page_url", "headline", "score")
    )
    return questions.select("question_id").join(top_hits, "question_id", "left")
