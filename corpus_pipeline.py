"""Corpus pipeline from raw documents to token ids: clean, deduplicate, decontaminate, redact secrets, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages except the last preserve
the input columns, regardless of their names, and modify only ``text`` and the derived ``n_chars``. Nulls in other
columns pass through, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from macroframe.llm.bpe import encode_texts, read_ranks
from macroframe.llm.decontamination import find_contamination
from macroframe.llm.near_duplicates import drop_near_duplicates
from macroframe.llm.quality import clean_lines
from macroframe.llm.queries import read_benchmark, read_documents, token_digests
from macroframe.llm.secret_ledger import redact, scan_secrets
from macroframe.parallelism import spread
from macroframe.sources.scratch import new_working_folder, materialize_result


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents.

    Duplicate rows get the same result.
    """
    return _unpack_columns(
        clean_lines(_pack_other_columns(docs)).filter("kept"),
        docs.columns,
        col("clean_text"),
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id per cluster of exact and near duplicates.

    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text shares a passage with the ``benchmark`` table. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _pack_other_columns(docs), read_benchmark(spark, sf_dir)
    )
    return _unpack_columns(
        flagged_df.filter("NOT contaminated"), docs.columns, col("text")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with ``[REDACTED]``. No rows are dropped, and null text stays null."""
    scanned_df = scan_secrets(
        _pack_other_columns(docs), new_working_folder(spark, "secret-ledger")
    )
    return _unpack_columns(
        scanned_df, docs.columns, redact(col("text"), col("secrets"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded bytes. Null text yields no tokens."""
    encoded_df = encode_texts(docs, read_ranks(), round_trip=True)
    return encoded_df.select("doc_id", "n_tokens", *token_digests(), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each reads the previous stage's Parquet output from the shared directory.

    Once a stage is written, its intermediate input and scratch tables are deleted so corpus copies do not accumulate.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return spread(read_documents(spark, sf_dir))
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir), long_rows=True
        )

    return run_stages(len(STAGES))


def _pack_other_columns(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack the other columns into a struct to avoid name collisions with operator output."""
    return docs.select("text", struct("*").withField("text", lit("")).alias("others"))


def _unpack_columns(df: DataFrame, columns: list[str], text: Column) -> DataFrame:
    df = df.select(text.alias("text"), col("text").alias("before"), "others")
    exprs = {name: col("others")[name] for name in columns} | {"text": col("text")}
    if "n_chars" in exprs:
        is_unchanged = col("text").eqNullSafe(col("before"))
        exprs["n_chars"] = when(is_unchanged, exprs["n_chars"]).otherwise(
            length("text")
        )
    return df.select([expr.alias(name) for name, expr in exprs.items()])
