"""Per-document reports that apply the operators to the ``documents`` table of a data directory.

Reports contain counts and digests instead of texts and token lists, so two runs are cheap to compare.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from macroframe.llm.bpe import encode_texts, read_ranks
from macroframe.llm.decontamination import find_contamination
from macroframe.llm.language import identify_language, train_language_model
from macroframe.llm.license_signatures import BASE_PHRASES, SIGNATURES
from macroframe.llm.licenses import scan_licenses
from macroframe.llm.near_duplicates import near_duplicate_classes
from macroframe.llm.pii import PiiModel, find_pii
from macroframe.llm.pii_candidates import GENERATORS, KINDS
from macroframe.llm.quality import clean_lines
from macroframe.llm.secret_ledger import scan_secrets
from macroframe.llm.secret_rules import BASE_RULES, SECRET_RULES
from macroframe.llm.sharding import assign_shards
from macroframe.parallelism import spread
from macroframe.sources.scratch import job_folder
from macroframe.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", declared=False)


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "benchmark", declared=False)


def shard_report(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Report each document's shard and slot.

    ``law`` names the balance guarantee: shard row counts differ by at most one. ``size`` is the text length in bytes
    plus one for a separator. ``grown_shard`` is null because assignment depends on shard loads as well as keys.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)) + 1).cast("bigint").alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, shards).select(
        *docs.columns, "shard", "slot", grown_shard, "hops"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language. A quarter are ``held_out`` from training to measure accuracy."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(spread(docs), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document. The three base phrases count even inside a longer notice."""
    base_rule_ids = [SIGNATURES.index(signature) for signature in BASE_PHRASES]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("bigint").alias("n_base"),
        array_min(base_detections["start"]).cast("bigint").alias("first_word"),
        array_max(base_detections["start"]).cast("bigint").alias("last_word"),
        _format_distinct_values(base_detections["label"]).alias("base_labels"),
        _format_distinct_values(concat(base_detections["label"], "licenses")).alias(
            "labels"
        ),
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by ``benchmark`` 10-grams, and which items they match."""
    contamination_df = find_contamination(
        spread(read_documents(spark, data_dir)), read_benchmark(spark, data_dir)
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(_format_distinct_values(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def pii_report(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Report the PII in each document. Counts and digest cover only ``certain`` spans; ``spans`` lists them all."""
    certain_spans = F.filter("pii", lambda span: span["certain"])

    def sort_key(span: Column) -> list[Column]:
        return [_kind_position(span, KINDS), span["start"]]

    return find_pii(docs, model, redact=False).select(
        "doc_id",
        *_count_spans_by_kind(
            certain_spans,
            [generator.kind for generator in GENERATORS if generator.strict],
        ),
        sha2(_format_spans(certain_spans, sort_key), 256).alias("base_sha256"),
        _format_spans(col("pii"), sort_key).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with ``class_id``, the minimum id in its cluster of exact and near duplicates."""
    return near_duplicate_classes(spread(read_documents(spark, data_dir)))


def token_report(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    encoded_df = encode_texts(
        spread(read_documents(spark, data_dir)), read_ranks(ranks_path), round_trip=True
    )
    return encoded_df.select("doc_id", "n_tokens", *token_digests())


def token_digests() -> list[Column]:
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return [
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def secret_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Report the secrets in each document. Counts and digest cover the base rules; ``spans`` covers all rules.

    Reruns with the same ``location`` are incremental and skip anything already scanned.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(base_kinds))

    def sort_key(span: Column) -> list[Column]:
        return [
            span["start"],
            _kind_position(span, [rule.kind for rule in SECRET_RULES]),
        ]

    return scan_secrets(
        read_documents(spark, data_dir), f"{job_folder(spark, location)}/secret_ledger"
    ).select(
        "doc_id",
        *_count_spans_by_kind(base_spans, base_kinds),
        sha2(_format_spans(base_spans, sort_key), 256).alias("base_sha256"),
        _format_spans(col("secrets"), sort_key).alias("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it passes line cleaning, and the fraction removed."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    cleaned_df = clean_lines(spread(read_documents(spark, data_dir)))
    return cleaned_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "lost_share"
    )


def _format_distinct_values(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")


def _kind_position(span: Column, kinds: Sequence[str]) -> Column:
    return array_position(lit(list(kinds)), span["kind"])


def _count_spans_by_kind(spans: Column, kinds: Sequence[str]) -> list[Column]:
    other_kinds = {kind: array_remove(spans["kind"], kind) for kind in kinds}
    return [
        (size(spans) - size(rest)).cast("bigint").alias(f"n_{kind}")
        for kind, rest in other_kinds.items()
    ]


def _format_spans(spans: Column, sort_key: Callable[[Column], list[Column]]) -> Column:
    """Sort spans and format them as comma-separated ``kind:start:end`` entries."""

    def to_sortable_struct(span: Column) -> Column:
        formatted = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(*sort_key(span), span["end"], formatted.alias("written"))

    return array_join(sort_array(transform(spans, to_sortable_struct))["written"], ",")
