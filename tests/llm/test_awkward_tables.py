"""Test every operator against empty input, duplicate rows, nulls and column name collisions."""

import pytest
from pyspark.sql.functions import col, lit

from macroframe.llm.bpe import encode_texts
from macroframe.llm.decontamination import find_contamination
from macroframe.llm.language import identify_language, train_language_model
from macroframe.llm.licenses import scan_licenses
from macroframe.llm.near_duplicates import near_duplicate_classes
from macroframe.llm.pii import find_pii, train_pii_model
from macroframe.llm.quality import clean_lines
from macroframe.llm.secret_ledger import scan_secrets
from macroframe.llm.sharding import assign_shards
from macroframe.llm.warc import derive_records
from macroframe.session import create_small_df
from macroframe.sources.scratch import new_working_folder
from tests.building import rows

NO_SPANS = "cast(null AS array<struct<kind:string,start:int,end:int>>) AS spans"
OPERATORS = {
    "shards": assign_shards,
    "warc": lambda docs: derive_records(
        docs.withColumn("record", col("text").cast("binary"))
    ),
    "language": lambda docs: identify_language(docs, train_language_model(docs)),
    "licenses": scan_licenses,
    "contamination": lambda docs: find_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "pii": lambda docs: find_pii(
        docs, train_pii_model(docs.selectExpr("text", NO_SPANS))
    ),
    "near_duplicates": near_duplicate_classes,
    "bpe": lambda docs: encode_texts(
        docs, {bytes([byte]): byte for byte in range(256)}, round_trip=True
    ),
    "secrets": lambda docs: scan_secrets(
        docs, new_working_folder(docs.sparkSession, "ledger")
    ),
    "quality": clean_lines,
}
INTERNAL_COLUMN_NAMES = [
    "count",
    "id",
    "node",
    "size",
    "address",
    "blob",
    "content",
    "label",
    "draw",
    "start",
    "col",
    "a.b",
]


@pytest.fixture(scope="module")
def docs(spark):
    input_rows = [
        (1, b"cc by nc", "en"),
        (1, b"cc by nc", "en"),
        (None, None, None),
        (2, b"", None),
        (3, b"bad \xff", "de"),
    ]
    df = create_small_df(spark, input_rows, "doc_id bigint, text binary, lang string")
    return df.withColumn("text", col("text").cast("string"))


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_rows_and_handles_column_name_collisions(docs, name):
    baseline_df = OPERATORS[name](docs)
    colliding_columns = {*baseline_df.columns, *INTERNAL_COLUMN_NAMES} - {*docs.columns}
    result_df = OPERATORS[name](
        docs.withColumns(dict.fromkeys(colliding_columns, lit("mine")))
    )
    assert rows(result_df, *baseline_df.columns) == rows(baseline_df)
    assert rows(baseline_df, "doc_id") == rows(docs, "doc_id")
    assert {
        value
        for column, value in result_df.first().asDict().items()
        if column not in baseline_df.columns
    } <= {"mine"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []
