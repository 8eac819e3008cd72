import pytest

from corpus_pipeline import STAGES, run
from macroframe.llm.bpe import decode_tokens, read_ranks
from macroframe.session import create_small_df
from macroframe.sources.files import Folder
from macroframe.sources.scratch import application_folder
from tests.building import rows
from tests.llm.corpus import random_sentence, sha256

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, kept string, secrets int, others string"
CLEAN = random_sentence(1, 80)
LEAKED = random_sentence(2, 15)
LONG = random_sentence(5, 120_000)

# The token below is a fake credential used only for testing.
TEXTS = {
    1: CLEAN,
    2: CLEAN,
    3: f"Home | News | Sport\n{CLEAN} Indeed.",
    4: "buy " * 50,
    5: f"{random_sentence(3, 40)} {LEAKED}",
    6: f"{random_sentence(4, 30)} token=madeup123 ends it.\nAll rights reserved.",
    7: None,
    8: "",
    9: LONG,
}
REDACTED_TEXT = f"{random_sentence(4, 30)} [REDACTED] ends it."


def row(doc_id, text):
    return doc_id, text, None, None if text is None else len(text), "mine", 7, None


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    input_rows = [row(*item) for item in [*TEXTS.items(), (1, CLEAN)]]
    create_small_df(spark, input_rows, CORPUS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    create_small_df(spark, [(1, LEAKED)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages_and_keeps_only_tokenized_output_on_disk(
    spark, folder
):
    scratch_folder = Folder(spark, application_folder(spark))
    initial_count = len(scratch_folder.names(""))
    decoded_df = decode_tokens(run(spark, folder), read_ranks())
    assert len(scratch_folder.names("")) == initial_count + 1
    expected = [
        (doc_id, sha256(text), text.encode())
        for doc_id, text in [(1, CLEAN), (6, REDACTED_TEXT), (9, LONG)]
    ]
    assert rows(decoded_df, "doc_id", "decoded_sha256", "decoded") == expected


@pytest.mark.parametrize(
    "name, staying",
    [
        ("quality_rules", [1, 1, 2, 3, 5, 6, 9]),
        ("near_duplicates", [1, 4, 5, 6, 7, 9]),
        ("decontamination", [1, 1, 2, 3, 4, 6, 7, 8, 9]),
        ("secrets", [1, 1, 2, 3, 4, 5, 6, 7, 8, 9]),
    ],
)
def test_standalone_stage_preserves_input_columns(spark, folder, name, staying):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result_df = dict(STAGES)[name](spark, docs, folder)
    actual = rows(result_df)
    assert result_df.dtypes == docs.dtypes
    assert actual == [
        row(doc_id, actual_row[1] if doc_id in (3, 6) else TEXTS[doc_id])
        for doc_id, actual_row in zip(staying, actual)
    ]
    assert len(actual) == len(staying)


def test_empty_corpus_returns_no_rows(spark, tables):
    assert run(spark, tables()).collect() == []
