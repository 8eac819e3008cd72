import pytest
from pyspark.sql.functions import lit

from macroframe import oracles
from macroframe.llm.decontamination import find_contamination
from macroframe.llm.queries import contamination_report
from macroframe.session import create_small_df
from tests.building import rows
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    lowercase_words,
    random_strings,
    executed_plan,
    random_words,
    sha256,
)


def make_benchmark_df(spark, items, id_type="bigint"):
    return create_small_df(spark, items, f"item_id {id_type}, text string")


def brute_force_contamination(text, items):
    words = lowercase_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = lowercase_words(item)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    "gram, block_bytes", [(6, 1 << 20), (1, 1 << 20), (10, 1 << 20), (4, 3000)]
)
def test_winnowing_finds_all_shared_ngrams(spark, gram, block_bytes):
    fragments = ["a ", "b ", "A,", "b\n"]
    texts = [*EDGE_CASE_TEXTS, *random_strings(fragments, 300, 50)] * 2
    items = [
        *enumerate(random_strings(fragments, 20, 25)),
        (3, "𝔘𝔫𝔦 😀"),
        (50, None),
        (51, "?!"),
        (52, "İstanbul"),
        (53, "k"),
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, items * 2),
        gram=gram,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_passage_at_end_of_long_text_yields_single_span(spark):
    item_words = random_words(1, 40)
    texts = [
        " ".join(random_words(2, 200_000) + item_words[5:30]),
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
    ]
    result_df = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, [("q7", " ".join(item_words))], "string"),
    )
    assert collect_column(result_df, "overlaps") == [[(200_000, 200_025, "q7")], [], []]
    assert "Exchange" not in executed_plan(result_df)


def test_matches_all_items_sharing_a_fingerprint(spark):
    items = [(n, "la " * (12 + n)) for n in range(30)]
    (actual,) = find_contamination(
        documents(spark, ["la " * 5000]), make_benchmark_df(spark, items)
    ).collect()
    assert (actual.n_hit, actual.overlaps) == (5000, [(0, 5000, n) for n in range(30)])


def test_large_skewed_benchmark_is_joined_without_collecting_to_driver(
    spark, monkeypatch
):
    shared_words = random_words(0, 12)
    passages = {
        n: " ".join(random_words(n, 3 + n % 20) + shared_words * (n % 3 == 0))
        for n in range(1, 60)
    }
    items = [
        *(("hot" if n % 4 else f"q{n}", passage) for n, passage in passages.items()),
        (None, "a"),
        ("empty", None),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(random_words(99, 5) + random_words(n, 14) + shared_words * (n % 2))
            for n in range(1, 90)
        ),
    ] * 2
    docs = documents(spark, texts).withColumn("block", lit("mine"))
    benchmark_df = make_benchmark_df(spark, items, "string")
    broadcast_result_df = find_contamination(docs, benchmark_df)

    monkeypatch.delattr(type(docs), "toArrow")
    join_result_df = find_contamination(docs, benchmark_df, block_bytes=2000)
    assert join_result_df.dtypes == broadcast_result_df.dtypes
    assert (
        join_result_df.orderBy("doc_id").collect()
        == broadcast_result_df.orderBy("doc_id").collect()
    )
    assert collect_column(join_result_df, "n_hit") == [
        brute_force_contamination(text, [(0, item) for _, item in items])[1]
        for text in texts
    ]


def test_large_benchmark_without_words_yields_no_matches(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "?"), (2, None)])
    result_df = find_contamination(
        documents(spark, ["a b", None]), benchmark_df, block_bytes=300
    )
    assert rows(result_df, "doc_id", "n_words", "contaminated") == [
        (0, 2, False),
        (1, 0, False),
    ]


def test_handles_empty_benchmark_and_null_item_id(spark):
    docs = documents(spark, ["some words"])
    assert collect_column(
        find_contamination(docs, make_benchmark_df(spark, [])), "contaminated"
    ) == [False]
    assert collect_column(
        find_contamination(docs, make_benchmark_df(spark, [(None, "words")])),
        "item_ids",
    ) == [[None]]


def test_report_sorts_item_ids_as_strings(spark, tables):
    data_dir = tables(
        documents=[(1, "x y z"), (2, None)], benchmark=[(9, "x"), (10, "Z!")]
    )
    assert rows(contamination_report(spark, data_dir)) == [
        (1, 3, 2, 2, sha256("10,9"), True),
        (2, 0, 0, 0, sha256(""), False),
    ]


def test_report_matches_reference_sql(spark, sample):
    expected = run_duckdb_query(oracles.statement("contamination_report"), sample)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(contamination_report(spark, sample), expected)
