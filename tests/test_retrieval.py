"""Tests for tiled and cell-partitioned search against brute-force results, and for vector tables."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import PySparkException

from macroframe import oracles
from macroframe.defaults import TODAY
from macroframe.operators import neighbours
from macroframe.operators.bm25 import Corpus, Posting, score_candidates
from macroframe.operators.embedding import hashed_token_model, python_embedding_model
from macroframe.plans.retrieval.curation import check_example_sql
from macroframe.plans.retrieval.similarity import knn_join_approx
from macroframe.plans.retrieval.starters import STARTER_EXAMPLES, add_starter_examples
from macroframe.plans.retrieval.vector_table import (
    build_vector_table,
    embed_texts,
    search_vector_table,
    upsert_vector_table,
)
from macroframe.session import create_small_df
from macroframe.sources.tables import queryable_tables, read_table
from macroframe.sources.versioned import overwrite_table
from tests.brute_force import squared_distances
from tests.building import timestamp_at, axis, rows
from tests.comparison import assert_same_rows, run_duckdb_query


def vector_table(spark, vectors, id_column):
    """Build an embedding DataFrame with the first two thirds of the vectors in area 0 and the rest in area 1."""
    records = [
        (n, int(3 * n >= 2 * len(vectors)), vector)
        for n, vector in enumerate(vectors.tolist())
    ]
    return create_small_df(
        spark, records, f"{id_column} long, area_id long, embedding array<float>"
    )


def get_top_four_neighbors(distances):
    top_indices = distances.argsort(axis=1, kind="stable")[:, :4]
    return [
        (query_id, rank, hit)
        for query_id, hits in enumerate(top_indices.tolist())
        for rank, hit in enumerate(hits, 1)
    ]


def test_tiled_knn_matches_brute_force_on_skewed_area(spark):
    vectors = np.random.default_rng(1).integers(0, 3, (90, 3))
    queries_df, candidates_df = (
        vector_table(spark, vectors, name) for name in ("query_id", "candidate_id")
    )
    distances = squared_distances(vectors, vectors)
    distances[:60, 60:] = distances[60:, :60] = np.inf

    hits_df = neighbours.nearest_within(
        queries_df, candidates_df, ["area_id"], k=4, tile_rows=3
    )
    assert rows(
        hits_df, "query_id", "hit_no", "candidate_id"
    ) == get_top_four_neighbors(distances)


def test_cell_pruning_skips_most_pairs_and_is_exact_with_duplicates_and_outliers(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    vectors = (
        rng.integers(0, 40, (30, 4))[rng.integers(0, 30, 900)]
        + rng.integers(0, 8, (900, 4)) / 4
    )
    vectors[::3], vectors[1] = vectors[0], 1000
    queries_df, candidates_df = (
        vector_table(spark, vectors, name) for name in ("query_id", "candidate_id")
    )

    pair_counts = []
    original_search = neighbours.nearest_within

    def search_spy(probes_df, indexed_df, scope, k):
        pair_counts.append(probes_df.join(indexed_df, scope).count())
        return original_search(probes_df, indexed_df, scope, k)

    monkeypatch.setattr(neighbours, "nearest_within", search_spy)
    hits_df = neighbours.nearest_in_collection(
        queries_df, candidates_df, k=4, dimensions=4, cell_rows=8
    )
    assert rows(
        hits_df, "query_id", "hit_no", "candidate_id"
    ) == get_top_four_neighbors(squared_distances(vectors, vectors))
    assert sum(pair_counts) < 0.1 * len(vectors) ** 2


@pytest.mark.parametrize("topics", [1, 12])
def test_approximate_knn_recall_is_at_least_90_percent(spark, tables, topics):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(topics, 32))[rng.integers(0, topics, 4200)] + rng.normal(
        size=(4200, 32)
    )
    query_vectors, example_vectors = np.split(vectors.astype(np.float32), [200])
    data_dir = tables(
        user_questions=[
            *(
                (n, 1, None, timestamp_at(0), None, v)
                for n, v in enumerate(query_vectors.tolist())
            ),
            (-1, 1, None, timestamp_at(0)),
        ],
        sql_examples=[
            (n, n, timestamp_at(0), "text", None, None, vector)
            for n, vector in enumerate(example_vectors.tolist())
        ],
    )
    question_ids, ranks, example_ids, hit_distances = map(
        np.array, zip(*rows(knn_join_approx(spark, data_dir)))
    )

    exact_distances = squared_distances(query_vectors, example_vectors)
    assert (
        ranks.tolist() == [1, 2, 3, 4] * 200
        and len(set(zip(question_ids, example_ids))) == 800
    )
    np.testing.assert_allclose(
        hit_distances, exact_distances[question_ids, example_ids]
    )
    assert (
        hit_distances <= np.sort(exact_distances)[question_ids, 3] + 1e-9
    ).mean() >= 0.9


def test_keyword_search_is_independent_of_sharding(spark, awkward):
    queries_df = read_table(spark, awkward, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    hits_df = Corpus.of(read_table(spark, awkward, "documents")).search(
        queries_df, 10, shard_tokens=60, batch_terms=4
    )
    expected = run_duckdb_query(oracles.statement("search_documents"), awkward)
    assert_same_rows(hits_df.withColumnRenamed("query_id", "item_id"), expected)


def test_python_model_embedding_dimensions_are_validated(spark, tables, location):
    model = python_embedding_model(
        lambda: lambda texts: [np.ones(len(text)) for text in texts],
        dimensions=2,
        batch_size=1,
    )
    texts = ["ab", "ab", "abc", "", None]
    data_dir = tables(
        sql_examples=[
            (n, 1, timestamp_at(0), text, f"sql {n}") for n, text in enumerate(texts)
        ]
    )
    for _ in range(2):
        vectors_df = build_vector_table(spark, data_dir, location, model)
        assert [tuple(row) for row in vectors_df.collect()] == [
            (1, 1, "ab", {"sql_query": "sql 1"}, [1, 1])
        ]
    quarantined_df = read_table(spark, location, "quarantine/vector_table")
    assert rows(quarantined_df, "example_id", "reason") == [
        (2, "wrong_length"),
        (3, "no_text"),
        (4, "no_text"),
    ]


def test_embedding_model_and_dimensions_are_configurable(spark, tables):
    data_dir = tables(documents=[(1, "Yield, yield"), (2, None)])
    assert rows(embed_texts(spark, data_dir, dimensions=1)) == [
        (1, 2, [1]),
        (2, 0, None),
    ]

    def load_encoder():
        return lambda texts: [[len(text)] for text in texts]

    assert rows(
        embed_texts(spark, data_dir, python_embedding_model(load_encoder, 1))
    ) == [(1, 2, [12]), (2, 0, None)]
    with pytest.raises(PySparkException, match="length is not 2"):
        embed_texts(spark, data_dir, python_embedding_model(load_encoder, 2)).collect()


def test_vector_table_upsert_is_idempotent(spark, tables, location):
    june = datetime(2023, 6, 1)
    july = datetime(2023, 7, 1)
    entries = [
        (june, "a", axis(0)),
        (june, "b", axis(0)),
        (july, "a", axis(1)),
        (july, "b", []),
        (july, "c", axis(2)),
    ]
    data_dir = tables(
        sql_examples=[
            (n, 1, added_at, text, None, None, v)
            for n, (added_at, text, v) in enumerate(entries)
        ]
    )

    first_run, second_run = (
        rows(upsert_vector_table(spark, data_dir, location), "example_id", "action")
        for _ in range(2)
    )
    assert first_run == [(1, "kept"), (2, "updated"), (4, "inserted")]
    assert second_run == [(1, "kept"), (2, "kept"), (4, "kept")]


def test_example_sql_validation_flags_other_dialects_and_invalid_queries(spark, tables):
    status_by_sql = {
        "select max(unrate) from economic_indicators where area_id = :area and obs_date < :today;": "valid",
        "select julianday(end_date) from business_cycles": "invalid",
        "select jobless from economic_indicators": "invalid",
        "delete from business_cycles": "invalid",
        None: "missing",
    }
    data_dir = tables(
        sql_examples=[
            (n, n, timestamp_at(0), "text", sql) for n, sql in enumerate(status_by_sql)
        ]
    )
    assert rows(check_example_sql(spark, data_dir), "example_id", "status") == list(
        enumerate(status_by_sql.values())
    )


def test_rare_term_prunes_most_candidates_without_losing_top_k():
    rng = np.random.default_rng(4)
    rare_doc_ids = np.arange(0, 10_000, 200)
    common_weights = rng.random((3, 10_000))
    rare_posting = Posting(rare_doc_ids, 1 + rng.random(50), 2.2)
    terms = [
        (rare_posting, 5.0),
        *((Posting(None, weights, weights.max()), 0.2) for weights in common_weights),
    ]
    candidate_ids, scores = score_candidates(terms, 10_000, 10)

    exhaustive_scores = np.bincount(
        rare_doc_ids, 5.0 * rare_posting.weights, 10_000
    ) + 0.2 * common_weights.sum(axis=0)
    assert (
        set(exhaustive_scores.argsort()[-10:]) <= set(candidate_ids)
        and len(candidate_ids) < 30
    )
    np.testing.assert_allclose(scores, exhaustive_scores[candidate_ids])


def test_text_search_uses_stored_vector_table_and_requires_matching_dimensions(
    spark, tables, location
):
    examples = [
        (n, 1, timestamp_at(0), text, f"sql {n}")
        for n, text in enumerate(["oil price", "rate", "oil output"])
    ]
    questions = [(1, "Oil!"), (1, "?"), (2, "oil")]
    questions_dir = tables(
        user_questions=[
            (n, area_id, None, timestamp_at(0), text)
            for n, (area_id, text) in enumerate(questions)
        ]
    )
    model = hashed_token_model(500)
    build_vector_table(spark, tables(sql_examples=examples), location, model)

    assert rows(
        search_vector_table(spark, questions_dir, location, model, k=2, rebuild=False)
    ) == [
        (0, 1, 0, pytest.approx(2 - 2**0.5), "oil price", "sql 0"),
        (0, 2, 2, pytest.approx(2 - 2**0.5), "oil output", "sql 2"),
        (1, 0, None, None, None, None),
        (2, 0, None, None, None, None),
    ]
    with pytest.raises(ValueError, match="500 numbers"):
        search_vector_table(spark, questions_dir, location, rebuild=False)


def test_add_starter_examples_is_idempotent_and_preserves_existing_rows(
    spark, tables, location
):
    existing_examples = [
        (40, 1, timestamp_at(0), STARTER_EXAMPLES["peak_unemployment"][0], "my own"),
        (41, 9, timestamp_at(0), "another", "mine too"),
    ]
    data_dir = tables(sql_examples=existing_examples, business_cycles=[(1, 1), (2, 2)])
    overwrite_table(
        read_table(spark, data_dir, "sql_examples"), location, "sql_examples"
    )
    for _ in range(2):
        examples_df = add_starter_examples(
            queryable_tables(spark, data_dir), location, hashed_token_model(), TODAY
        )
        assert rows(examples_df, "example_id") == [
            (n,) for n in range(40, 40 + 2 + 11 + 12)
        ]
    assert rows(examples_df.filter("example_id < 42"), "sql_query") == [
        ("mine too",),
        ("my own",),
    ]
    assert read_table(spark, location, "vector_table").count() == 25
