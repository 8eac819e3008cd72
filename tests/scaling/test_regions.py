"""Query replication is bounded regardless of the number of cells probed."""

import numpy as np

from macroframe.operators import neighbours
from macroframe.operators.tiles import search_tiles
from macroframe.session import create_small_df
from tests.building import rows


def test_query_is_replicated_at_most_once_per_region(spark, monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(620, 16))
    query_row_counts = []

    def search_tiles_spy(queries, *args):
        query_row_counts.append(queries.rows.count())
        return search_tiles(queries, *args)

    monkeypatch.setattr(neighbours, "search_tiles", search_tiles_spy)
    queries_df = create_small_df(
        spark,
        enumerate(vectors[600:].tolist()),
        "query_id long, embedding array<double>",
    )
    candidates_df = create_small_df(
        spark,
        enumerate(vectors[:600].tolist()),
        "candidate_id long, embedding array<double>",
    )
    hits_df = neighbours.nearest_in_collection(
        queries_df, candidates_df, k=4, dimensions=16, cell_rows=8
    )

    expected_ids = (
        ((vectors[600:, None] - vectors[:600]) ** 2).sum(axis=2).argsort()[:, :4]
    )
    assert [
        candidate_id
        for *_, candidate_id in rows(hits_df, "query_id", "hit_no", "candidate_id")
    ] == expected_ids.ravel().tolist()
    assert max(query_row_counts) <= 16 * 20
