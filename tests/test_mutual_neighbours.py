"""Tests for the k-nearest-neighbour self-join, where a collection is queried with its own vectors."""

import numpy as np
import pytest

from macroframe.functions import nearest
from macroframe.operators import neighbours
from tests.building import rows


def brute_force_neighbours(vectors, query_id, candidate_ids):
    return sorted(
        (
            float(((vectors[query_id] - vectors[candidate_id]) ** 2).sum()),
            int(candidate_id),
        )
        for candidate_id in candidate_ids
    )


@pytest.mark.parametrize("left_share", [0, 0.4, 1])
def test_bidirectional_search_finds_neighbours_within_distance_bounds(
    monkeypatch, left_share
):
    monkeypatch.setattr(nearest, "STRIP_CELLS", 200)
    rng = np.random.default_rng(1)
    vectors = rng.integers(0, 3, (90, 3)) + 1e6
    is_left = rng.random(90) < left_share
    bounds = rng.choice([-1, 0, 1, 2, np.inf], 90)
    expected = [
        (query_id, candidate_id, distance)
        for query_id in range(90)
        for distance, candidate_id in brute_force_neighbours(
            vectors, query_id, np.flatnonzero(is_left != is_left[query_id])
        )[:4]
        if distance <= bounds[query_id]
    ]
    assert (
        list(zip(*nearest.find_bidirectional_neighbours(vectors, is_left, bounds, k=4)))
        == expected
    )


def test_cells_are_paired_only_when_they_frequently_probe_each_other(spark):
    probes = [(0, [1, 2]), (0, [1, 3]), (1, [0]), (1, [2]), (2, [0]), (2, []), (3, [1])]
    cell_pairs_df = neighbours._find_cell_pairs(
        spark.createDataFrame(probes, "cell int, visited array<int>")
    )
    assert rows(cell_pairs_df) == [(0, 1), (1, 0)]


def test_mutual_search_matches_brute_force_with_ties_duplicates_and_outlier(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    rng = np.random.default_rng(2)
    clustered_points = rng.integers(0, 3, (200, 8))
    collinear_points = np.outer(np.arange(80), np.ones(8))
    vectors = np.vstack(
        [
            clustered_points,
            collinear_points,
            np.repeat(clustered_points[:2], 9, axis=0),
            np.full((1, 8), -500),
        ]
    ).astype(float)
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, embedding array<float>"
    )
    queries_df, candidates_df = (
        vectors_df.withColumnRenamed("id", name)
        for name in ("query_id", "candidate_id")
    )

    hits_df = neighbours.nearest_in_collection(
        queries_df, candidates_df, k=4, dimensions=8, cell_rows=24, mutual=True
    )
    all_ids = range(len(vectors))
    assert rows(hits_df, "query_id", "hit_no", "distance", "candidate_id") == [
        (query_id, rank, *hit)
        for query_id in all_ids
        for rank, hit in enumerate(
            brute_force_neighbours(vectors, query_id, all_ids)[:4], 1
        )
    ]
