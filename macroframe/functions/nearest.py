"""Exact k-nearest-neighbour search between matrices of bounded size. Runs on executors."""

import numpy as np

# Number of pairwise distances held in memory per chunk.
STRIP_CELLS = 1 << 20

# Conservative bound on the relative error of distances computed by matrix multiplication.
MATMUL_ERROR_BOUND = 1e-9


def approximate_squared_distances(
    queries: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Estimate pairwise squared distances with one fast matrix product, with error up to ``MATMUL_ERROR_BOUND``."""
    distances = (-2 * queries) @ vectors.T
    distances += squared_norms(vectors)
    distances += squared_norms(queries)[:, None]
    return distances


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def find_nearest_neighbours(
    queries: np.ndarray, vectors: np.ndarray, k: int, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's ``k`` nearest vectors as (query index, vector index, squared distance), nearest first.

    The matrix product only selects candidates, with a margin that covers its error. Candidate distances are
    recomputed one dimension at a time, so they do not depend on batching. Ties are broken by lowest row index.
    If ``decimals`` is set, distances that are equal when rounded to that precision count as ties.
    """
    chunk_size = max(1, STRIP_CELLS // len(vectors))
    kth = min(k, len(vectors)) - 1
    tie_tolerance = 0 if decimals is None else 10.0**-decimals
    results = []
    for start in range(0, len(queries), chunk_size):
        chunk = queries[start : start + chunk_size]
        estimates = approximate_squared_distances(chunk, vectors)
        cutoffs = np.partition(estimates, kth, axis=1)[:, kth]
        cutoffs = (
            cutoffs
            + tie_tolerance
            + MATMUL_ERROR_BOUND * (np.abs(cutoffs) + squared_norms(chunk))
        )
        query_idx, vector_idx = np.nonzero(estimates <= cutoffs[:, None])

        distances = _exact_squared_distances(chunk, query_idx, vectors, vector_idx)
        order = np.lexsort(
            (distances.round(decimals) if tie_tolerance else distances, query_idx)
        )
        top_k = order[rank_within_groups(query_idx[order]) < k]
        results.append((query_idx[top_k] + start, vector_idx[top_k], distances[top_k]))
    return tuple(np.concatenate(column) for column in zip(*results))


def find_bidirectional_neighbours(
    vectors: np.ndarray, is_left: np.ndarray, bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find nearest neighbours between the left and right rows of a matrix, using one product for both directions.

    Like ``find_nearest_neighbours``, but a row only matches neighbours whose squared distance is within its
    bound, so a row with a negative bound gets no matches.
    """
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    cutoffs = bounds + MATMUL_ERROR_BOUND * (np.abs(bounds) + squared_norms(vectors))
    chunk_size = max(1, STRIP_CELLS // max(1, len(right)))
    best = left[:0], right[:0], bounds[:0]
    for chunk in (
        left[start : start + chunk_size] for start in range(0, len(left), chunk_size)
    ):
        estimates = approximate_squared_distances(vectors[chunk], vectors[right])
        row, column = np.nonzero(
            (estimates <= cutoffs[chunk, None]) | (estimates <= cutoffs[right])
        )
        src, dst = chunk[row], right[column]
        pair_dists = _exact_squared_distances(vectors, src, vectors, dst)

        query_idx, vector_idx, dists = map(
            np.concatenate, zip(best, (src, dst, pair_dists), (dst, src, pair_dists))
        )
        order = np.lexsort((vector_idx, dists, query_idx))
        top_k = order[
            (rank_within_groups(query_idx[order]) < k)
            & (dists <= bounds[query_idx])[order]
        ]
        best = query_idx[top_k], vector_idx[top_k], dists[top_k]
    return best


def _exact_squared_distances(
    queries: np.ndarray, query: np.ndarray, vectors: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    distances = np.zeros(len(query))
    for query_coords, vector_coords in zip(queries.T, vectors.T):
        distances += (query_coords[query] - vector_coords[vector]) ** 2
    return distances


def limit_duplicate_vectors(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return sorted indices of each vector's first ``k`` occurrences; later duplicates cannot be in the top k."""
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    _, group_ids = np.unique(row_bytes, return_inverse=True)
    order = np.argsort(group_ids, kind="stable")
    return np.sort(order[rank_within_groups(group_ids[order]) < k])


def rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
