"""Tests for executor-side numeric kernels against naive reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from macroframe.functions.nearest import (
    limit_duplicate_vectors,
    find_nearest_neighbours,
)
from macroframe.functions.nelson_siegel import fit_curves
from macroframe.functions.spline import fill_gaps
from tests.brute_force import min_curve_rmse, nelson_siegel_basis

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
observed_days_strategy = st.sets(st.integers(0, 400), min_size=3, max_size=15).map(
    lambda days: np.array(sorted(days), float)
)


def run_fill_gaps(values, fill_edges=False):
    days = np.arange(len(values), dtype=float)
    return fill_gaps(days, np.array(values, dtype=float), days, fill_edges)


def test_spline_is_global_and_preserves_overshoot():
    np.testing.assert_allclose(
        run_fill_gaps([1, 3, None, 12, None, 25]),
        [1, 3, 6.823529, 12, 18.058824, 25],
        atol=1e-6,
    )
    np.testing.assert_allclose(run_fill_gaps([10, 0, None, 0, 10])[2], -10 / 3)


def test_fill_gaps_handles_edges_and_short_series():
    np.testing.assert_allclose(
        run_fill_gaps([None, 1, 4, None, 16, None]), [np.nan, 1, 4, 9, 16, np.nan]
    )
    np.testing.assert_allclose(
        run_fill_gaps([None, 1, 4, None, 16, None], True), [1, 1, 4, 9, 16, 16]
    )
    np.testing.assert_allclose(run_fill_gaps([1, None, 5], True), [1, 5, 5])
    assert (
        np.isnan(run_fill_gaps([1, None, 5])[1])
        and np.isnan(run_fill_gaps([None, None], True)).all()
    )


@deterministic_settings
@given(observed_days_strategy, st.lists(st.integers(-9, 9), min_size=3, max_size=3))
def test_spline_reproduces_any_quadratic(days, coefficients):
    target_days = np.arange(days[0], days[-1] + 1)
    filled = fill_gaps(
        days[::-1], np.polyval(coefficients, days[::-1]), target_days, False
    )
    np.testing.assert_allclose(
        filled, np.polyval(coefficients, target_days), rtol=1e-9, atol=1e-7
    )


@deterministic_settings
@given(observed_days_strategy, st.integers(0, 1000))
def test_spline_matches_dense_solve_in_truncated_power_basis(days, seed):
    values = np.random.default_rng(seed).normal(size=len(days))
    knots = (days[1:-2] + days[2:-1]) / 2

    def build_basis(x):
        return np.column_stack(
            [np.vander(x - days[0], 3), np.maximum(x[:, None] - knots, 0) ** 2]
        )

    target_days = np.arange(days[0], days[-1] + 1)
    filled = fill_gaps(days, values, target_days, False)
    np.testing.assert_allclose(
        filled,
        build_basis(target_days) @ np.linalg.solve(build_basis(days), values),
        atol=1e-6,
    )
    assert (filled[np.isin(target_days, days)] == values).all()


@deterministic_settings
@given(st.integers(0, 1000), st.integers(1, 40), st.sampled_from([0.0, 1e7]))
def test_nearest_neighbours_are_exact_despite_ties_and_cancellation(
    seed, count, offset
):
    rng = np.random.default_rng(seed)
    queries, vectors = (
        offset + rng.integers(0, 3, (size, 3)) / 8 for size in (7, count)
    )
    distances = ((queries[:, None] - vectors) ** 2).sum(axis=2)

    candidate_indices = limit_duplicate_vectors(vectors, 4)
    _, hit_indices, hit_distances = find_nearest_neighbours(
        queries, vectors[candidate_indices], 4
    )
    assert (
        candidate_indices[hit_indices].tolist()
        == distances.argsort(axis=1, kind="stable")[:, :4].ravel().tolist()
    )
    assert hit_distances.tolist() == np.sort(distances, axis=1)[:, :4].ravel().tolist()


def test_curve_fits_have_near_optimal_rmse_across_shapes_and_missing_values():
    rng = np.random.default_rng(1)
    decays = np.exp(rng.uniform(np.log(0.1), np.log(20), 400))
    curves = np.array(
        [nelson_siegel_basis(decay) @ rng.normal(0, 8, 3) for decay in decays]
    )
    curves += rng.normal(size=curves.shape) * rng.choice(
        [0, 0.01, 0.5], (len(curves), 1)
    )
    curves *= rng.choice([1, 1, 10], (len(curves), 1))
    for curve in curves:
        curve[rng.permutation(11)[: rng.integers(0, 7)]] = np.nan
    curves[:3] = [
        [np.nan] * 6 + [1, 3, 2, 5, 4],
        [4, 1, 3, 2, 5] + [np.nan] * 6,
        [2.5] * 11,
    ]

    for curve, (*weights, decay, rmse) in zip(curves, fit_curves(curves).T):
        assert 0.25 <= decay <= 10
        assert (
            abs(
                np.sqrt(np.nanmean((nelson_siegel_basis(decay) @ weights - curve) ** 2))
                - rmse
            )
            < 1e-6
        )
        assert rmse <= min_curve_rmse(curve) + 0.001


def test_batched_curve_fits_match_individual_fits():
    curves = np.random.default_rng(2).normal(size=(50, 11))
    curves[::3, 4] = np.nan
    individual_fits = np.hstack([fit_curves(curve[None]) for curve in curves])
    assert (fit_curves(curves) == individual_fits).all()
