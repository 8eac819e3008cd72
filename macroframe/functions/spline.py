"""Quadratic spline interpolation of a time series (de Boor, *A Practical Guide to Splines*, 1978).

Each value depends on every observation in the series through a tridiagonal system, which window functions
cannot solve. Each series is therefore passed as a single array to an Arrow UDF.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MIN_SPLINE_POINTS = 3


def interpolate_at_dates(points: Column, dates: Column, fill_edges: bool) -> Column:
    """Interpolate a series at ``dates``, given an array of ``(obs_date, value)`` points in any order.

    Observed values are preserved, and gaps between them are interpolated if there are at least three observations.
    Remaining dates are null or, with ``fill_edges``, backward-filled and then forward-filled.
    """

    @arrow_udf("array<double>")
    def fill_series(
        obs_dates: pa.Array, obs_values: pa.Array, target_dates: pa.Array
    ) -> pa.Array:
        filled = [
            fill_gaps(
                _to_float_array(days),
                _to_float_array(values),
                _to_float_array(target_days),
                fill_edges,
            )
            for days, values, target_days in zip(obs_dates, obs_values, target_dates)
        ]
        return pa.array(filled, pa.list_(pa.float64()), from_pandas=True)

    return fill_series(points["obs_date"], points["value"], dates)


def fill_gaps(
    days: np.ndarray, values: np.ndarray, target_days: np.ndarray, fill_edges: bool
) -> np.ndarray:
    """Interpolate one series as in ``interpolate_at_dates``, using day numbers for dates and NaN for null."""
    order = np.argsort(days)
    order = order[~np.isnan(values[order])]
    days, values = days[order], values[order]
    if len(days) == 0:
        return np.full(len(target_days), np.nan)

    next_idx = np.minimum(np.searchsorted(days, target_days), len(days) - 1)
    is_gap = days[next_idx] != target_days
    filled = (
        values[next_idx] if fill_edges else np.where(is_gap, np.nan, values[next_idx])
    )
    is_interior_gap = is_gap & (target_days > days[0]) & (target_days < days[-1])
    if len(days) >= MIN_SPLINE_POINTS and is_interior_gap.any():
        filled[is_interior_gap] = _evaluate_spline(
            days, values, target_days[is_interior_gap]
        )
    return filled


def _to_float_array(cell: pa.ListScalar) -> np.ndarray:
    return (
        cell.values.to_numpy(zero_copy_only=False).astype(np.float64)
        if cell.is_valid
        else np.empty(0)
    )


def _evaluate_spline(
    days: np.ndarray, values: np.ndarray, target_days: np.ndarray
) -> np.ndarray:
    """Fit and evaluate the spline. Interior knots are midpoints of adjacent points, except the first and last pair."""
    knots = np.concatenate(
        [np.repeat(days[0], 3), (days[1:-2] + days[2:-1]) / 2, np.repeat(days[-1], 3)]
    )
    _, left, right = _evaluate_basis(knots, days[1:-1])
    weights = _solve_weights(left.tolist(), right.tolist(), values.tolist())
    mid_idx, left, right = _evaluate_basis(knots, target_days)
    mid_weight = weights[mid_idx]
    return (
        mid_weight
        + left * (weights[mid_idx - 1] - mid_weight)
        + right * (weights[mid_idx + 1] - mid_weight)
    )


def _evaluate_basis(
    knots: np.ndarray, target_days: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the middle index and the two outer values of each day's three active B-splines, which sum to one."""
    span = np.searchsorted(knots, target_days, side="right") - 1
    start, end = knots[span], knots[span + 1]
    left = (end - target_days) ** 2 / ((end - knots[span - 1]) * (end - start))
    right = (target_days - start) ** 2 / ((knots[span + 2] - start) * (end - start))
    return span - 1, left, right


def _solve_weights(
    left: list[float], right: list[float], values: list[float]
) -> np.ndarray:
    """Solve for the interpolating B-spline weights with the Thomas algorithm. The endpoint weights are fixed."""
    upper_coefs, weights = [0.0], [values[0]]
    for lower, upper, value in zip(left, right, values[1:]):
        pivot = 1.0 - lower - upper - lower * upper_coefs[-1]
        upper_coefs.append(upper / pivot)
        weights.append((value - lower * weights[-1]) / pivot)
    weights.append(values[-1])
    for index in range(len(values) - 2, 0, -1):
        weights[index] -= upper_coefs[index] * weights[index + 1]
    return np.array(weights)
