"""Batched least-squares fitting of daily Nelson-Siegel yield curves (Nelson and Siegel, 1987).

    yield(t) = level + slope * g + curvature * (g - e),  e = exp(-t / decay),  g = (1 - e) / (t / decay)

For a fixed decay the fit is linear and has a closed form, so only the decay is optimized: by grid search,
then by refining the two best local minima, since the error often has two. Every step is row-wise,
so identical curves get identical parameters regardless of batching.
"""

import numpy as np
import pyarrow as pa
from numpy.polynomial.polynomial import polyder, polyval
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from macroframe.schemas import MATURITY_YEARS

PARAMETERS = ("level", "slope", "curvature", "decay", "rmse")
MIN_DECAY, MAX_DECAY = 0.25, 10.0
GRID_POINTS = 48
NUM_LOCAL_MINIMA = 2
INTERPOLATION_RADIUS = 3
NEWTON_STEPS = 4
CHUNK_ROWS = 1024


def fit_curve(yields: Column) -> Column:
    """Fit one day's array of yields by maturity (null where missing) and return a struct of ``PARAMETERS``."""

    @arrow_udf(", ".join(f"{name} double" for name in PARAMETERS))
    def fit_batch(curves: pa.Array) -> pa.Array:
        matrix = (
            curves.flatten().to_numpy(zero_copy_only=False).reshape(len(curves), -1)
        )
        fits = [
            fit_curves(matrix[start : start + CHUNK_ROWS])
            for start in range(0, len(matrix), CHUNK_ROWS)
        ]
        return pa.StructArray.from_arrays(
            list(np.concatenate(fits, axis=1)), PARAMETERS
        )

    return fit_batch(yields)


def fit_curves(yields: np.ndarray) -> np.ndarray:
    """Fit a batch of curves, returning one row per parameter and one column per curve. NaN marks a missing yield."""
    observed = ~np.isnan(yields)
    yields = np.where(observed, yields, 0.0)
    grid = np.linspace(np.log(MIN_DECAY), np.log(MAX_DECAY), GRID_POINTS)
    minima = _find_local_minima(_grid_errors(yields, observed, np.exp(grid)))
    decays = np.exp(np.interp(minima, np.arange(GRID_POINTS), grid)).clip(
        MIN_DECAY, MAX_DECAY
    )
    fits = np.stack([_fit_at_decay(yields, observed, decay) for decay in decays.T])
    return np.take_along_axis(fits, fits[:, -1:].argmin(axis=0)[None], axis=0)[0]


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...t,...t->...", left, right)[..., None]


def _centre(values: np.ndarray, observed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred values (zero where missing) and the mean of the observed values."""
    mean = _dot(values, observed.astype(float)) / observed.sum(axis=-1, keepdims=True)
    return (values - mean) * observed, mean


def _compute_factor_loadings(decay: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return g and e at every maturity. They span the same space as g and g - e but are less collinear."""
    scaled_maturities = np.array(MATURITY_YEARS) / decay[..., None]
    exp_decay = np.exp(-scaled_maturities)
    return (1 - exp_decay) / scaled_maturities, exp_decay


def _grid_errors(
    yields: np.ndarray, observed: np.ndarray, decays: np.ndarray
) -> np.ndarray:
    """Return the squared error per curve and decay. Curves missing the same maturities share an orthonormal basis."""
    g, e = _compute_factor_loadings(decays)
    centred, _ = _centre(yields, observed)
    errors = np.repeat(_dot(centred, centred), len(decays), axis=1)
    bitmasks = observed @ (1 << np.arange(observed.shape[1]))
    for bitmask, first_row in zip(*np.unique(bitmasks, return_index=True)):
        (g_basis, _), (e_basis, _) = _centre(g, observed[first_row]), _centre(
            e, observed[first_row]
        )
        e_basis = e_basis - g_basis * _dot(g_basis, e_basis) / _dot(g_basis, g_basis)
        row_mask = bitmasks == bitmask
        for basis in (g_basis, e_basis):
            errors[row_mask] -= (
                np.einsum(
                    "rt,dt->rd", centred[row_mask], basis / np.sqrt(_dot(basis, basis))
                )
                ** 2
            )
    return errors


def _find_local_minima(errors: np.ndarray) -> np.ndarray:
    """Return the fractional grid positions of each curve's lowest local minima."""
    padded = np.pad(errors, ((0, 0), (1, 1)), constant_values=np.inf)
    candidate_errors = np.where(
        (errors <= padded[:, :-2]) & (errors <= padded[:, 2:]), errors, np.inf
    )
    minima = []
    for _ in range(NUM_LOCAL_MINIMA):
        min_idx = candidate_errors.argmin(axis=1)
        candidate_errors[np.arange(len(candidate_errors)), min_idx] = np.inf
        minima.append(_refine_minimum(errors, min_idx))
    return np.stack(minima, axis=1)


def _refine_minimum(errors: np.ndarray, min_idx: np.ndarray) -> np.ndarray:
    """Find the minimum within one grid step of ``min_idx``, using Newton's method on a local polynomial interpolant."""
    offsets = np.arange(-INTERPOLATION_RADIUS, INTERPOLATION_RADIUS + 1)
    centre_idx = min_idx.clip(
        INTERPOLATION_RADIUS, GRID_POINTS - 1 - INTERPOLATION_RADIUS
    )
    local_errors = np.take_along_axis(errors, centre_idx[:, None] + offsets, axis=1)
    coefficients = np.einsum(
        "rp,cp->rc", local_errors, np.linalg.inv(np.vander(offsets, increasing=True))
    ).T
    first_derivative = polyder(coefficients)
    second_derivative = polyder(coefficients, 2)

    start = min_idx - centre_idx
    position = start.astype(float)
    for _ in range(NEWTON_STEPS):
        hessian = polyval(position, second_derivative, tensor=False)
        step = polyval(position, first_derivative, tensor=False) / np.where(
            hessian > 0, hessian, np.inf
        )
        position = (position - step).clip(start - 1, start + 1)
    return centre_idx + position


def _fit_at_decay(
    yields: np.ndarray, observed: np.ndarray, decay: np.ndarray
) -> np.ndarray:
    """Solve for each curve's parameters at its given decay, using Gram-Schmidt orthogonalization."""
    (g, g_mean), (e, e_mean) = (
        _centre(loading, observed) for loading in _compute_factor_loadings(decay)
    )
    centred, mean = _centre(yields, observed)
    e_orthogonal = e - g * _dot(g, e) / _dot(g, g)
    e_coef = _dot(centred, e_orthogonal) / _dot(e_orthogonal, e_orthogonal)
    g_coef = _dot(centred - e_coef * e, g) / _dot(g, g)
    residuals = centred - g_coef * g - e_coef * e
    rmse = np.sqrt(_dot(residuals, residuals) / observed.sum(axis=1, keepdims=True))
    return np.hstack(
        [
            mean - g_coef * g_mean - e_coef * e_mean,
            g_coef + e_coef,
            -e_coef,
            decay[:, None],
            rmse,
        ]
    ).T
