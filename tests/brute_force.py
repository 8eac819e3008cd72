"""Brute-force reference implementations used to verify the library's optimized algorithms."""

import numpy as np

from macroframe.schemas import MATURITY_YEARS


def nelson_siegel_basis(decay) -> np.ndarray:
    """Return the level, slope and curvature loadings as columns, for a scalar decay or an array of decays."""
    scaled = np.array(MATURITY_YEARS) / np.asarray(decay)[..., None]
    slope = (1 - np.exp(-scaled)) / scaled
    return np.stack([np.ones_like(slope), slope, slope - np.exp(-scaled)], axis=-1)


def min_curve_rmse(curve: np.ndarray) -> float:
    """Return the minimum Nelson-Siegel fit RMSE from a fine grid search over decay values."""
    is_finite = np.isfinite(curve)
    orthonormal_basis, _ = np.linalg.qr(
        nelson_siegel_basis(np.geomspace(0.25, 10, 4000))[:, is_finite]
    )
    fitted = np.einsum(
        "dtp,dp->dt", orthonormal_basis, curve[is_finite] @ orthonormal_basis
    )
    return np.sqrt(((fitted - curve[is_finite]) ** 2).mean(axis=1)).min()


def squared_distances(queries, vectors) -> np.ndarray:
    return ((np.array(queries, float)[:, None] - np.array(vectors, float)) ** 2).sum(
        axis=2
    )
