"""Rank-one updates of a symmetric eigendecomposition.

The new eigenvalues are the roots of a secular equation and interlace the old ones (Bunch, Nielsen and
Sorensen, "Rank-one modification of the symmetric eigenproblem", 1978). The update is then recomputed from
the roots, which keeps the eigenvectors orthogonal (Gu and Eisenstat, "A stable and efficient algorithm for
the rank-one modification of the symmetric eigenproblem", 1994).
"""

from itertools import pairwise

import numpy as np

_DEFLATION_TOLERANCE = 8 * np.finfo(float).eps


def add_outer_product(
    values: np.ndarray, vectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues and eigenvectors of `vectors @ diag(values) @ vectors.T + outer(update, update)`.

    Eigenvalues are in ascending order, and eigenvectors are the columns of an orthogonal matrix.
    """
    values, vectors, weights = values.copy(), vectors.copy(), update @ vectors
    active = deflate(values, vectors, weights)
    if len(active):
        scale = weights @ weights
        shifts, rotation = _solve_rank_one_update(
            values[active] / scale, weights[active] / np.sqrt(scale)
        )
        values[active] += shifts * scale
        vectors[:, active] = vectors[:, active] @ rotation
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def deflate(values: np.ndarray, vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the indices of the eigenpairs affected by an update. Their eigenvalues are distinct.

    `weights` is the update in the eigenbasis. Eigenpairs with negligible weight are excluded. For repeated
    eigenvalues, an in-place Householder reflection moves all their weight onto one eigenvector.
    """
    norm = np.linalg.norm(weights)
    tolerance = _DEFLATION_TOLERANCE * max(np.abs(values).max(), norm * norm)
    active = np.flatnonzero(np.abs(weights) * norm > tolerance)
    group_starts = np.flatnonzero(np.diff(values[active], prepend=-np.inf) > tolerance)
    for start, stop in pairwise([*group_starts.tolist(), len(active)]):
        if stop - start > 1:
            group = active[start:stop]
            reflector = weights[group]
            signed_norm = np.copysign(np.linalg.norm(reflector), reflector[0])
            reflector[0] += signed_norm
            vectors[:, group] -= np.outer(
                vectors[:, group] @ reflector, 2 * reflector / (reflector @ reflector)
            )
            weights[group], weights[group[0]] = 0, -signed_norm
    return active[group_starts]


def _solve_rank_one_update(
    poles: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each eigenvalue's shift from its pole, and the eigenvectors, for `diag(poles) + outer(weights, weights)`."""
    distances = _solve_secular_equation(poles, weights * weights)
    spacing = poles - poles[:, None]
    np.fill_diagonal(spacing, -1)
    vectors = (
        np.copysign(np.sqrt((distances / spacing).prod(axis=0)), weights) / distances
    )
    return -np.diagonal(distances), vectors.T / np.linalg.norm(vectors, axis=1)


def _solve_secular_equation(poles: np.ndarray, weights_sq: np.ndarray) -> np.ndarray:
    """Solve `1 + sum(weights_sq / (poles - x)) = 0`, returning a matrix whose entry (i, j) is pole j minus root i.

    `weights_sq` must sum to at most 1. All roots are solved together, each as an offset from its nearest pole
    to avoid catastrophic cancellation. Each iteration solves a rational approximation using only the two
    adjacent poles, and falls back to bisection if the result is outside the bracket.
    """
    widths = np.append(np.diff(poles), 4.0)
    spacing = poles - poles[:, None]
    in_lower_half = 1 + (1 / (spacing - widths[:, None] / 2)) @ weights_sq >= 0
    shifted_poles = np.where(
        in_lower_half[:, None], spacing, np.roll(spacing, -1, axis=0)
    )
    left = np.where(in_lower_half, 0, -widths)
    right = np.where(in_lower_half, widths, 0)
    low = left
    high = right
    offsets = (left + right) / 2
    while True:
        distances = shifted_poles - offsets[:, None]
        reciprocals = 1 / distances
        terms = np.stack([np.minimum(reciprocals, 0), np.maximum(reciprocals, 0)])
        (sum_below, sum_above), (slope_below, slope_above) = (
            terms @ weights_sq,
            (terms * terms) @ weights_sq,
        )
        residual = 1 + sum_below + sum_above
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual > 0, offsets, high)
        unconverged = (
            np.abs(residual) > _DEFLATION_TOLERANCE * (1 - sum_below + sum_above)
        ) & (high - low > _DEFLATION_TOLERANCE * np.abs(offsets))
        if not unconverged.any():
            return distances
        delta_left = left - offsets
        delta_right = right - offsets
        quadratic = residual - delta_left * slope_below - delta_right * slope_above
        weight_left = delta_left**2 * slope_below
        weight_right = delta_right**2 * slope_above
        linear = quadratic * (left + right) + weight_left + weight_right
        constant = weight_left * right + weight_right * left
        sqrt_discriminant = np.sqrt(np.abs(linear * linear - 4 * quadratic * constant))
        with np.errstate(divide="ignore", invalid="ignore"):
            estimates = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_discriminant),
                (linear - sqrt_discriminant) / (2 * quadratic),
            )
        next_offsets = np.where(
            (low < estimates) & (estimates < high), estimates, (low + high) / 2
        )
        offsets = np.where(unconverged, next_offsets, offsets)
