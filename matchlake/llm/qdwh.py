"""Symmetric eigendecomposition by spectral divide and conquer.

See Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms for the Symmetric Eigenvalue
Decomposition and the SVD" (2013). The polar factor of a shifted matrix equals its matrix sign, which gives the
projector onto the eigenvectors with eigenvalues above the shift. The algorithm then recurses on that subspace and on
its orthogonal complement.
"""

from __future__ import annotations

import math

import numpy as np

_EPSILON = np.finfo(float).eps
_MAX_SHIFT_ATTEMPTS = 32


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a nonsingular square matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. The weights are derived from a lower bound on the
    singular values, which converges from machine epsilon to 1 in six iterations.
    """
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _EPSILON
    size = len(matrix)
    while 1 - lower_bound > 4 * _EPSILON:
        bound_sq = lower_bound**2
        gamma = math.cbrt(4 * (1 - bound_sq) / bound_sq**2)
        a = math.sqrt(1 + gamma) + math.sqrt(
            2 - gamma + 2 * (2 - bound_sq) / (bound_sq * math.sqrt(1 + gamma))
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)])).Q
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        lower_bound *= (a + b * bound_sq) / (1 + c * bound_sq)
    return factor


def eigen_decomposition(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order and its unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    matrix = matrix / scale
    tolerance = 8 * math.sqrt(len(matrix)) * _EPSILON * np.linalg.norm(matrix)
    values, vectors = _solve_eigenproblem(matrix, tolerance, np.random.default_rng(0))
    descending_order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return scale * values[descending_order], (vectors * signs)[:, descending_order]


def _solve_eigenproblem(
    matrix: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    matrix = (matrix + matrix.T) / 2
    if np.linalg.norm(np.triu(matrix, 1)) <= tolerance:
        return matrix.diagonal(), np.eye(len(matrix))
    values, vectors = [], []
    for basis in _invariant_subspaces(matrix, tolerance, rng):
        subspace_values, subspace_vectors = _solve_eigenproblem(
            basis.T @ matrix @ basis, tolerance, rng
        )
        values.append(subspace_values)
        vectors.append(basis @ subspace_vectors)
    return np.concatenate(values), np.hstack(vectors)


def _invariant_subspaces(
    matrix: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases of the invariant subspaces for the eigenvalues above and below a shift.

    The median of the diagonal is tried first, as it tends to bisect the spectrum. If the shift equals an eigenvalue or
    lies outside their range, the split fails and is retried with random shifts near the mean eigenvalue.
    """
    size = len(matrix)
    identity = np.eye(len(matrix))
    mean = matrix.diagonal().mean()
    shift_radius = np.linalg.norm(matrix - mean * identity) / size
    for shift in (
        np.median(matrix.diagonal()),
        *(mean + shift_radius * rng.uniform(-1, 1, _MAX_SHIFT_ATTEMPTS)),
    ):
        shifted = matrix - shift * identity
        projector = (polar_factor(shifted) + identity) / 2
        rank = round(projector.trace())
        if 0 < rank < size:
            sketch = np.linalg.qr(projector @ rng.normal(size=(size, rank))).Q
            upper_basis, lower_basis = np.hsplit(
                np.linalg.qr(projector @ sketch, mode="complete").Q, [rank]
            )
            if np.linalg.norm(lower_basis.T @ shifted @ upper_basis) <= tolerance:
                return [upper_basis, lower_basis]
    raise np.linalg.LinAlgError("no shift divides the spectrum")
