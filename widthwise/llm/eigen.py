"""Symmetric eigendecomposition, computed in single precision and refined to double precision by matrix products.

The refinement follows Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition"
(2018), with the handling of clustered eigenvalues from part II (2019).
"""

import numpy as np

MAX_REFINEMENT_STEPS = 12
_EPSILON = np.finfo(np.float64).eps
# Eigenvalues count as separated once their gap exceeds this multiple of the current error bound.
_SAFETY_FACTOR = 10


def single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / (np.abs(matrix).max() or 1)
    return np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)


def refinement_step(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one refinement step and return the corrected eigenvectors, the eigenvalues, and an eigenvalue error bound.

    Convergence is quadratic. Eigenvectors whose eigenvalues are not yet separated are only
    reorthogonalized.
    """
    residual = np.eye(len(matrix)) - vectors.T @ vectors
    rotated = vectors.T @ matrix @ vectors
    # Symmetrize, because a small eigenvalue gap would amplify rounding asymmetry into a loss of orthogonality.
    residual = (residual + residual.T) / 2
    rotated = (rotated + rotated.T) / 2
    values = np.diag(rotated) / (1 - np.diag(residual))
    error = 2 * (
        np.linalg.norm(rotated - np.diag(values))
        + np.abs(values).max() * np.linalg.norm(residual)
    )
    gaps = values[None, :] - values[:, None]
    correction = np.divide(
        rotated + values * residual,
        gaps,
        out=residual / 2,
        where=np.abs(gaps) > _SAFETY_FACTOR * error,
    )
    return vectors + vectors @ correction, values, error


def _refine_eigenvectors(matrix: np.ndarray, tolerance: float) -> np.ndarray:
    vectors = single_precision_eigenvectors(matrix)
    for _ in range(MAX_REFINEMENT_STEPS):
        corrected, values, error = refinement_step(matrix, vectors)
        max_change = np.abs(corrected - vectors).max()
        vectors = corrected
        if error <= tolerance and max_change**2 <= _EPSILON:
            break
        order = np.argsort(values)
        for cluster in np.split(
            order, np.flatnonzero(np.diff(values[order]) > _SAFETY_FACTOR * error) + 1
        ):
            if len(cluster) > 1 and error > tolerance:
                # Shifting by the cluster's midpoint gives a small subproblem with much larger relative gaps.
                basis = vectors[:, cluster]
                shift = values[cluster[[0, -1]]].mean()
                projected = basis.T @ (matrix @ basis - shift * basis)
                if np.linalg.norm(projected) > tolerance / len(matrix):
                    vectors[:, cluster] = basis @ _refine_eigenvectors(
                        (projected + projected.T) / 2, tolerance
                    )
    # Reorthogonalize, because corrections never converge for eigenvalue gaps barely above the tolerance.
    for _ in range(2):
        vectors = vectors + vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2
    return vectors


def eigen_decomposition(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace.
    """
    scale = np.abs(matrix).max() or 1
    scaled = matrix / scale
    vectors = _refine_eigenvectors(
        scaled, 4 * len(matrix) * _EPSILON * np.linalg.norm(scaled)
    )
    values = scale * np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order], (vectors * signs)[:, order]
