"""Correspondence analysis by reciprocal averaging, using few passes over the surveys.

Each pass computes the mean taxon score per survey, then sums those means per taxon. An ordination
axis is an eigenvector of this operator, once normalized by the taxon totals. Power iteration would
take hundreds of passes, so each pass processes several trial vectors, and the axis is estimated
from the subspace spanned by the trials so far (block Davidson). Only per-taxon vectors are
collected from the executors.
"""

import numpy as np

from vegloom.ecology.matrix import Block

# Once the basis holds this many passes of trial vectors, restart from the top quarter of the
# Ritz vectors.
HISTORY_PASSES = 24
MAX_PASSES = 300
# The solver stores the trial vectors of those passes, their images, and a working copy of the
# images.
MAX_STORED_COPIES = 3 * HISTORY_PASSES


def average_twice(block: Block, scores: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute one block's partial sums for a reciprocal averaging pass.

    ``scores`` holds one trial vector per column, and ``weights`` holds one weight per taxon.
    """
    row_means = (
        block.row_sums(scores * weights[:, None]) / block.row_sums(weights)[:, None]
    )
    return block.column_sums(row_means[block.rows], len(scores)) * weights[:, None]


class AxisSolver:
    """Eigensolver for the dominant non-trivial axis of a matrix with the given column totals.

    While ``trials`` is not empty, run an averaging pass on it and pass the result to ``absorb``.
    On convergence, ``scores`` has weighted mean 0 and mean square 1, and satisfies the eigenvalue
    equation within ``tolerance``.
    """

    def __init__(
        self, column_totals: np.ndarray, width: int, tolerance: float, seed: int = 0
    ):
        self._width = width
        self._tolerance = tolerance
        self._passes = 0
        self._grand_total = column_totals.sum()
        self._root = np.sqrt(column_totals / self._grand_total)[:, None]
        self._inverse_root = 1 / np.where(self._root > 0, self._root, np.inf)
        self._basis = self._images = self._trends = np.empty((len(column_totals), 0))
        random_vectors = np.random.default_rng(seed).standard_normal(
            (len(column_totals), width)
        )
        self._pending = self._new_directions(random_vectors * (self._root > 0))
        self.eigenvalue = 0.0
        self.scores = np.zeros(len(column_totals))

    @property
    def trials(self) -> np.ndarray:
        """Trial vectors of taxon scores for the next averaging pass, one per column."""
        return self._pending * self._inverse_root

    def absorb(self, taxon_sums: np.ndarray) -> None:
        """Update the solver with the result of averaging ``trials`` over all surveys."""
        self._passes += 1
        if self._passes > MAX_PASSES:
            raise ArithmeticError(f"No ordination axis emerged in {MAX_PASSES} passes")
        self._basis = np.hstack([self._basis, self._pending])
        self._images = np.hstack(
            [self._images, taxon_sums * self._inverse_root / self._grand_total]
        )
        self._solve()

    def detrend(self, trends: np.ndarray) -> None:
        """Start solving the next axis, subtracting ``trends @ trends.T @ scores`` in each pass."""
        self._trends = trends * self._inverse_root / np.sqrt(self._grand_total)
        self._passes = 0
        self._solve()

    def _solve(self) -> None:
        detrended_images = self._images - self._trends @ (self._trends.T @ self._basis)
        eigvals, eigvecs = np.linalg.eigh(self._basis.T @ detrended_images)
        eigvals, eigvecs = eigvals[::-1], eigvecs[:, ::-1]
        top_vecs = eigvecs[:, : self._width]
        residuals = (
            detrended_images @ top_vecs
            - self._basis @ top_vecs * eigvals[: self._width]
        )

        scores = (self._basis @ top_vecs * self._inverse_root)[:, 0]
        self.scores = scores * np.copysign(1, scores[self._root.argmax()])
        self.eigenvalue = float(np.clip(eigvals[0], 0, 1))
        if self._basis.shape[1] >= HISTORY_PASSES * self._width:
            restart_vecs = eigvecs[:, : eigvecs.shape[1] // 4]
            self._basis, self._images = (
                self._basis @ restart_vecs,
                self._images @ restart_vecs,
            )
        has_converged = (
            np.abs(residuals[:, :1] * self._inverse_root).max() < self._tolerance
        )
        self._pending = (
            residuals[:, :0] if has_converged else self._new_directions(residuals)
        )

    def _new_directions(self, vectors: np.ndarray) -> np.ndarray:
        """Orthonormalize ``vectors`` against the trivial constant axis and the current basis."""
        basis = np.hstack([self._root, self._basis])
        for _ in range(2):
            u, singular_values, _ = np.linalg.svd(
                vectors - basis @ (basis.T @ vectors), False
            )
            vectors = u[:, singular_values > 1e-10] * (self._root > 0)
        return vectors
