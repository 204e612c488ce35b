"""Per-task index for a similarity threshold join: index a block of vectors and probe with anchors.

By the Cauchy-Schwarz inequality, any suffix of the dimensions contributes to a score at most the
product of the two vectors' L2 norms over that suffix (Anastasiu and Karypis, 2014).
"""

import numpy as np

from vegloom.llm.vectors import EPSILON


class NormIndex:
    """Inverted lists over integer-valued vectors, one per band of ``band_width`` dimensions.

    Dimensions are sorted by descending sum of squares. The index supports anchors whose threshold
    is at least ``reach`` times their norm. A suffix with a norm below ``reach`` cannot meet such a
    threshold on its own, so the vector is omitted from the lists for that suffix.
    """

    def __init__(self, vectors: np.ndarray, reach: float, band_width: int):
        self._order = np.argsort(
            -np.square(vectors, dtype=float).sum(axis=0), kind="stable"
        )
        self._band_width = band_width
        self._bands, self._rest = self._cut(vectors)
        self.n_indexed = (self._rest[:-1] >= reach * (1 - EPSILON)).sum(axis=0)
        self.lists = [
            np.flatnonzero((self.n_indexed > band) & values.any(axis=1))
            for band, values in enumerate(self._bands)
        ]

    def join(
        self, anchors: np.ndarray, thresholds: np.ndarray, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(vector_idx, anchor_idx, scores)`` for pairs that meet the anchor's threshold.

        Only pairs set in ``allowed``, a mask of shape ``(n_vectors, n_anchors)``, are considered.
        """
        bands, suffix_norms = self._cut(anchors)
        cutoffs = thresholds - EPSILON * suffix_norms[0] * self._rest[0].max()
        partial_scores = np.zeros(allowed.shape, anchors.dtype)
        is_candidate = allowed.copy()
        for band, postings in enumerate(self.lists):
            postings = postings[is_candidate.any(axis=1)[postings]]
            prefix_scores = (
                partial_scores[postings] + self._bands[band, postings] @ bands[band].T
            )
            partial_scores[postings] = prefix_scores
            upper_bounds = prefix_scores + np.outer(
                self._rest[band + 1, postings], suffix_norms[band + 1]
            )
            is_candidate[postings] &= upper_bounds >= cutoffs

        vector_idx, anchor_idx = np.nonzero(is_candidate)
        scores = partial_scores[vector_idx, anchor_idx]
        for band in range(self.n_indexed.min(), len(bands)):
            next_band = np.maximum(self.n_indexed[vector_idx], band)
            can_match = (
                scores
                + self._rest[next_band, vector_idx]
                * suffix_norms[next_band, anchor_idx]
                >= cutoffs[anchor_idx]
            )
            vector_idx = vector_idx[can_match]
            anchor_idx = anchor_idx[can_match]
            scores = scores[can_match]
            needs_band = next_band[can_match] == band
            scores[needs_band] += np.vecdot(
                self._bands[band, vector_idx[needs_band]],
                bands[band, anchor_idx[needs_band]],
            )
        scores = scores.astype(np.int64)
        is_match = scores >= thresholds[anchor_idx]
        return vector_idx[is_match], anchor_idx[is_match], scores[is_match]

    def _cut(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the vectors split into bands, and their suffix norms with a trailing zero row."""
        padding = -len(self._order) % self._band_width
        padded = np.pad(vectors[:, self._order], [(0, 0), (0, padding)])
        bands = padded.reshape(len(vectors), -1, self._band_width).swapaxes(0, 1).copy()
        squared_norms = np.pad(
            np.square(bands, dtype=float).sum(axis=2), [(0, 1), (0, 0)]
        )
        return bands, np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])
