"""A linear-chain conditional random field (CRF) that labels document lines as good or bad.

With two labels, any transition matrix reduces to one coupling term that rewards equal adjacent
labels, plus biases for the first and last lines. A model is therefore a single vector: the feature
weights for the current, previous and next lines, three biases, and the coupling term.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_PERTURBATION = 1e-5
_EPSILON = 1e-9


def n_parameters(n_features: int) -> int:
    """Return the length of the model's parameter vector."""
    return 3 * n_features + 4


@dataclass(frozen=True)
class Marginals:
    """Per-line probabilities that the line is good and that the next line has the same label."""

    good: np.ndarray
    agrees: np.ndarray


class LineChains:
    """The concatenated lines of a batch of documents, each of which must have at least one line."""

    def __init__(self, features: np.ndarray, lengths: np.ndarray, n_lines: np.ndarray):
        self._first = np.cumsum(n_lines) - n_lines
        self._last = self._first + n_lines - 1
        self._shares = lengths / np.repeat(
            np.maximum(self._per_document(lengths), 1), n_lines
        )
        self._features = features
        # Message passing is vectorized across documents, one line per step, until the longest ends.
        self._longest_first = np.argsort(-n_lines, kind="stable")
        self._still_going = len(n_lines) - np.cumsum(np.bincount(n_lines))[1:-1]

    def marginals(self, model: np.ndarray, perturbation: float = 0.0) -> Marginals:
        """Compute marginals with the forward-backward algorithm in log-odds space.

        ``perturbation`` biases each line towards the good label in proportion to its length.
        """
        unary = self._line_scores(model) + perturbation * self._shares
        coupling = model[-1]
        forward = self._sweep(unary, coupling, self._first, 1)
        backward = self._sweep(unary, coupling, self._last, -1)
        next_beta = np.roll(backward, -1)
        p_same_label = _sigmoid(
            coupling
            + np.logaddexp(forward + next_beta, 0)
            - np.logaddexp(forward, next_beta)
        )
        p_same_label[self._last] = 0
        return Marginals(_sigmoid(forward + backward - unary), p_same_label)

    def quality(self, marginals: Marginals) -> np.ndarray:
        """Return each document's expected fraction of characters in good lines, or 0 if empty."""
        return np.clip(self._per_document(self._shares * marginals.good), 0, 1)

    def quality_slopes(self, model: np.ndarray) -> np.ndarray:
        """Return the Jacobian of document quality with respect to the parameters (Domke, 2010).

        Each entry is the covariance of the quality with a parameter's sufficient statistic. This
        equals the derivative of the statistic's expectation as the line scores are perturbed.
        """
        up = self.marginals(model, _PERTURBATION)
        down = self.marginals(model, -_PERTURBATION)
        weight_diffs = self._per_document(self._inputs * (up.good - down.good)[:, None])
        coupling_diffs = self._per_document(up.agrees - down.agrees)
        return np.column_stack([weight_diffs, coupling_diffs]) / (2 * _PERTURBATION)

    def fit(
        self, labels: np.ndarray, ridge: float, tolerance: float = 0.02
    ) -> np.ndarray:
        """Fit the model by Fisher scoring so that document quality predicts ``labels``.

        Line labels are latent, so a bad document may contain good lines. Fitting stops when no step
        reduces the regularized log loss by ``tolerance``.
        """

        def evaluate(model: np.ndarray) -> tuple[np.ndarray, float]:
            quality = np.clip(
                self.quality(self.marginals(model)), _EPSILON, 1 - _EPSILON
            )
            log_likelihood = labels @ np.log(quality) + (1 - labels) @ np.log1p(
                -quality
            )
            return quality, ridge / 2 * model @ model - log_likelihood

        model = np.zeros(self._inputs.shape[1] + 1)
        quality, loss = evaluate(model)
        while True:
            jacobian = self.quality_slopes(model)
            weighted = jacobian.T / (quality * (1 - quality))
            fisher_info = weighted @ jacobian + ridge * np.eye(len(model))
            direction = np.linalg.solve(
                fisher_info, weighted @ (labels - quality) - ridge * model
            )
            for step_size in 0.5 ** np.arange(8):
                new_quality, new_loss = evaluate(model + step_size * direction)
                if new_loss < loss - tolerance:
                    break
            else:
                return model
            model, quality, loss = model + step_size * direction, new_quality, new_loss

    def _line_scores(self, model: np.ndarray) -> np.ndarray:
        """Compute unary scores without materializing ``_inputs``, which only fitting needs."""
        weights, (bias, first_line_bias, last_line_bias, _) = np.split(model, [-4])
        own_scores, prev_scores, next_scores = weights.reshape(3, -1) @ self._features.T
        scores = (
            own_scores
            + self._to_previous(prev_scores)
            + self._to_next(next_scores)
            + bias
        )
        scores[self._first] += first_line_bias
        scores[self._last] += last_line_bias
        return scores

    @cached_property
    def _inputs(self) -> np.ndarray:
        """The design matrix: line features, differences to adjacent lines, and three bias terms."""
        features = self._features
        biases = np.zeros((len(features), 3), features.dtype)
        biases[:, 0] = biases[self._first, 1] = biases[self._last, 2] = 1
        return np.hstack(
            [features, self._to_previous(features), self._to_next(features), biases]
        )

    def _to_previous(self, line_values: np.ndarray) -> np.ndarray:
        diff = np.roll(line_values, 1, axis=0) - line_values
        diff[self._first] = 0
        return diff

    def _to_next(self, line_values: np.ndarray) -> np.ndarray:
        return -np.roll(self._to_previous(line_values), -1, axis=0)

    def _sweep(
        self, unary: np.ndarray, coupling: float, ends: np.ndarray, step: int
    ) -> np.ndarray:
        """Run one forward or backward pass from ``ends`` and return each line's log-odds."""
        logits = unary.copy()
        lines = ends[self._longest_first]
        for n_active in self._still_going:
            incoming = logits[lines[:n_active]]
            lines = lines[:n_active] + step
            logits[lines] += np.logaddexp(incoming + coupling, 0) - np.logaddexp(
                incoming, coupling
            )
        return logits

    def _per_document(self, line_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(line_values, self._first)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
