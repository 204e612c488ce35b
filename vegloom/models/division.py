"""Divisive classification of surveys by indicator species, following Hill (1979).

Each group is split in three steps. Its first ordination axis gives an initial split, which is then
refined using each taxon's preference for one side. The most discriminating taxa become
*indicators*, which classify borderline surveys and serve as a field key. All groups in a level are
processed in the same passes over the data, and tasks derive each survey's group from the split
rules, so regrouping never requires a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from vegloom.ecology.matrix import Block, PresenceMatrix
from vegloom.models.averaging import MAX_STORED_COPIES, AxisSolver, average_twice

MAX_INDICATORS = 7

# Columns present in less than this fraction of a group's surveys are downweighted.
COMMON_FREQUENCY = 0.2

# Minimum difference between an indicator's frequencies on the two sides of a split.
MIN_CONTRAST = 0.1

# A survey is borderline if its mean taxon preference (from -1 to 1) is within this margin of 0.
BORDERLINE_MARGIN = 0.05

_TRIAL_VECTORS_PER_PASS = 6
_TOLERANCE = 0.1

# Maps a block and its surveys' groups to a small integer outcome per survey, such as the split side.
OutcomeFn = Callable[[Block, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class DivisionLevel:
    """Split rules for the groups at one level. Each array has one row per group."""

    divided: np.ndarray
    eigenvalues: np.ndarray
    preferences: np.ndarray
    indicators: np.ndarray
    thresholds: np.ndarray

    def sides(self, block: Block, groups: np.ndarray) -> np.ndarray:
        """Return whether each survey goes to the right child. Surveys in unsplit groups go left."""
        mean_preference = _group_sums(block, groups, self.preferences) / block.sizes
        indicator_side = (
            _group_sums(block, groups, self.indicators) >= self.thresholds[groups]
        )
        return self.divided[groups] & np.where(
            np.abs(mean_preference) < BORDERLINE_MARGIN,
            indicator_side,
            mean_preference > 0,
        )


@dataclass(frozen=True)
class Hierarchy:
    """Binary tree of splits. Group *g* at one level has children *2g* and *2g + 1* at the next.

    ``sizes`` holds each leaf group's survey count, and ``counts`` its survey count per column.
    """

    levels: tuple[DivisionLevel, ...]
    sizes: np.ndarray
    counts: np.ndarray

    def groups(self, block: Block) -> np.ndarray:
        """Return the leaf group of each survey."""
        groups = np.zeros(len(block), dtype=np.int64)
        for level in self.levels:
            groups = 2 * groups + level.sides(block, groups)
        return groups

    def shares(self, depth: int) -> np.ndarray:
        """Return the fraction of surveys containing each column, for each group at ``depth``."""
        counts, sizes = (
            np.sum(np.split(n, 2**depth), axis=1) for n in (self.counts, self.sizes)
        )
        return _shares(counts, sizes)


def divide_surveys(
    matrix: PresenceMatrix,
    column_to_taxon: np.ndarray,
    n_levels: int,
    min_group_size: int,
) -> Hierarchy:
    """Split the surveys up to ``n_levels`` deep, skipping groups smaller than ``min_group_size``."""
    matrix.check_model_size(
        2**n_levels * _TRIAL_VECTORS_PER_PASS // 2, MAX_STORED_COPIES
    )
    tree = Hierarchy((), np.array([matrix.rows.count()]), matrix.column_totals()[None])
    is_splittable = tree.sizes >= min_group_size
    while len(tree.levels) < n_levels and is_splittable.any():
        level = _propose_splits(matrix, tree, is_splittable, column_to_taxon)
        sizes, counts = _count_outcomes(matrix, tree, level.sides, 2)
        divided = sizes.min(axis=1) > 0
        # If a rule sends every survey to one side, leave the group unsplit in the left child.
        for totals in (sizes, counts):
            totals[~divided, 0], totals[~divided, 1] = totals[~divided].sum(axis=1), 0
        levels = (*tree.levels, replace(level, divided=divided))
        tree = Hierarchy(levels, sizes.ravel(), counts.reshape(sizes.size, -1))
        is_splittable = np.repeat(divided, 2) & (tree.sizes >= min_group_size)
    return tree


def _propose_splits(
    matrix: PresenceMatrix,
    tree: Hierarchy,
    is_splittable: np.ndarray,
    column_to_taxon: np.ndarray,
) -> DivisionLevel:
    def compute_side_frequencies(split_weights: np.ndarray) -> np.ndarray:
        sizes, counts = _count_outcomes(
            matrix, tree, lambda *args: _group_sums(*args, split_weights) > 0, 2
        )
        return _shares(counts, sizes).swapaxes(0, 1)

    eigenvalues, initial_weights = _ordinate_groups(matrix, tree, is_splittable)
    left, right = compute_side_frequencies(initial_weights)
    raw_preferences = (right - left) / np.maximum(right + left, 1e-12)
    preferences = raw_preferences * _frequency_weights(np.maximum(left, right))
    left, right = compute_side_frequencies(preferences)
    indicators = np.stack(
        [_select_indicators(contrast, column_to_taxon) for contrast in right - left]
    )

    def encode_score_and_side(block: Block, groups: np.ndarray) -> np.ndarray:
        score = _group_sums(block, groups, indicators).astype(int) + MAX_INDICATORS
        return 2 * score + (_group_sums(block, groups, preferences) > 0)

    # Choose the indicator threshold that disagrees with the refined split on the fewest surveys.
    n_scores = 2 * MAX_INDICATORS + 1
    histogram, _ = _count_outcomes(
        matrix, tree, encode_score_and_side, 2 * n_scores, by_column=False
    )
    right_minus_left = histogram[:, 1::2] - histogram[:, 0::2]
    thresholds = np.cumsum(right_minus_left, axis=1).argmin(axis=1) + 1 - MAX_INDICATORS
    return DivisionLevel(
        is_splittable & (eigenvalues > 1e-6),
        eigenvalues,
        preferences,
        indicators,
        thresholds,
    )


def _ordinate_groups(
    matrix: PresenceMatrix, tree: Hierarchy, is_splittable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each splittable group's leading eigenvalue and per-column split weights.

    The sign of a survey's summed weights tells which side of the group centroid it lies on.
    """
    frequencies = _shares(tree.counts, tree.sizes)
    weights = _frequency_weights(frequencies)
    solvers = {
        group: AxisSolver(
            tree.counts[group] * weights[group], _TRIAL_VECTORS_PER_PASS, _TOLERANCE
        )
        for group in np.flatnonzero(is_splittable)
    }
    while trials := {group: s.trials for group, s in solvers.items() if s.trials.size}:
        scores = np.zeros((*weights.shape, _TRIAL_VECTORS_PER_PASS))
        for group, group_trials in trials.items():
            scores[group, :, : group_trials.shape[1]] = group_trials
        sums = _average_within_groups(matrix, tree, scores, weights)
        for group, group_trials in trials.items():
            solvers[group].absorb(sums[group, :, : group_trials.shape[1]])

    eigenvalues = np.zeros(len(weights))
    split_weights = np.zeros_like(weights)
    for group, solver in solvers.items():
        eigenvalues[group], split_weights[group] = (
            solver.eigenvalue,
            solver.scores * weights[group],
        )
        # Orient the axis so that the child more similar to the sibling group is adjacent to it.
        if tree.levels and (frequencies[group ^ 1] @ split_weights[group] > 0) == bool(
            group % 2
        ):
            split_weights[group] *= -1
    return eigenvalues, split_weights


def _average_within_groups(
    matrix: PresenceMatrix, tree: Hierarchy, scores: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    def average_block(block: Block) -> np.ndarray:
        # Offset the column indices by group so that one matrix product covers all groups.
        columns = tree.groups(block)[block.rows] * weights.shape[1] + block.columns
        grouped_block = Block(block.offsets, columns)
        sums = average_twice(
            grouped_block, scores.reshape(weights.size, -1), weights.ravel()
        )
        return sums.reshape(scores.shape)

    return matrix.total(average_block, scores.shape)


def _count_outcomes(
    matrix: PresenceMatrix,
    tree: Hierarchy,
    outcome_fn: OutcomeFn,
    n_outcomes: int,
    by_column: bool = True,
) -> tuple[np.ndarray, np.ndarray]:
    """Count surveys by group and outcome, both in total and optionally per column."""
    shape = (len(tree.sizes), n_outcomes, 1 + (matrix.n_columns if by_column else 0))

    def count_block(block: Block) -> np.ndarray:
        groups = tree.groups(block)
        flat_indices = (groups * n_outcomes + outcome_fn(block, groups)) * shape[2]
        if by_column:
            flat_indices = np.concatenate(
                [flat_indices, flat_indices[block.rows] + 1 + block.columns]
            )
        return np.bincount(flat_indices, minlength=np.prod(shape)).reshape(shape)

    totals = matrix.total(count_block, shape)
    return totals[..., 0], totals[..., 1:]


def _select_indicators(contrast: np.ndarray, column_to_taxon: np.ndarray) -> np.ndarray:
    """Return +1 or -1 for the highest-contrast columns (at most one per taxon) and 0 elsewhere."""
    ranked_columns = np.argsort(-np.abs(contrast), kind="stable")
    _, first_indices = np.unique(column_to_taxon[ranked_columns], return_index=True)
    selected = ranked_columns[np.sort(first_indices)[:MAX_INDICATORS]]
    signs = np.zeros_like(contrast)
    signs[selected] = np.sign(contrast[selected]) * (
        np.abs(contrast[selected]) >= MIN_CONTRAST
    )
    return signs


def _group_sums(block: Block, groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    return block.sum_entries(values[groups[block.rows], block.columns])


def _shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return counts / np.maximum(sizes, 1)[..., None]


def _frequency_weights(frequencies: np.ndarray) -> np.ndarray:
    return np.clip(frequencies / COMMON_FREQUENCY, 0.01, 1)
