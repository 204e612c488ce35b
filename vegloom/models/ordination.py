"""Ordination of surveys and taxa by correspondence analysis (CA) and detrended CA (DCA)."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.ecology.matrix import Block, PresenceMatrix, build_presence_matrix
from vegloom.models.averaging import MAX_STORED_COPIES, AxisSolver, average_twice
from vegloom.operators.surveys import presences

# Rarer taxa are excluded from the fit because each would skew an axis towards its few surveys.
MIN_SURVEYS = 5
N_SEGMENTS = 26
RESCALING_CYCLES = 3

_TRIAL_VECTORS_PER_PASS = 24
_TOLERANCE = 1e-3
_MIN_EIGENVALUE = 1e-6
_TAIL_FRACTION = 0.01

# Floor an axis's local spread at its maximum divided by this ratio; anything smaller is noise.
_MAX_SPREAD_RATIO = 5


def correspondence_ordination(
    observations: DataFrame, min_surveys: int = MIN_SURVEYS
) -> DataFrame:
    """Return ``(kind, name, score, eigenvalue)`` for surveys and taxa on the first CA axis.

    A survey's score is the mean of its taxon scores. The result is empty if fewer than two taxa
    are usable.
    """
    matrix = build_presence_matrix(presences(observations), min_surveys)
    axes, eigenvalue = [], 0.0
    if matrix.n_columns >= 2:
        solver = _run_solver(matrix, _create_solver(matrix))
        axes = [solver.scores]
        eigenvalue = solver.eigenvalue
    return (
        _score_surveys_and_taxa(matrix, axes)
        .drop("axis")
        .withColumn("eigenvalue", F.lit(eigenvalue))
    )


def detrended_ordination(
    observations: DataFrame,
    n_axes: int = 4,
    min_surveys: int = MIN_SURVEYS,
    n_segments: int = N_SEGMENTS,
) -> DataFrame:
    """Run DCA (Hill and Gauch, 1980), returning one row per survey or taxon and ``axis``.

    Each subsequent axis is detrended against the previous ones with a piecewise-linear fit, which
    removes the arch effect. Axes are then rescaled so that the within-survey standard deviation of
    taxon scores is 1 throughout. ``score`` therefore measures species turnover: surveys about 4
    apart share no taxa. Survey scores range from 0 to ``score_range``, and ``gradient_length`` is
    that range corrected for sampling error. Axes with a negligible eigenvalue are omitted.

    Every survey and taxon is included. Taxa in fewer than ``min_surveys`` surveys, and surveys with
    only such taxa, are ``passive``: they are excluded from the fit and get the mean score of their
    surveys or taxa. The score is null only for items not connected to the rest by shared taxa.
    """
    presence_df = stage(presences(observations).select("survey", "taxon"))
    matrix = build_presence_matrix(presence_df, min_surveys)
    axes: list[np.ndarray] = []
    eigenvalues: list[float] = []
    if matrix.n_columns >= 2:
        solver = _run_solver(matrix, _create_solver(matrix))
        while solver.eigenvalue > _MIN_EIGENVALUE:
            axes.append(_rescale_axis(matrix, solver.scores, axes, n_segments))
            eigenvalues.append(solver.eigenvalue)
            if len(axes) == n_axes:
                break
            solver.detrend(_trends(matrix, axes, n_segments))
            _run_solver(matrix, solver)

    scores = stage(_score_surveys_and_taxa(matrix, axes))
    extents = stage(_compute_axis_extents(matrix, scores))
    return (
        _with_passive_scores(scores, presence_df, len(axes))
        .join(extents, "axis")
        .select(
            "kind",
            "name",
            "axis",
            (F.col("score") - F.col("origin")).alias("score"),
            F.get(F.lit(eigenvalues).cast("array<double>"), F.col("axis") - 1).alias(
                "eigenvalue"
            ),
            "gradient_length",
            (F.col("end") - F.col("origin")).alias("score_range"),
            "passive",
        )
    )


def _compute_axis_extents(matrix: PresenceMatrix, scores: DataFrame) -> DataFrame:
    """Compute the ``origin``, ``end`` and ``gradient_length`` of each axis.

    The raw score range overestimates the length, increasingly so with more surveys, because a mean
    of *n* taxa has a standard error of 1 / sqrt(n). The length is therefore measured between tail
    quantiles, after shifting each survey score inwards by that error.
    """
    errors = matrix.rows.selectExpr(
        "survey AS name", "1 / sqrt(size(columns)) AS error"
    )
    low = F.percentile_approx(F.col("score") + F.col("error"), _TAIL_FRACTION)
    high = F.percentile_approx(F.col("score") - F.col("error"), 1 - _TAIL_FRACTION)
    length = F.greatest((high - low) / (1 - 2 * _TAIL_FRACTION), F.lit(0.0))
    surveys = scores.where(F.col("kind") == "survey").join(errors, "name")
    return surveys.groupBy("axis").agg(
        F.min("score").alias("origin"),
        F.max("score").alias("end"),
        length.alias("gradient_length"),
    )


def _with_passive_scores(
    scores: DataFrame, presence_df: DataFrame, n_axes: int
) -> DataFrame:
    """Add unscored items by propagating mean scores breadth-first over the survey-taxon graph."""
    item_key = ["kind", "name"]
    edges = presence_df.selectExpr(
        "'taxon' kind", "taxon name", "'survey' by_kind", "survey by_name"
    )
    edges = edges.union(edges.select("by_kind", "by_name", *item_key))
    scored = scores.withColumn("passive", F.lit(False))
    frontier = scores
    while not frontier.isEmpty():
        edges = stage(edges.join(frontier.where("axis = 1"), item_key, "left_anti"))
        neighbours = frontier.toDF("by_kind", "by_name", "axis", "score")
        grouped = edges.join(neighbours, ["by_kind", "by_name"]).groupBy(
            *item_key, "axis"
        )
        frontier = stage(grouped.agg(F.avg("score").alias("score")))
        scored = scored.union(frontier.withColumn("passive", F.lit(True)))
    unreachable = edges.select(item_key).distinct()
    return scored.union(
        unreachable.selectExpr("*", f"explode(sequence(1, {n_axes}))", "NULL", "true")
    )


def _create_solver(matrix: PresenceMatrix) -> AxisSolver:
    matrix.check_model_size(_TRIAL_VECTORS_PER_PASS, MAX_STORED_COPIES)
    return AxisSolver(matrix.column_totals(), _TRIAL_VECTORS_PER_PASS, _TOLERANCE)


def _run_solver(matrix: PresenceMatrix, solver: AxisSolver) -> AxisSolver:
    weights = np.ones(matrix.n_columns)
    while (trials := solver.trials).size:
        average = partial(average_twice, scores=trials, weights=weights)
        solver.absorb(matrix.total(average, trials.shape))
    return solver


def _score_surveys_and_taxa(
    matrix: PresenceMatrix, axes: Sequence[np.ndarray]
) -> DataFrame:
    scores = np.reshape(axes, (len(axes), matrix.n_columns)).T

    def compute_mean_scores(block: Block) -> np.ndarray:
        return block.row_sums(scores) / block.sizes[:, None]

    scores_df = matrix.surveys_and_taxa(compute_mean_scores, scores)
    return scores_df.selectExpr("kind", "name", "index + 1 AS axis", "value AS score")


def _knot_weights(
    positions: np.ndarray, axis: np.ndarray, n_segments: int
) -> np.ndarray:
    """Return each position's linear interpolation weights for the two knots around it."""
    scaled = (positions - axis.min()) / np.ptp(axis) * n_segments
    return np.maximum(0, 1 - np.abs(scaled[:, None] - np.arange(n_segments + 1)))


def _trends(
    matrix: PresenceMatrix, axes: Sequence[np.ndarray], n_segments: int
) -> np.ndarray:
    """Compute the detrending term: what a piecewise-linear fit on ``axes`` contributes to a pass."""
    n_columns = matrix.n_columns
    n_knots = len(axes) * (n_segments + 1)

    def compute_moments(block: Block) -> np.ndarray:
        basis = np.hstack(
            [
                _knot_weights(block.row_sums(axis) / block.sizes, axis, n_segments)
                for axis in axes
            ]
        )
        by_taxon = block.column_sums(basis[block.rows], n_columns)
        return np.vstack([by_taxon, (basis.T * block.sizes) @ basis])

    matrix.check_model_size(n_knots)
    by_taxon, gram = np.split(
        matrix.total(compute_moments, (n_columns + n_knots, n_knots)), [n_columns]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > 1e-10 * eigenvalues.max()
    return by_taxon @ (eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]))


def _rescale_axis(
    matrix: PresenceMatrix,
    axis: np.ndarray,
    previous_axes: Sequence[np.ndarray],
    n_segments: int,
) -> np.ndarray:
    """Rescale each axis segment by the inverse of its within-survey standard deviation.

    The spread of a subsequent axis tends to grow towards one end of the first axis, which would
    inflate its length, so its scale is first normalised along the first axis.
    """
    if previous_axes and (
        spread := _spread_along_axis(matrix, axis, previous_axes[0], n_segments)
    ):
        knots, std_dev = spread
        scale = np.maximum(std_dev, std_dev.max() / _MAX_SPREAD_RATIO)
        axis = axis / np.interp(previous_axes[0], knots, scale)
    for _ in range(RESCALING_CYCLES):
        if not (spread := _spread_along_axis(matrix, axis, axis, n_segments)):
            break
        knots, std_dev = spread
        lengths = 2 * np.diff(knots) / (std_dev[:-1] + std_dev[1:])
        axis = np.interp(axis, knots, np.concatenate([[0], np.cumsum(lengths)]))
    return axis


def _spread_along_axis(
    matrix: PresenceMatrix,
    axis: np.ndarray,
    reference_axis: np.ndarray,
    n_segments: int,
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return knots on ``reference_axis`` and the within-survey standard deviation of ``axis``.

    Each knot's estimate uses the surveys of nearby taxa. Returns ``None`` if no knot has any spread.
    """
    n_columns = matrix.n_columns

    def compute_variance_terms(block: Block) -> np.ndarray:
        means = block.row_sums(axis) / block.sizes
        sum_squares = block.sum_entries((axis[block.columns] - means[block.rows]) ** 2)
        per_entry = (
            np.stack([sum_squares, block.sizes - 1], axis=1) / block.sizes[:, None]
        )
        return block.column_sums(per_entry[block.rows], n_columns)

    by_knot = matrix.total(compute_variance_terms, (n_columns, 2)).T @ _knot_weights(
        reference_axis, reference_axis, n_segments
    )
    sum_squares, dof = (np.convolve(sums, [1, 2, 1])[1:-1] for sums in by_knot)
    is_valid = sum_squares > _MIN_EIGENVALUE * dof
    if not is_valid.any():
        return None
    knots = np.linspace(reference_axis.min(), reference_axis.max(), n_segments + 1)
    return knots, np.interp(
        knots, knots[is_valid], np.sqrt(sum_squares[is_valid] / dof[is_valid])
    )
