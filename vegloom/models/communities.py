"""Topic model of surveys as mixtures of plant communities, fitted by expectation-maximisation.

In each pass, tasks infer their surveys' mixture weights from the current communities and return
only the expected counts per taxon and community. No per-survey state is kept between passes.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.ecology.matrix import Block, PresenceMatrix, build_presence_matrix
from vegloom.operators.surveys import presences

N_COMMUNITIES = 20

# Fitting stops when a pass improves the mean log-likelihood per record by less than this. The
# log-likelihood is bounded above by 0, so no iteration limit is needed.
MIN_IMPROVEMENT = 0.002

# Pseudo-counts that keep every probability above zero.
_SURVEY_PRIOR = 0.01
_TAXON_PRIOR = 0.001
_MIXTURE_ITERATIONS = 12
_SURVEYS_PER_BATCH = 2500


def community_mixtures(
    observations: DataFrame, n_communities: int = N_COMMUNITIES, seed: int = 0
) -> DataFrame:
    """Return each survey's community weights and each community's taxon distribution.

    Both are returned as rows of ``(kind, name, community, share)``.
    """
    matrix = build_presence_matrix(presences(observations))
    communities = fit_communities(matrix, n_communities, seed)
    shares_df = matrix.surveys_and_taxa(
        partial(mixtures, communities=communities), communities
    )
    return shares_df.toDF("kind", "name", "community", "share")


def fit_communities(
    matrix: PresenceMatrix, n_communities: int, seed: int = 0
) -> np.ndarray:
    """Fit the model and return the probability of each taxon (row) in each community (column)."""
    matrix.check_model_size(n_communities)
    communities = _initialise_communities(matrix, n_communities, seed)
    previous_log_likelihood = -np.inf
    while matrix.n_columns:
        e_step = partial(_expectation_step, communities=communities)
        totals = matrix.total(e_step, (matrix.n_columns, n_communities + 1))
        expected_counts = totals[:, :-1]
        total_log_likelihood = totals[:, -1].sum()
        communities = _normalise(expected_counts + _TAXON_PRIOR, axis=0)
        mean_log_likelihood = total_log_likelihood / expected_counts.sum()
        if mean_log_likelihood - previous_log_likelihood < MIN_IMPROVEMENT:
            break
        previous_log_likelihood = mean_log_likelihood
    return communities


def mixtures(block: Block, communities: np.ndarray) -> np.ndarray:
    """Infer the community mixture weights for each survey in a block."""
    result = np.empty((len(block), communities.shape[1]))
    for rows, columns in block.by_size():
        taxon_probs = communities[columns]
        weights = np.ones((len(rows), communities.shape[1]))
        for _ in range(_MIXTURE_ITERATIONS):
            likelihoods = taxon_probs @ weights[:, :, None]
            expected_counts = weights * ((1 / likelihoods).mT @ taxon_probs)[:, 0]
            weights = _normalise(expected_counts + _SURVEY_PRIOR, axis=1)
        result[rows] = weights
    return result


def _expectation_step(block: Block, communities: np.ndarray) -> np.ndarray:
    """Return each taxon's expected count per community, with its log-likelihood as the last column."""
    totals = np.zeros((len(communities), communities.shape[1] + 1))
    for batch in block.split(_SURVEYS_PER_BATCH):
        joint = communities[batch.columns] * mixtures(batch, communities)[batch.rows]
        marginal = joint.sum(axis=1, keepdims=True)
        totals += batch.column_sums(
            np.hstack([joint / marginal, np.log(marginal)]), len(communities)
        )
    return totals


def _initialise_communities(
    matrix: PresenceMatrix, n_communities: int, seed: int
) -> np.ndarray:
    """Initialise each community as an equal mix of noisy taxon frequencies and a random survey."""
    noise = np.random.default_rng(seed).gamma(1, size=(matrix.n_columns, n_communities))
    initial_probs = _normalise(matrix.column_totals()[:, None] * noise, axis=0)
    taxon_lists = matrix.rows.select("columns").distinct()
    sampled_lists = taxon_lists.orderBy(F.xxhash64(F.lit(seed), "columns")).take(
        n_communities
    )
    for community, (columns,) in enumerate(sampled_lists):
        initial_probs[columns, community] += 1 / len(columns)
    return _normalise(initial_probs, axis=0)


def _normalise(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
