"""Suggest the taxa that a survey most likely missed, based on co-occurrence in other surveys."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.ecology.matrix import Block, build_presence_matrix
from vegloom.models.communities import N_COMMUNITIES, fit_communities, mixtures
from vegloom.models.holdout import FIRST_TEST_YEAR, is_held_out
from vegloom.operators.surveys import first_non_null, presences

MIN_TEST_TAXA = 5

_SCORES_PER_BATCH = 2_000_000


def suggest_taxa(presence_df: DataFrame, n_suggestions: int = 10) -> DataFrame:
    """Return the top-scoring absent taxa per survey, given distinct ``(survey, taxon)`` rows.

    Each survey is modelled as a mixture of plant communities, and ``score`` is the probability that
    the next record drawn from that mixture would be the taxon.
    """
    matrix = build_presence_matrix(presence_df)
    n_best = min(n_suggestions, matrix.n_columns)
    rank_taxa = partial(
        _top_absent_taxa,
        communities=fit_communities(matrix, N_COMMUNITIES),
        n_best=n_best,
    )
    index = F.col("index")
    return (
        matrix.per_survey(rank_taxa)
        .select("*", F.posexplode(F.slice("values", 1, n_best)).alias("index", "score"))
        .where(F.col("score") > -np.inf)
        .withColumn("column", F.get("values", index + n_best).cast("long"))
        .join(matrix.taxa, "column")
        .select("survey", (index + 1).alias("suggestion_pos"), "taxon", "score")
    )


def overlooked_taxa(
    observations: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Return ten suggestions per survey, with a held-out taxon for evaluation.

    For recent surveys with at least five taxa, the last recorded taxon is held out of the training
    and scoring input and returned as ``hidden_taxon``. A good model should suggest it.
    """
    presence_df = stage(presences(observations).drop("first_seq"))
    test_surveys = (
        observations.groupBy(F.col("numero_releve").alias("survey"))
        .agg(first_non_null("date_min").alias("date"))
        .where(is_held_out(F.col("date"), first_test_year))
    )
    held_out = stage(
        presence_df.groupBy("survey")
        .agg(F.count("*").alias("n_taxa"), F.max_by("taxon", "last_seq").alias("taxon"))
        .where(F.col("n_taxa") >= MIN_TEST_TAXA)
        .join(test_surveys, "survey", "left_semi")
        .select("survey", "taxon")
    )
    suggestions = suggest_taxa(
        presence_df.join(held_out, ["survey", "taxon"], "left_anti")
    )
    return suggestions.join(held_out.toDF("survey", "hidden_taxon"), "survey", "left")


def _top_absent_taxa(block: Block, communities: np.ndarray, n_best: int) -> np.ndarray:
    """Return each survey's top scores in descending order, followed by their column indices."""
    results = []
    for batch in block.split(max(1, _SCORES_PER_BATCH // len(communities))):
        scores = mixtures(batch, communities) @ communities.T
        scores[batch.rows, batch.columns] = -np.inf
        columns = np.argpartition(-scores, n_best - 1, axis=1)[:, :n_best]
        order = np.argsort(-np.take_along_axis(scores, columns, axis=1), axis=1)
        columns = np.take_along_axis(columns, order, axis=1)
        results.append(
            np.hstack([np.take_along_axis(scores, columns, axis=1), columns])
        )
    return np.vstack(results)
