"""Run the models on a directory of tables. Artifacts go to ``folder`` or, if unset, a scratch path."""

from pyspark.sql import DataFrame, SparkSession

from vegloom.distributed.staging import new_scratch_path
from vegloom.models import (
    altitude_response,
    clusters,
    communities,
    ordination,
    overlooked,
    two_way,
)
from vegloom.models.altitude_imputation import impute_altitudes
from vegloom.models.habitat_classifier import classify_habitats
from vegloom.sources.publishing import publish_table
from vegloom.sources.tables import load_observations, load_table


def correspondence_ordination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score surveys and taxa along the main vegetation gradient."""
    return ordination.correspondence_ordination(load_observations(spark, sf_dir))


def detrended_ordination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score surveys and taxa on four detrended axes, in units of species turnover."""
    return ordination.detrended_ordination(load_observations(spark, sf_dir))


def two_way_indicator_table(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Reorder the matrix into hierarchical blocks and publish the indicator taxa table."""
    folder = folder or new_scratch_path(spark, "two-way")
    table = two_way.two_way_indicator_table(load_observations(spark, sf_dir))
    publish_table(table.indicators, folder, "indicators")
    return table.entries()


def vegetation_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster all surveys into twenty vegetation types using only their species composition."""
    return clusters.vegetation_clusters(load_observations(spark, sf_dir))


def community_mixtures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Model each survey as a mixture of twenty learned plant communities."""
    return communities.community_mixtures(load_observations(spark, sf_dir))


def habitat_classifier(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a habitat classifier on expert labels, save the model, and classify every survey."""
    folder = folder or new_scratch_path(spark, "habitat-model")
    return classify_habitats(
        load_observations(spark, sf_dir),
        load_table(spark, sf_dir, "habitat_labels"),
        folder,
    )


def altitude_imputation(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate each survey's elevation from its taxa, to impute missing values and flag outliers."""
    folder = folder or new_scratch_path(spark, "altitudes")
    return impute_altitudes(load_observations(spark, sf_dir), folder)


def overlooked_taxa(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest the ten taxa most likely to have been overlooked in each survey."""
    return overlooked.overlooked_taxa(load_observations(spark, sf_dir))


def taxon_altitude_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each common taxon's probability of presence against elevation and report its optimum."""
    return altitude_response.taxon_altitude_response(load_observations(spark, sf_dir))
