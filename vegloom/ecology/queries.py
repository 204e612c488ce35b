"""Query entry points that run the ecological analyses on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from vegloom.distributed.staging import new_scratch_path
from vegloom.ecology import (
    associations,
    diversity,
    dynamics,
    effort,
    habitats,
    site_effects,
    sketches,
)
from vegloom.sources.publishing import publish_table
from vegloom.sources.tables import load_observations, load_table


def survey_diversity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the richness and diversity of every survey."""
    return diversity.survey_diversity(load_observations(spark, sf_dir))


def survey_indicator_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each survey's light, moisture and soil reaction from its taxa."""
    checklist = load_table(spark, sf_dir, "taxon_reference")
    return diversity.survey_indicator_values(
        load_observations(spark, sf_dir), checklist
    )


def site_attribute_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much of the variation in taxon composition each site attribute explains."""
    return site_effects.site_attribute_effects(load_observations(spark, sf_dir))


def synoptic_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each taxon's constancy per habitat."""
    return habitats.synoptic_table(*_load_observations_and_labels(spark, sf_dir))


def diagnostic_taxa(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the taxa that characterise each habitat."""
    return habitats.diagnostic_taxa(*_load_observations_and_labels(spark, sf_dir))


def doubtful_habitat_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the surveys whose taxa fit another habitat better than the assigned one."""
    return habitats.doubtful_habitat_labels(
        *_load_observations_and_labels(spark, sf_dir)
    )


def habitat_rarefaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the richness of habitats at equal survey effort."""
    return habitats.habitat_rarefaction(*_load_observations_and_labels(spark, sf_dir))


def taxon_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how strongly pairs of taxa co-occur."""
    return associations.taxon_cooccurrence(load_observations(spark, sf_dir))


def frequent_taxon_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four taxa across surveys."""
    return associations.frequent_taxon_sets(load_observations(spark, sf_dir))


def survey_effort_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records, surveys and taxa by year, protocol and stratum, with subtotals."""
    return effort.survey_effort_totals(load_observations(spark, sf_dir))


def observer_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each observer's surveys, taxa, field days and collaborators."""
    return effort.observer_activity(load_observations(spark, sf_dir))


def taxon_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the trend in each taxon's yearly frequency."""
    return dynamics.taxon_trends(load_observations(spark, sf_dir))


def plot_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the taxa gained and lost between visits to each permanent plot."""
    locations = load_table(spark, sf_dir, "survey_locations")
    return dynamics.plot_turnover(load_observations(spark, sf_dir), locations)


def approx_taxon_survey_counts(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Store a sketch per taxon and year, and estimate survey counts from the stored sketches."""
    folder = folder or new_scratch_path(spark, "survey-counts")
    sketches_df = sketches.build_yearly_survey_sketches(
        load_observations(spark, sf_dir)
    )
    published_df = publish_table(sketches_df, folder, "sketches")
    return sketches.estimate_yearly_survey_counts(published_df)


def approx_altitude_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate altitude percentiles for each taxon."""
    return sketches.estimate_altitude_quantiles(load_observations(spark, sf_dir))


def _load_observations_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_observations(spark, sf_dir), load_table(spark, sf_dir, "habitat_labels")
