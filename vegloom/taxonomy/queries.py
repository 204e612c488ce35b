"""Query entry points that run the checklist jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from vegloom.distributed.staging import new_scratch_path, scratch_scope, stage
from vegloom.sources.tables import load_observations, load_table
from vegloom.taxonomy import checklist, matching


def taxon_name_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find misspellings that split one taxon across multiple report rows."""
    return matching.match_taxon_names(*_inputs(spark, sf_dir))


def accepted_name_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each survey's plant list with names resolved to accepted names."""
    return checklist.accepted_name_lists(*_inputs(spark, sf_dir))


def taxonomy_survey_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count surveys and recorded names for every genus, family and higher taxon."""
    return checklist.taxonomy_survey_counts(*_inputs(spark, sf_dir))


def _inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_observations(spark, sf_dir), load_table(
        spark, sf_dir, "taxon_reference"
    )
