"""Similarity queries over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from vegloom.similarity import nearest
from vegloom.sources.tables import load_observations, load_table


def approx_nearest_labelled_surveys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate five nearest labelled surveys for each unlabelled survey."""
    labels_df = load_table(spark, sf_dir, "habitat_labels")
    return nearest.find_nearest_labelled_surveys(
        load_observations(spark, sf_dir), labels_df
    )
